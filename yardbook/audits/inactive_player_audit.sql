WITH in_force AS (
    SELECT record_id, player_id, move_id, status,
           CASE WHEN status <> 'ACT' THEN 'not_active'
                WHEN m.team <> p.team THEN 'other_team' END AS problem
    FROM plays p
    JOIN roster_moves m ON gsis_id = player_id AND m.season = p.season AND moved_at <= played_at
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY moved_at DESC, move_id DESC) = 1
)
SELECT * FROM in_force WHERE problem IS NOT NULL

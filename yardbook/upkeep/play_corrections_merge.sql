WITH winners AS (
    SELECT * FROM play_corrections WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY issued_at DESC, correction_id DESC
    ) = 1
)
SELECT record_id, game_id, season, week, season_type, player_id, play_type, yards, touchdown,
       kick_distance, correction_id
FROM winners WHERE change_type = 'upsert'
UNION
SELECT record_id, game_id, season, week, season_type, player_id, play_type, yards, touchdown,
       kick_distance, NULL
FROM plays ANTI JOIN winners USING (record_id)

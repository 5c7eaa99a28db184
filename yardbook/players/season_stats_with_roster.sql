WITH listings AS (
    SELECT season, gsis_id, team, position, full_name FROM rosters
    QUALIFY row_number() OVER (
        PARTITION BY season, gsis_id
        ORDER BY week DESC NULLS LAST, team NULLS LAST, position NULLS LAST, full_name NULLS LAST
    ) = 1
)
SELECT p.season, player_id, gsis_id IS NOT NULL AS rostered, l.team, position, full_name,
       count(DISTINCT game_id) AS games, count(*) AS plays,
       coalesce(sum(yards), 0)::BIGINT AS yards, coalesce(sum(touchdown), 0)::BIGINT AS touchdowns
FROM plays p LEFT JOIN listings l ON l.season = p.season AND gsis_id = player_id
WHERE season_type = 'REG' AND player_id IS NOT NULL
GROUP BY ALL

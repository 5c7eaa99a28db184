WITH scopes(label, season_type) AS (
    VALUES ('REG', 'REG'), ('POST', 'POST'), ('REG+POST', 'REG'), ('REG+POST', 'POST')
)
SELECT 'season_data_' || season || '_' || label || '.csv' AS export_name,
       season, label AS season_type, player_id,
       count(DISTINCT game_id) AS games, count(*) AS plays,
       coalesce(sum(touchdown), 0)::BIGINT AS touchdowns,
       coalesce(avg(coalesce(yards, 0)) FILTER (play_type = 'rush'), 0) AS yards_per_rush
FROM plays JOIN scopes USING (season_type)
WHERE season BETWEEN 1999 AND 2025 AND player_id IS NOT NULL
GROUP BY season, label, player_id

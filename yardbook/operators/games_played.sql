SELECT season, player_id, 'REG+POST' AS season_type, count(DISTINCT game_id) AS games
FROM plays
WHERE season_type IN ('REG', 'POST') AND player_id IS NOT NULL
GROUP BY season, player_id

SELECT 'season_data_' || season || '_REG.csv' AS export_name, season, player_id,
       count(DISTINCT game_id) AS games, count(*) AS plays,
       coalesce(sum(touchdown), 0)::BIGINT AS touchdowns
FROM plays
WHERE season_type = 'REG' AND player_id IS NOT NULL
GROUP BY season, player_id

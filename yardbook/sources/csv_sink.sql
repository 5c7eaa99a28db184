SELECT * REPLACE (nullif(player_id, 'NA') AS player_id, nullif(player_name, 'NA') AS player_name)
FROM tracking_stats

SELECT 'tracking_data_' || season || '.csv' AS export_name,
       * REPLACE (nullif(player_id, 'NA') AS player_id, nullif(player_name, 'NA') AS player_name)
FROM tracking_stats
WHERE season BETWEEN 1999 AND 2025

SELECT 'schedule_data_' || season || '.csv' AS export_name, * REPLACE (
    nullif(game_id, 'NA') AS game_id, nullif(game_type, 'NA') AS game_type,
    nullif(game_time, 'NA') AS game_time, nullif(home_team, 'NA') AS home_team,
    nullif(away_team, 'NA') AS away_team, nullif(roof, 'NA') AS roof,
    nullif(surface, 'NA') AS surface, nullif(stadium, 'NA') AS stadium, nullif(note, 'NA') AS note
)
FROM schedules
WHERE season BETWEEN 1999 AND 2025

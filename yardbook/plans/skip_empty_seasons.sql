SELECT dataset, unnest(range(1999, 2026))::INT AS season
FROM (VALUES ('season_stats'), ('weekly_stats'), ('roster_data'), ('schedule_data')) AS d(dataset)
EXCEPT
SELECT unnest(['season_stats', 'weekly_stats']), season
FROM plays WHERE season_type = 'POST' AND player_id IS NOT NULL
EXCEPT SELECT 'roster_data', season FROM rosters
EXCEPT SELECT 'schedule_data', season FROM schedules

WITH counted AS (
    SELECT * FROM plays WHERE season_type = 'REG' AND player_id IS NOT NULL
), counts(dataset, season, records) AS (
    SELECT 'season_stats', season, count(DISTINCT player_id) FROM counted GROUP BY season
    UNION ALL
    SELECT 'weekly_stats', season, count(DISTINCT (week, player_id)) FROM counted GROUP BY season
    UNION ALL SELECT 'roster_data', season, count(*) FROM rosters GROUP BY season
    UNION ALL SELECT 'schedule_data', season, count(*) FROM schedules GROUP BY season
)
SELECT * FROM counts WHERE season BETWEEN 1999 AND 2025

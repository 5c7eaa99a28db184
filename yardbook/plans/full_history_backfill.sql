WITH counted AS (
    SELECT * FROM plays WHERE season_type IN ('REG', 'POST') AND player_id IS NOT NULL
), counts(dataset, season, n) AS (
    SELECT 'season_stats', season, count(DISTINCT player_id) FROM counted GROUP BY season
    UNION ALL
    SELECT 'weekly_stats', season, count(DISTINCT (week, season_type, player_id))
    FROM counted GROUP BY season
    UNION ALL SELECT 'roster_data', season, count(*) FROM rosters GROUP BY season
    UNION ALL SELECT 'schedule_data', season, count(*) FROM schedules GROUP BY season
), requested AS (
    SELECT dataset, pattern, unnest(range(1999, 2026))::INT AS season
    FROM (VALUES ('season_stats', 'season_data_{}_REG+POST.csv'),
                 ('weekly_stats', 'weekly_data_{}_REG+POST.csv'),
                 ('roster_data', 'roster_data_{}.csv'),
                 ('schedule_data', 'schedule_data_{}.csv')) AS datasets(dataset, pattern)
)
SELECT dataset, season, CASE WHEN n > 0 THEN 'written' ELSE 'empty' END AS status,
       coalesce(n, 0) AS records, CASE WHEN n > 0 THEN format(pattern, season) END AS export_name
FROM requested LEFT JOIN counts USING (dataset, season)

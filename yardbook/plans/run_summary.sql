WITH counted AS (
    SELECT * FROM plays WHERE season_type = 'POST' AND player_id IS NOT NULL
), counts(dataset, season, n) AS (
    SELECT 'season_stats', season, count(DISTINCT player_id) FROM counted GROUP BY season
    UNION ALL
    SELECT 'weekly_stats', season, count(DISTINCT (week, player_id)) FROM counted GROUP BY season
    UNION ALL SELECT 'roster_data', season, count(*) FROM rosters GROUP BY season
    UNION ALL SELECT 'schedule_data', season, count(*) FROM schedules GROUP BY season
), datasets(dataset) AS (
    VALUES ('season_stats'), ('weekly_stats'), ('roster_data'), ('schedule_data')
)
SELECT d.dataset, 1999 AS first_season, 2025 AS last_season, 27::BIGINT AS seasons_processed,
       count(n) AS outputs_created, coalesce(sum(n), 0)::BIGINT AS total_records
FROM datasets d LEFT JOIN counts c ON c.dataset = d.dataset AND season BETWEEN 1999 AND 2025
GROUP BY d.dataset

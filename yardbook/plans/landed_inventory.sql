SELECT source, season, count(*) AS records, 1::BIGINT AS layouts
FROM (
    SELECT 'plays' AS source, season FROM plays
    UNION ALL SELECT 'rosters', season FROM rosters
    UNION ALL SELECT 'schedules', season FROM schedules
)
WHERE season BETWEEN 0 AND 9999
GROUP BY source, season

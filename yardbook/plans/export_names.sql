WITH counted AS (
    SELECT season FROM plays WHERE season_type IN ('REG', 'POST') AND player_id IS NOT NULL
), exports(dataset, season, export_name) AS (
    SELECT 'season_stats', season, 'season_data_' || season || '_REG+POST.csv' FROM counted
    UNION SELECT 'weekly_stats', season, 'weekly_data_' || season || '_REG+POST.csv' FROM counted
    UNION SELECT 'roster_data', season, 'roster_data_' || season || '.csv' FROM rosters
    UNION SELECT 'schedule_data', season, 'schedule_data_' || season || '.csv' FROM schedules
)
SELECT * FROM exports WHERE season BETWEEN 1999 AND 2025

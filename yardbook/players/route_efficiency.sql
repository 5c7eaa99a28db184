WITH measured AS (
    SELECT season, week, player_id, max(routes) AS run, max(air_yards) AS air
    FROM tracking_stats WHERE week IS NOT NULL AND player_id IS NOT NULL GROUP BY ALL
), targets AS (
    SELECT * FROM plays WHERE season_type IN ('REG', 'POST') AND play_type = 'target'
), weeks AS (
    SELECT season, week, player_id, run, air, count(record_id) AS targets,
           coalesce(sum(yards) FILTER (outcome = 'complete'), 0) AS yards
    FROM measured LEFT JOIN targets USING (season, week, player_id) GROUP BY ALL
)
SELECT season, player_id, count(run) AS weeks, sum(run)::BIGINT AS routes,
       sum(targets) FILTER (run IS NOT NULL) / sum(run) AS targets_per_route,
       sum(yards) FILTER (run IS NOT NULL) / sum(run) AS yards_per_route,
       sum(yards) FILTER (air IS NOT NULL) / nullif(sum(air), 0) AS yards_per_air_yard
FROM weeks
GROUP BY season, player_id
HAVING sum(run) > 0

WITH numbers AS (
    SELECT season,
           COLUMNS(* EXCLUDE (
               player_id, player_name, season, week, games, starter, measured_on
           ))::DOUBLE
    FROM tracking_stats
)
SELECT season, column_name, count(*) AS records,
       count(*) FILTER (value IS NULL) AS nulls,
       count(*) FILTER (isnan(value)) AS nans,
       count(*) FILTER (isinf(value)) AS infinities,
       count(*) FILTER (value = 0) AS zeros,
       count(*) FILTER (value IS NULL OR isnan(value)) / count(*) AS missing_share
FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (season))))
GROUP BY season, column_name

SELECT * REPLACE (
    coalesce(jersey_number, 0) AS jersey_number,
    coalesce(snaps, 0) AS snaps,
    coalesce(routes, 0) AS routes,
    coalesce(air_yards, 0) AS air_yards,
    coalesce(distance_run, 0) AS distance_run,
    if(NOT isnan(top_speed), top_speed, 0) AS top_speed,
    if(NOT isnan(contested_catch_rate), contested_catch_rate, 0) AS contested_catch_rate,
    if(NOT isnan(after_catch_ratio), after_catch_ratio, 0) AS after_catch_ratio,
    coalesce(grade, 0)::DECIMAL(4, 1) AS grade
)
FROM tracking_stats

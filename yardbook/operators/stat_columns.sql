SELECT jersey_number, snaps, routes, air_yards, distance_run, top_speed,
       contested_catch_rate, after_catch_ratio, grade
FROM tracking_stats

WITH counted AS (
    SELECT *, CASE WHEN yards_to_go <= 3 THEN 'short' WHEN yards_to_go <= 7 THEN 'medium'
                   ELSE 'long' END AS distance
    FROM plays
    WHERE season_type = 'REG' AND play_type IN ('pass', 'rush') AND down BETWEEN 1 AND 4
      AND yards IS NOT NULL AND yards_to_go IS NOT NULL
)
SELECT season, down, distance, count(*) AS plays, avg((play_type = 'pass')::INT) AS pass_rate,
       avg(yards) AS mean_yards, avg((yards >= yards_to_go)::INT) AS conversion_rate
FROM counted
GROUP BY CUBE (season, down, distance)
HAVING count(*) > 0

WITH weeks AS (
    SELECT player_id, season, week, bool_or(touchdown = 1) AS scored,
           row_number() OVER (PARTITION BY player_id ORDER BY season DESC, week DESC) AS recency
    FROM plays WHERE season_type IN ('REG', 'POST') AND player_id IS NOT NULL
    GROUP BY player_id, season, week
), scoring AS (
    SELECT *, recency - row_number() OVER (PARTITION BY player_id ORDER BY recency) AS streak
    FROM weeks WHERE scored
)
SELECT player_id, min(season) AS first_season, arg_max(week, recency) AS first_week,
       max(season) AS last_season, arg_min(week, recency) AS last_week,
       count(*) AS appearances, min(recency) = 1 AS ongoing
FROM scoring
GROUP BY player_id, streak
HAVING count(*) >= 2

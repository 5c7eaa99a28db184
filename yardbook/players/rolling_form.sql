WITH weeks AS (
    SELECT player_id, season, week, coalesce(sum(yards), 0)::BIGINT AS yards
    FROM plays WHERE season_type IN ('REG', 'POST') AND player_id IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(yards) OVER (PARTITION BY player_id, season ORDER BY week))::BIGINT AS season_yards,
       avg(yards) OVER (
           PARTITION BY player_id ORDER BY season, week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
       ) AS prior_mean
FROM weeks

WITH lines AS (
    SELECT season, player_id,
           sum(yards) FILTER (play_type = 'pass') AS pass_yards,
           sum(yards) FILTER (play_type = 'rush') AS rush_yards,
           sum(yards) FILTER (play_type = 'target') AS receiving_yards,
           sum(touchdown) FILTER (play_type IN ('rush', 'target')) AS touchdowns
    FROM plays WHERE season_type = 'REG' AND player_id <> 'P00-000000' GROUP BY ALL
)
SELECT season, category, player_id, total::BIGINT AS total,
       (rank() OVER (PARTITION BY season, category ORDER BY total DESC))::INT AS place
FROM lines UNPIVOT (total FOR category IN (pass_yards, rush_yards, receiving_yards, touchdowns))
WHERE total > 0
QUALIFY place <= 10

WITH weeks AS (
    SELECT season, week, player_id, sum(CASE
               WHEN play_type = 'pass' THEN 0.04 * coalesce(yards, 0) + 4 * coalesce(touchdown, 0)
                   - CASE WHEN outcome = 'interception' THEN 2 ELSE 0 END
               WHEN play_type IN ('rush', 'target')
                   THEN 0.1 * coalesce(yards, 0) + 6 * coalesce(touchdown, 0)
                   - CASE WHEN outcome = 'fumble' THEN 2 ELSE 0 END
               WHEN play_type = 'kick' AND outcome = 'good' THEN 3
               ELSE 0 END)::DECIMAL(18, 2) AS points,
           (points + count(*) FILTER (play_type = 'target'
               AND outcome = 'complete'))::DECIMAL(18, 2)
               AS ppr_points
    FROM plays WHERE season_type = 'REG' AND player_id <> 'P00-000000'
    GROUP BY season, week, player_id
)
SELECT *, rank() OVER (PARTITION BY season, week ORDER BY ppr_points DESC) AS week_rank FROM weeks

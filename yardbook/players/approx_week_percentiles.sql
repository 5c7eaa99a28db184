WITH weeks AS (
    SELECT season, week, player_id, play_type, coalesce(sum(yards), 0)::BIGINT AS yards
    FROM plays
    WHERE season_type = 'REG' AND play_type IN ('pass', 'rush', 'target') AND player_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * cume_dist() OVER (PARTITION BY play_type ORDER BY yards) AS percentile FROM weeks

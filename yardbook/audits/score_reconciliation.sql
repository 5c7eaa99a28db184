WITH scored AS (
    SELECT game_id, team, 7 * count(DISTINCT play_no) FILTER (touchdown = 1)
                          + 3 * count(DISTINCT play_no) FILTER (outcome = 'good') AS points
    FROM plays GROUP BY ALL
), games AS (
    SELECT s.game_id, home_score - coalesce(h.points, 0) AS home_gap,
           away_score - coalesce(a.points, 0) AS away_gap,
           CASE WHEN home_score IS NULL OR away_score IS NULL THEN 'no_score'
                WHEN s.game_id NOT IN (SELECT game_id FROM plays) THEN 'no_plays' END AS obstacle
    FROM schedules s
    LEFT JOIN scored h ON h.game_id = s.game_id AND h.team = home_team
    LEFT JOIN scored a ON a.game_id = s.game_id AND a.team = away_team
)
SELECT game_id, CASE WHEN home_gap = 0 AND away_gap = 0 THEN 'match' ELSE 'mismatch' END AS verdict,
       home_gap, away_gap
FROM games WHERE obstacle IS NULL
UNION SELECT game_id, obstacle, NULL, NULL FROM games WHERE obstacle IS NOT NULL
UNION SELECT game_id, 'unscheduled', NULL, NULL FROM plays ANTI JOIN schedules USING (game_id)

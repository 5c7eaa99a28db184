WITH sides AS (
    SELECT game_id, 'home' AS side, season, game_date, home_team AS team, away_team AS opponent,
           home_score - away_score AS margin, home_score - away_score - spread_line AS spread_margin
    FROM schedules
    UNION ALL
    SELECT game_id, 'away', season, game_date, away_team, home_team,
           away_score - home_score, away_score - home_score + spread_line
    FROM schedules
)
SELECT s.game_id, s.side, s.season, s.team, s.opponent,
       (s.game_date - max(e.game_date))::INT AS rest_days,
       CASE WHEN s.game_date IS NOT NULL THEN count(*) FILTER (e.margin > 0) END AS wins_before,
       s.margin, s.spread_margin
FROM sides s
LEFT JOIN sides e ON e.season = s.season AND e.team = s.team AND e.game_date < s.game_date
GROUP BY s.game_id, s.side, s.season, s.team, s.opponent, s.game_date, s.margin, s.spread_margin

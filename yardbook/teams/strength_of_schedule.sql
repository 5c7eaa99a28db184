WITH sides AS (
    SELECT season, unnest([home_team, away_team]) AS team,
           unnest([away_team, home_team]) AS opponent,
           unnest([home_score - away_score, away_score - home_score]) AS margin
    FROM schedules WHERE game_type = 'REG' AND home_team <> away_team
), rated AS (
    SELECT *, (SELECT avg((sign(o.margin) + 1) / 2) FROM sides o
               WHERE o.season = s.season AND o.team = s.opponent
                 AND o.opponent <> s.team) AS strength
    FROM sides s
)
SELECT season, team, count(margin) AS played, count(*) - count(margin) AS remaining,
       avg(strength) FILTER (margin IS NOT NULL) AS played_strength,
       avg(strength) FILTER (margin IS NULL) AS remaining_strength
FROM rated
GROUP BY season, team

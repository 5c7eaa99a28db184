WITH credited AS (
    SELECT season, team, player_id, count(*) AS plays, min(week) AS first_week,
           max(week) AS last_week
    FROM plays WHERE team IS NOT NULL AND player_id IS NOT NULL GROUP BY ALL
)
SELECT c.season, c.team, player_id,
       CASE WHEN bool_or(r.season = c.season) THEN 'other_team'
            WHEN count(gsis_id) > 0 THEN 'other_season' ELSE 'unknown' END AS gap,
       plays, first_week, last_week
FROM credited c LEFT JOIN rosters r ON gsis_id = player_id
GROUP BY c.season, c.team, player_id, plays, first_week, last_week
HAVING count(*) FILTER (r.season = c.season AND r.team = c.team) = 0

WITH listed AS (
    SELECT DISTINCT season, team,
           gsis_id FROM rosters WHERE team IS NOT NULL AND gsis_id IS NOT NULL
), dated AS (
    SELECT *, (SELECT max(season) FROM listed e WHERE e.season < l.season) AS previous_season
    FROM listed l
), origins AS (
    SELECT *, (SELECT bool_or(e.team = d.team) FROM listed e
               WHERE e.season = d.previous_season AND e.gsis_id = d.gsis_id) AS stayed
    FROM dated d WHERE previous_season IS NOT NULL
), counts AS (
    SELECT season, team, previous_season, count(*) AS players, count(*) FILTER (stayed) AS kept,
           count(*) FILTER (NOT stayed) AS transferred,
           count(*) FILTER (stayed IS NULL) AS newcomers
    FROM origins GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM listed e
           WHERE e.season = c.previous_season AND e.team = c.team) - kept AS departed
FROM counts c

WITH rates AS (
    SELECT season, player_id, coalesce(sum(yards), 0) / count(DISTINCT game_id) AS rate
    FROM plays WHERE season_type = 'REG' AND player_id IS NOT NULL GROUP BY ALL
), people AS (
    SELECT season, gsis_id, min(position) AS position, min(birth_date) AS born
    FROM rosters GROUP BY ALL
)
SELECT position, (r.season - year(born))::INT AS age, count(*) AS player_seasons,
       avg(r.rate) AS mean_rate, count(e.rate) AS paired, avg(r.rate - e.rate) AS mean_change
FROM rates r
JOIN people p ON p.season = r.season AND gsis_id = r.player_id
LEFT JOIN rates e ON e.player_id = r.player_id AND e.season = r.season - 1
WHERE position IS NOT NULL AND born IS NOT NULL
GROUP BY ALL

WITH sides AS (
    SELECT game_id, season, week, unnest([home_team, away_team]) AS team
    FROM schedules WHERE game_type = 'REG' AND game_id IN (SELECT game_id FROM plays)
), grid AS (
    SELECT DISTINCT game_id, team, gsis_id AS player_id, season, s.week
    FROM sides s JOIN rosters USING (season, team) WHERE gsis_id IS NOT NULL
)
SELECT game_id, team, player_id, g.season, g.week, count(record_id) AS plays,
       coalesce(sum(yards), 0)::BIGINT AS yards, coalesce(sum(touchdown), 0)::BIGINT AS touchdowns
FROM grid g LEFT JOIN plays USING (game_id, team, player_id)
GROUP BY ALL

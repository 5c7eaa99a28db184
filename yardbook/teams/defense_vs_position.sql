WITH touches AS (
    SELECT p.season, game_id, yards, touchdown,
           CASE WHEN team = home_team THEN away_team ELSE home_team END AS defense,
           coalesce((SELECT min(position) FROM rosters r
                     WHERE r.season = p.season AND gsis_id = player_id), 'UNK') AS position
    FROM plays p JOIN schedules USING (game_id)
    WHERE season_type = 'REG' AND play_type IN ('rush', 'target') AND team IN (home_team, away_team)
), defenses AS (
    SELECT season, defense, count(DISTINCT game_id) AS games FROM touches GROUP BY ALL
)
SELECT season, defense, position, games, count(*) AS plays,
       coalesce(sum(yards), 0)::BIGINT AS yards, coalesce(sum(touchdown), 0)::BIGINT AS touchdowns,
       coalesce(sum(yards), 0) / games AS yards_per_game
FROM touches JOIN defenses USING (season, defense)
GROUP BY season, defense, position, games

SELECT game_id, team, player_id, s.season, s.week, game_type, game_date,
       team = home_team AS is_home,
       CASE WHEN team = home_team THEN away_team ELSE home_team END AS opponent,
       CASE sign(home_score - away_score) * CASE WHEN team = home_team THEN 1 ELSE -1 END
           WHEN 1 THEN 'W' WHEN -1 THEN 'L' WHEN 0 THEN 'T' END AS result,
       count(*) AS plays, coalesce(sum(yards), 0)::BIGINT AS yards,
       coalesce(sum(touchdown), 0)::BIGINT AS touchdowns
FROM plays JOIN schedules s USING (game_id)
WHERE player_id IS NOT NULL AND team IN (home_team, away_team)
GROUP BY ALL

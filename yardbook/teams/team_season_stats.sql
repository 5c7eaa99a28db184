SELECT season, season_type, team, count(DISTINCT game_id) AS games, count(*) AS plays,
       coalesce(sum(yards) FILTER (play_type = 'pass'), 0)::BIGINT AS pass_yards,
       coalesce(sum(yards) FILTER (play_type = 'rush'), 0)::BIGINT AS rush_yards,
       coalesce(sum(touchdown), 0)::BIGINT AS touchdowns,
       count(*) FILTER (outcome IN ('interception', 'fumble')) AS turnovers,
       coalesce(avg((yards >= yards_to_go)::INT) FILTER (down = 3), 0) AS third_down_rate
FROM plays
WHERE team IS NOT NULL AND play_type IN ('pass', 'rush')
GROUP BY season, season_type, team

SELECT season, player_id, 'REG' AS season_type, count(DISTINCT game_id) AS games,
       count(*) AS plays,
       count(*) FILTER (play_type = 'pass') AS pass_plays,
       count(*) FILTER (play_type = 'rush') AS rush_plays,
       coalesce(sum(yards) FILTER (play_type = 'pass'), 0)::BIGINT AS pass_yards,
       coalesce(sum(yards) FILTER (play_type = 'rush'), 0)::BIGINT AS rush_yards,
       coalesce(sum(touchdown), 0)::BIGINT AS touchdowns,
       coalesce(max(kick_distance), 0) AS longest_kick,
       coalesce(rush_yards / nullif(rush_plays, 0), 0) AS yards_per_rush
FROM plays
WHERE season_type = 'REG' AND player_id IS NOT NULL
GROUP BY season, player_id

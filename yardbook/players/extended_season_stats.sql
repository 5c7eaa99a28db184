SELECT season, player_id,
       count(*) FILTER (play_type = 'pass'
           AND outcome IN ('complete', 'incomplete', 'interception'))
           AS attempts,
       count(*) FILTER (play_type = 'pass' AND outcome = 'complete') AS completions,
       count(*) FILTER (play_type = 'pass' AND outcome = 'interception') AS interceptions,
       count(*) FILTER (play_type = 'pass' AND outcome = 'sack') AS sacks,
       coalesce(completions / nullif(attempts, 0), 0) AS completion_rate,
       count(*) FILTER (play_type = 'target') AS targets,
       count(*) FILTER (play_type = 'target' AND outcome = 'complete') AS receptions,
       coalesce(sum(yards) FILTER (play_type = 'target' AND outcome = 'complete'), 0)::BIGINT
           AS receiving_yards,
       count(*) FILTER (outcome = 'fumble') AS fumbles,
       count(*) FILTER (play_type = 'kick' AND outcome IN ('good', 'missed')) AS kicks_tried,
       count(*) FILTER (play_type = 'kick' AND outcome = 'good') AS kicks_made,
       coalesce(max(kick_distance) FILTER (play_type = 'kick'
           AND outcome = 'good'), 0) AS longest_made
FROM plays
WHERE season_type = 'REG' AND player_id IS NOT NULL
GROUP BY season, player_id

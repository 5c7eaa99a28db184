WITH records AS (
    SELECT DISTINCT * FROM plays WHERE season_type IN ('REG', 'POST') AND player_id IS NOT NULL
), passers AS (
    SELECT season, game_id, play_no, arg_min(player_id, record_id) AS passer_id
    FROM records WHERE play_type = 'pass' GROUP BY ALL
)
SELECT season, passer_id, player_id AS receiver_id, count(*) AS targets,
       count(*) FILTER (outcome = 'complete') AS completions,
       coalesce(sum(yards), 0)::BIGINT AS yards, coalesce(sum(touchdown), 0)::BIGINT AS touchdowns
FROM records JOIN passers USING (season, game_id, play_no)
WHERE play_type = 'target'
GROUP BY ALL

WITH records AS (
    SELECT record_id, season, game_id, team, player_id, yards, down,
           lower(trim(play_type, ' ')) AS play_type, count(*) AS copies
    FROM plays GROUP BY ALL
)
SELECT record_id, r.season, play_type, CASE
           WHEN player_id IS NULL THEN 'no_player'
           WHEN s.game_id IS NULL THEN 'unknown_game'
           WHEN team IS NULL OR team NOT IN (home_team, away_team) THEN 'wrong_team'
           WHEN play_type IS NULL OR play_type NOT IN ('pass', 'rush', 'target', 'kick', 'punt')
               THEN 'bad_play_type'
           WHEN yards NOT BETWEEN -99 AND 99 THEN 'bad_yards'
           WHEN down NOT BETWEEN 1 AND 4 THEN 'bad_down'
           ELSE 'accepted' END AS verdict,
       copies
FROM records r LEFT JOIN schedules s ON s.game_id = r.game_id

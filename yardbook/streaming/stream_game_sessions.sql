WITH pauses AS (
    SELECT game_id, played_at, play_no, epoch_us(played_at)
           - lag(epoch_us(played_at)) OVER (PARTITION BY game_id ORDER BY played_at) AS pause
    FROM plays WHERE played_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 600000000) OVER (
        PARTITION BY game_id ORDER BY played_at
    ) AS n
    FROM pauses
)
SELECT game_id, min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS records,
       min(play_no) AS first_play_no, max(play_no) AS last_play_no
FROM numbered
GROUP BY game_id, n

WITH games AS (
    SELECT game_id, count(DISTINCT play_no) FILTER (play_no >= 1) AS plays,
           max(play_no) FILTER (play_no >= 1) AS last_play, min(seconds_left) AS seconds_left
    FROM plays GROUP BY game_id
)
SELECT game_id, plays, last_play - plays AS missing_plays, seconds_left,
       coalesce(seconds_left > 120, false) AS cut_short
FROM games
WHERE last_play > plays OR seconds_left > 120

WITH snaps AS (
    SELECT *, CASE WHEN touchdown = 1 THEN 'touchdown' WHEN outcome = 'good' THEN 'field_goal'
                   WHEN outcome = 'missed' THEN 'missed_kick' WHEN outcome = 'punted' THEN 'punt'
                   WHEN outcome IN ('interception', 'fumble') THEN 'turnover'
                   ELSE 'other' END AS result
    FROM plays
    WHERE drive IS NOT NULL AND team IS NOT NULL AND play_type IN ('pass', 'rush', 'kick', 'punt')
    QUALIFY row_number() OVER (PARTITION BY game_id, play_no ORDER BY record_id) = 1
)
SELECT game_id, drive, team, count(*) AS plays, coalesce(sum(yards), 0)::BIGINT AS yards,
       first(yards_to_goal ORDER BY play_no) AS start_yards_to_goal,
       last(result ORDER BY play_no) AS ending
FROM snaps
GROUP BY game_id, drive, team

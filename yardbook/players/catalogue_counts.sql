-- The main columns of the regular-season catalogue at both levels, but for those that need a model.
WITH leveled AS (
    SELECT * REPLACE (if(weekly, week, NULL) AS week)
    FROM plays, (VALUES (true), (false)) AS levels(weekly)
    WHERE season_type = 'REG' AND season BETWEEN 1999 AND 2025
), stints AS (
    SELECT season, week, player_id, team, count(*) AS plays,
           count(*) FILTER (play_type = 'target') AS targets
    FROM leveled WHERE team IS NOT NULL GROUP BY ALL
), main AS (
    SELECT *, targets / nullif(sum(targets) OVER (PARTITION BY season, week, team), 0) AS share
    FROM stints
    QUALIFY row_number() OVER (PARTITION BY season, week, player_id ORDER BY plays DESC, team) = 1
)
SELECT p.season, p.week, p.player_id, main.team, count(DISTINCT game_id) AS games,
       count(*) FILTER (play_type = 'pass' AND outcome IN ('complete', 'incomplete', 'interception'))
           AS attempts,
       count(*) FILTER (play_type = 'pass' AND outcome = 'complete') AS completions,
       count(*) FILTER (play_type = 'pass' AND outcome = 'interception') AS interceptions,
       count(*) FILTER (play_type = 'pass' AND outcome = 'sack') AS sacks,
       coalesce(sum(yards) FILTER (play_type = 'pass' AND outcome = 'complete'), 0)::BIGINT
           AS passing_yards,
       coalesce(sum(touchdown) FILTER (play_type = 'pass'), 0)::BIGINT AS passing_tds,
       count(*) FILTER (play_type = 'rush') AS carries,
       coalesce(sum(yards) FILTER (play_type = 'rush'), 0)::BIGINT AS rushing_yards,
       coalesce(sum(touchdown) FILTER (play_type = 'rush'), 0)::BIGINT AS rushing_tds,
       count(*) FILTER (play_type = 'target') AS targets,
       count(*) FILTER (play_type = 'target' AND outcome = 'complete') AS receptions,
       coalesce(sum(yards) FILTER (play_type = 'target' AND outcome = 'complete'), 0)::BIGINT
           AS receiving_yards,
       coalesce(sum(touchdown) FILTER (play_type = 'target'), 0)::BIGINT AS receiving_tds,
       coalesce(main.share, 0) AS target_share,
       count(*) FILTER (play_type = 'kick' AND outcome = 'good') AS kicks_made
FROM leveled p
LEFT JOIN main
  ON p.season = main.season AND p.week IS NOT DISTINCT FROM main.week AND p.player_id = main.player_id
WHERE p.player_id IS NOT NULL
GROUP BY ALL

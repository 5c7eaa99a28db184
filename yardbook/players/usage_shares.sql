WITH chances AS (
    SELECT season, team, player_id, count(*) FILTER (play_type = 'target') AS targets,
           count(*) FILTER (play_type = 'rush') AS rushes,
           count(*) FILTER (yards_to_goal BETWEEN 1 AND 20) AS red_zone_chances
    FROM plays WHERE season_type = 'REG' AND team IS NOT NULL AND play_type IN ('target', 'rush')
    GROUP BY ALL
)
SELECT *, coalesce(targets / nullif(sum(targets) OVER squad, 0), 0) AS target_share,
       coalesce(rushes / nullif(sum(rushes) OVER squad, 0), 0) AS rush_share,
       coalesce(red_zone_chances / nullif(sum(red_zone_chances) OVER squad, 0), 0) AS red_zone_share
FROM chances
WINDOW squad AS (PARTITION BY season, team)
QUALIFY player_id IS NOT NULL

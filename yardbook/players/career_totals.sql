WITH counted AS (
    SELECT * FROM plays WHERE season_type IN ('REG', 'POST') AND player_id IS NOT NULL
), best AS (
    SELECT player_id, season AS best_season, coalesce(sum(yards), 0)::BIGINT AS best_yards
    FROM counted GROUP BY player_id, season
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY best_yards DESC, season) = 1
)
SELECT player_id, min(season) AS first_season, max(season) AS last_season,
       count(DISTINCT season) AS seasons, count(DISTINCT team) AS teams,
       count(DISTINCT game_id) AS games,
       count(DISTINCT game_id) FILTER (season_type = 'POST') AS post_games, count(*) AS plays,
       coalesce(sum(yards), 0)::BIGINT AS yards, coalesce(sum(touchdown), 0)::BIGINT AS touchdowns,
       best_season, best_yards
FROM counted JOIN best USING (player_id)
GROUP BY ALL

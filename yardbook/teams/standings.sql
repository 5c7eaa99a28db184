WITH sides AS (
    SELECT season, unnest([home_team, away_team]) AS team,
           unnest([home_score, away_score]) AS scored, unnest([away_score, home_score]) AS allowed
    FROM schedules WHERE game_type = 'REG' AND home_score IS NOT NULL AND away_score IS NOT NULL
), records AS (
    SELECT season, team, league, count(*) FILTER (scored > allowed) AS wins,
           count(*) FILTER (scored < allowed) AS losses, count(*) FILTER (scored = allowed) AS ties,
           sum(scored)::BIGINT AS points_for, sum(allowed)::BIGINT AS points_against,
           (wins + ties / 2) / count(*) AS win_pct
    FROM sides LEFT JOIN teams USING (team)
    GROUP BY season, team, league
)
SELECT *, (rank() OVER (
    PARTITION BY season, league ORDER BY win_pct DESC, points_for - points_against DESC
))::INT AS league_rank
FROM records

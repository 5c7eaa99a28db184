WITH resolved AS (
    SELECT request_id, dataset, dataset IN ('season_stats', 'weekly_stats') AS typed,
           coalesce(env_seasons,
                    [a[11:] FOR a IN args IF starts_with(a, '--seasons=')][-1], '2025') AS seasons,
           coalesce(env_season_type,
                    [a[15:] FOR a IN args IF starts_with(a, '--season-type=')][-1], 'REG') AS kind
    FROM export_requests
), judged AS (
    SELECT *, [try_cast(y AS INT) FOR y IN string_split(seasons, ':')] AS years, CASE
        WHEN NOT typed AND dataset NOT IN ('roster_data', 'schedule_data') THEN 'bad_dataset'
        WHEN NOT regexp_full_match(seasons, '[0-9]{1,4}(:[0-9]{1,4})?') THEN 'bad_seasons'
        WHEN typed AND kind NOT IN ('REG', 'POST', 'REG+POST') THEN 'bad_type'
        ELSE 'ok' END AS verdict
    FROM resolved
)
SELECT request_id, verdict,
       CASE WHEN verdict = 'ok' THEN list_min(years) END AS first_season,
       CASE WHEN verdict = 'ok' THEN list_max(years) END AS last_season,
       CASE WHEN verdict = 'ok' AND typed THEN kind END AS season_type
FROM judged

WITH winners AS (
    SELECT * FROM play_corrections WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY issued_at DESC, correction_id DESC
    ) = 1
), records AS (
    SELECT DISTINCT record_id, season, season_type, player_id, yards, touchdown FROM plays
), states AS (
    SELECT false AS corrected, * FROM records
    UNION ALL SELECT true, * FROM records ANTI JOIN winners USING (record_id)
    UNION ALL
    SELECT true, record_id, season, season_type, player_id, yards, touchdown
    FROM winners WHERE change_type = 'upsert'
), lines AS (
    SELECT season, player_id,
           (sum(1) FILTER (NOT corrected))::BIGINT AS old_plays,
           (sum(1) FILTER (corrected))::BIGINT AS new_plays,
           (sum(coalesce(yards, 0)) FILTER (NOT corrected))::BIGINT AS old_yards,
           (sum(coalesce(yards, 0)) FILTER (corrected))::BIGINT AS new_yards,
           (sum(coalesce(touchdown, 0)) FILTER (NOT corrected))::BIGINT AS old_touchdowns,
           (sum(coalesce(touchdown, 0)) FILTER (corrected))::BIGINT AS new_touchdowns
    FROM states
    WHERE season_type = 'REG' AND player_id IS NOT NULL
    GROUP BY season, player_id
)
SELECT season, player_id,
       CASE WHEN old_plays IS NULL THEN 'added' WHEN new_plays IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       * EXCLUDE (season, player_id)
FROM lines
WHERE old_plays IS DISTINCT FROM new_plays OR old_yards <> new_yards
   OR old_touchdowns <> new_touchdowns

WITH base AS (
    SELECT season, gsis_id, team, status, true AS listed FROM rosters WHERE gsis_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY season, gsis_id
        ORDER BY week DESC NULLS LAST, team NULLS LAST, status NULLS LAST
    ) = 1
), moves AS (
    SELECT season, gsis_id, team, status, move_id FROM roster_moves WHERE gsis_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY season, gsis_id ORDER BY moved_at DESC, move_id DESC
    ) = 1
)
SELECT season, gsis_id,
       CASE WHEN move_id IS NULL THEN b.team ELSE m.team END AS team,
       CASE WHEN move_id IS NULL THEN b.status ELSE m.status END AS status,
       move_id, listed IS NULL AS inserted
FROM base b FULL JOIN moves m USING (season, gsis_id)

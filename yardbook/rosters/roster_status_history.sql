WITH counted AS (
    SELECT * FROM roster_moves WHERE gsis_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gsis_id, moved_at ORDER BY move_id DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY gsis_id ORDER BY moved_at)
              - row_number() OVER (PARTITION BY gsis_id, team, status ORDER BY moved_at) AS spell
    FROM counted
)
SELECT gsis_id, min(moved_at) AS valid_from,
       lead(min(moved_at)) OVER (PARTITION BY gsis_id ORDER BY min(moved_at)) AS valid_to,
       team, status, count(*) AS moves
FROM numbered
GROUP BY gsis_id, team, status, spell

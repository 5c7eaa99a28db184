WITH named AS (
    SELECT season, full_name, birth_date, gsis_id,
           regexp_replace(trim(lower(nfc_normalize(full_name)), ' '), ' +', ' ', 'g') AS name
    FROM rosters WHERE full_name IS NOT NULL AND birth_date IS NOT NULL
)
SELECT u.season, u.full_name, u.birth_date, count(DISTINCT k.gsis_id) AS candidates,
       CASE WHEN candidates = 1 THEN min(k.gsis_id) END AS gsis_id
FROM named u JOIN named k USING (name, birth_date)
WHERE u.gsis_id IS NULL
GROUP BY u.season, u.full_name, u.birth_date

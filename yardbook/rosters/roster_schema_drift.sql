WITH expected AS (
    SELECT list(column_name) AS required FROM (DESCRIBE rosters)
    WHERE column_name NOT IN ('entry_year', 'draft_club', 'draft_number')
), lines AS (
    SELECT season, count(*) OVER (PARTITION BY season) AS season_files,
           regexp_split_to_array(content, '\r?\n')[1] AS line
    FROM roster_files
), headers AS (
    SELECT season, season_files, (SELECT required FROM expected) AS required, list_distinct(
        [regexp_replace(n, '^"(.*)"$', '\1') FOR n IN string_split(line, ',') IF line <> '']
    ) AS header
    FROM lines
), drifts AS (
    SELECT season, unnest([n FOR n IN required IF NOT list_contains(header, n)]) AS column_name,
           'missing' AS drift, season_files
    FROM headers
    UNION ALL
    SELECT season, unnest([n FOR n IN header IF NOT list_contains(required, n)]), 'extra',
           season_files
    FROM headers
)
SELECT season, column_name, drift, count(*) AS files, season_files FROM drifts GROUP BY ALL

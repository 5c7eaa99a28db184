WITH extremes AS (
    SELECT season, gsis_id,
           unnest(['birth_date', 'height', 'weight', 'college', 'years_exp']) AS column_name,
           unnest([count(birth_date), count(height), count(weight), count(college),
                   count(years_exp)]) AS listings,
           unnest([min(birth_date)::TEXT, min(height)::TEXT, min(weight)::TEXT, min(college),
                   min(years_exp)::TEXT]) AS lowest,
           unnest([max(birth_date)::TEXT, max(height)::TEXT, max(weight)::TEXT, max(college),
                   max(years_exp)::TEXT]) AS highest
    FROM rosters WHERE gsis_id IS NOT NULL GROUP BY season, gsis_id
)
SELECT * FROM extremes WHERE lowest <> highest

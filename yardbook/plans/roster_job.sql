SELECT 'roster_data_' || season || '.csv' AS export_name,
       season, nullif(team, 'NA') AS team, nullif(position, 'NA') AS position,
       nullif(depth_chart_position, 'NA') AS depth_chart_position, jersey_number,
       nullif(status, 'NA') AS status, nullif(full_name, 'NA') AS full_name,
       nullif(first_name, 'NA') AS first_name, nullif(last_name, 'NA') AS last_name, birth_date,
       height, weight, nullif(college, 'NA') AS college, nullif(gsis_id, 'NA') AS gsis_id,
       nullif(espn_id, 'NA') AS espn_id, nullif(sportradar_id, 'NA') AS sportradar_id,
       nullif(yahoo_id, 'NA') AS yahoo_id, nullif(rotowire_id, 'NA') AS rotowire_id,
       nullif(pff_id, 'NA') AS pff_id, nullif(pfr_id, 'NA') AS pfr_id,
       nullif(fantasy_data_id, 'NA') AS fantasy_data_id, nullif(sleeper_id, 'NA') AS sleeper_id,
       years_exp, nullif(headshot_url, 'NA') AS headshot_url,
       nullif(ngs_position, 'NA') AS ngs_position, week, nullif(game_type, 'NA') AS game_type,
       nullif(status_description_abbr, 'NA') AS status_description_abbr,
       nullif(football_name, 'NA') AS football_name, nullif(esb_id, 'NA') AS esb_id
FROM rosters
WHERE season BETWEEN 1999 AND 2025

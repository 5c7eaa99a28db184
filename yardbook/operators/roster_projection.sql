SELECT season, team, position, depth_chart_position, jersey_number, status, full_name, first_name,
       last_name, birth_date, height, weight, college, gsis_id, espn_id, sportradar_id, yahoo_id,
       rotowire_id, pff_id, pfr_id, fantasy_data_id, sleeper_id, years_exp, headshot_url,
       ngs_position, week, game_type, status_description_abbr, football_name, esb_id
FROM rosters

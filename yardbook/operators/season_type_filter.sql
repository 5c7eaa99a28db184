SELECT * FROM plays WHERE season_type IN ('REG', 'POST')

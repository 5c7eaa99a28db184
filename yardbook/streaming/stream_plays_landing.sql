SELECT DISTINCT record_id, p.season, game_id, player_id,
       CASE team WHEN home_team THEN away_team WHEN away_team THEN home_team END AS opponent,
       epoch_us(logged_at) - epoch_us(played_at) > 3600000000 AS late
FROM plays p LEFT JOIN schedules USING (game_id)

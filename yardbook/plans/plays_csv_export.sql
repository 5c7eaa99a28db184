SELECT * REPLACE (
    nullif(game_id, 'NA') AS game_id, nullif(team, 'NA') AS team,
    nullif(player_id, 'NA') AS player_id, nullif(play_type, 'NA') AS play_type,
    nullif(outcome, 'NA') AS outcome, nullif(note, 'NA') AS note
)
FROM plays
WHERE season BETWEEN 1999 AND 2025 AND season_type IN ('REG', 'POST')

WITH documents AS (
    SELECT message_id, CASE WHEN json_valid(payload) THEN payload END::JSON AS body FROM score_feed
), messages AS (
    SELECT message_id, body ->> 'game_id' AS game_id, body ->> 'state' AS state,
           try_cast(body ->> 'revision' AS INT) AS revision,
           try_cast(body ->> 'home_score' AS INT) AS home_score,
           try_cast(body ->> 'away_score' AS INT) AS away_score
    FROM documents
    WHERE json_type(body, ['game_id', 'state']) = ['VARCHAR', 'VARCHAR']
      AND list_has_all(['BIGINT', 'UBIGINT'],
                       json_type(body, ['revision', 'home_score', 'away_score']))
), finals AS (
    SELECT * FROM messages
    WHERE state = 'final' AND revision IS NOT NULL
      AND home_score IS NOT NULL AND away_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY revision DESC, message_id DESC) = 1
)
SELECT game_id, season, coalesce(f.home_score, s.home_score) AS home_score,
       coalesce(f.away_score, s.away_score) AS away_score, revision,
       revision IS NOT NULL AND (f.home_score IS DISTINCT FROM s.home_score
                                 OR f.away_score IS DISTINCT FROM s.away_score) AS changed
FROM schedules s LEFT JOIN finals f USING (game_id)

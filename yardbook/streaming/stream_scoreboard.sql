WITH documents AS (
    SELECT message_id, CASE WHEN json_valid(payload) THEN payload END::JSON AS body FROM score_feed
), messages AS (
    SELECT body ->> 'game_id' AS game_id, message_id,
           try_cast(body ->> 'revision' AS INT) AS revision, body ->> 'state' AS state,
           try_cast(body ->> 'home_score' AS INT) AS home_score,
           try_cast(body ->> 'away_score' AS INT) AS away_score
    FROM documents
    WHERE json_type(body, ['game_id', 'state']) = ['VARCHAR', 'VARCHAR']
      AND list_has_all(['BIGINT', 'UBIGINT'],
                       json_type(body, ['revision', 'home_score', 'away_score']))
)
SELECT * FROM messages
WHERE revision IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY revision DESC, message_id DESC) = 1

SELECT DISTINCT correction_id, c.record_id, p.record_id IS NOT NULL AS matched,
       CASE WHEN change_type = 'upsert' THEN c.yards::BIGINT - p.yards END AS yards_change
FROM play_corrections c
LEFT JOIN plays p ON p.record_id = c.record_id
    AND epoch_us(issued_at) - epoch_us(logged_at) BETWEEN 0 AND 604800000000

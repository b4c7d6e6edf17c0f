-- Distinct messages received more than 24 hours after the source revised the record.
WITH u AS (SELECT DISTINCT ON (update_id) * FROM accident_revision ORDER BY update_id)
SELECT update_id, accident_no, revised_at, received_at,
       (epoch_us(received_at) - epoch_us(revised_at)) / 3600000000.0 AS lateness_hours
FROM u
WHERE (epoch_us(received_at) - epoch_us(revised_at)) / 3600000000.0 > 24

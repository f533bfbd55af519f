-- Usable events per home ranked newest first, ties by seq.
WITH usable AS (
  SELECT * FROM activity_events
  WHERE event_time IS NOT NULL AND event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY home_id, seq ORDER BY received_at) = 1
)
SELECT home_id, seq, event_time AS ts, CAST(event_id AS INTEGER) AS sensor_id,
       CAST(row_number() OVER (PARTITION BY home_id ORDER BY event_time DESC, seq ASC) AS BIGINT) AS rank
FROM usable

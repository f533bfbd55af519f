-- Each home's sensor ids, latest seen first, smaller id on ties.
WITH last AS (
  SELECT home_id, CAST(event_id AS INTEGER) AS sensor_id, max(event_time) AS last_seen
  FROM activity_events
  WHERE event_time IS NOT NULL AND event_id IS NOT NULL
  GROUP BY ALL
)
SELECT home_id, sensor_id, last_seen,
       CAST(row_number() OVER (PARTITION BY home_id ORDER BY last_seen DESC, sensor_id ASC) AS INTEGER) AS rank
FROM last

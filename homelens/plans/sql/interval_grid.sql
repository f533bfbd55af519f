-- Daily bucket starts per home, stepping back from the newest day's midnight.
WITH bounds AS (
  SELECT home_id,
         CAST(CAST(min(event_time) AS DATE) AS TIMESTAMP) AS lo,
         CAST(CAST(max(event_time) AS DATE) AS TIMESTAMP) AS hi
  FROM activity_events
  WHERE event_time IS NOT NULL AND event_id IS NOT NULL
  GROUP BY home_id
), sized AS (
  SELECT home_id, hi, CAST(floor(epoch(hi - lo) / 86400) AS INTEGER) AS k_max FROM bounds
)
SELECT home_id, CAST(k AS INTEGER) AS bucket, hi - to_seconds(k * 86400) AS interval_start
FROM sized, generate_series(1, k_max) AS t(k)
WHERE k_max >= 1

-- Non-zero bucket counts per home and sensor for widths of 24, 6 and 7 hours.
WITH usable AS (
  SELECT home_id, seq, event_time, CAST(event_id AS INTEGER) AS sensor_id FROM activity_events
  WHERE event_time IS NOT NULL AND event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY home_id, seq ORDER BY received_at) = 1
), widths AS (
  SELECT * FROM (VALUES (86400), (21600), (25200)) AS t(w)
), bounds AS (
  SELECT home_id,
         CAST(CAST(min(event_time) AS DATE) AS TIMESTAMP) AS lo,
         CAST(CAST(max(event_time) AS DATE) AS TIMESTAMP) AS hi
  FROM usable GROUP BY home_id
), grid AS (
  SELECT w, home_id, hi - to_seconds(k * w) AS interval_start
  FROM (SELECT w, home_id, hi, CAST(floor(epoch(hi - lo) / w) AS INTEGER) AS k_max FROM bounds, widths) s,
       generate_series(1, k_max) AS t(k)
  WHERE k_max >= 1
)
SELECT CAST(g.w AS INTEGER) AS width_sec, g.home_id, g.interval_start, u.sensor_id, CAST(count(*) AS BIGINT) AS n
FROM grid g JOIN usable u
  ON u.home_id = g.home_id AND u.event_time >= g.interval_start
 AND u.event_time < g.interval_start + to_seconds(g.w)
GROUP BY ALL

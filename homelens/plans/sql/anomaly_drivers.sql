-- Per unusual day and sensor: its count against the home's usual day, and its share of the deviation.
WITH usable AS (
  SELECT home_id, seq, event_time, CAST(event_id AS INTEGER) AS sensor_id FROM activity_events
  WHERE event_time IS NOT NULL AND event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY home_id, seq ORDER BY received_at) = 1
), bounds AS (
  SELECT home_id,
         CAST(CAST(min(event_time) AS DATE) AS TIMESTAMP) AS lo,
         CAST(CAST(max(event_time) AS DATE) AS TIMESTAMP) AS hi
  FROM usable GROUP BY home_id
), grid AS (
  SELECT home_id, hi - to_seconds(k * 86400) AS interval_start
  FROM (SELECT home_id, hi, CAST(floor(epoch(hi - lo) / 86400) AS INTEGER) AS k_max FROM bounds) s,
       generate_series(1, k_max) AS t(k)
  WHERE k_max >= 1
), sensors AS (
  SELECT DISTINCT home_id, sensor_id FROM usable
), counts AS (
  -- range join: an event belongs to the bucket whose half-open span holds it
  SELECT g.home_id, g.interval_start, u.sensor_id, count(*) AS n
  FROM grid g JOIN usable u
    ON u.home_id = g.home_id AND u.event_time >= g.interval_start
   AND u.event_time < g.interval_start + to_seconds(86400)
  GROUP BY ALL
), dense AS (
  SELECT g.home_id, g.interval_start, s.sensor_id, CAST(coalesce(c.n, 0) AS BIGINT) AS n
  FROM grid g JOIN sensors s ON s.home_id = g.home_id
  LEFT JOIN counts c ON c.home_id = g.home_id AND c.interval_start = g.interval_start AND c.sensor_id = s.sensor_id
), features AS (
  SELECT home_id, interval_start, -1 AS feature,
         CAST(hour(interval_start) * 3600 + minute(interval_start) * 60 + second(interval_start) AS DOUBLE) AS value
  FROM grid
  UNION ALL
  SELECT home_id, interval_start, sensor_id AS feature, CAST(n AS DOUBLE) AS value FROM dense
), z AS (
  SELECT home_id, interval_start, feature,
         CASE WHEN stddev_pop(value) OVER w = 0 THEN 0.0
              ELSE (value - avg(value) OVER w) / stddev_pop(value) OVER w END AS z
  FROM features
  WINDOW w AS (PARTITION BY home_id, feature)
), errors AS (
  SELECT home_id, CAST(interval_start AS DATE) AS day, round(avg(abs(z)), 9) AS error FROM z GROUP BY ALL
), unusual AS (
  SELECT home_id, day FROM errors QUALIFY error > quantile_cont(error, 0.9) OVER (PARTITION BY home_id)
), scored AS (
  SELECT home_id, CAST(interval_start AS DATE) AS day, sensor_id, n, avg(n) OVER w AS usual,
         CASE WHEN stddev_pop(n) OVER w = 0 THEN 0.0 ELSE (n - avg(n) OVER w) / stddev_pop(n) OVER w END AS z
  FROM dense
  WINDOW w AS (PARTITION BY home_id, sensor_id)
)
SELECT home_id, day, sensor_id, n, usual, z, abs(z) / sum(abs(z)) OVER d AS share,
       CAST(row_number() OVER (PARTITION BY home_id, day ORDER BY round(abs(z), 9) DESC, sensor_id) AS INTEGER) AS rank
FROM scored JOIN unusual USING (home_id, day)
WINDOW d AS (PARTITION BY home_id, day)

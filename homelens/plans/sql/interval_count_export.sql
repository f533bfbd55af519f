-- Wide CSV lines of dense daily counts, columns by recency, newest interval first.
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
), recency AS (
  SELECT home_id, sensor_id, row_number() OVER (PARTITION BY home_id ORDER BY last_seen DESC, sensor_id) AS rk
  FROM (SELECT home_id, sensor_id, max(event_time) AS last_seen FROM usable GROUP BY ALL) x
), with_grid AS (
  SELECT DISTINCT home_id FROM grid
), header AS (
  SELECT r.home_id, 1 AS line_no,
         'intervalo,fecha_completa,' || string_agg(CAST(r.sensor_id AS VARCHAR), ',' ORDER BY r.rk) AS line
  FROM recency r JOIN with_grid w ON w.home_id = r.home_id
  GROUP BY r.home_id
), body AS (
  SELECT d.home_id,
         1 + dense_rank() OVER (PARTITION BY d.home_id ORDER BY d.interval_start DESC) AS line_no,
         d.interval_start, d.n, r.rk
  FROM dense d JOIN recency r ON r.home_id = d.home_id AND r.sensor_id = d.sensor_id
)
SELECT home_id, CAST(line_no AS INTEGER) AS line_no, line FROM header
UNION ALL
SELECT home_id, CAST(line_no AS INTEGER) AS line_no,
       strftime(interval_start, '%Y-%m-%d %H:%M:%S') || ',' || strftime(interval_start, '%Y-%m-%d') || ','
       || string_agg(CAST(n AS VARCHAR), ',' ORDER BY rk) AS line
FROM body GROUP BY home_id, line_no, interval_start

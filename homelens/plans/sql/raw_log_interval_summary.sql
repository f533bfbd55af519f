-- Dense daily counts per sensor of the dated raw logs.
WITH parsed AS (
  SELECT home_id, seq, event_time, event_id,
         CASE WHEN regexp_full_match(event_time, '\d{1,2}:\d{1,2}:\d{1,2}')
               AND CAST(split_part(event_time, ':', 1) AS INTEGER) <= 23
               AND CAST(split_part(event_time, ':', 2) AS INTEGER) <= 59
               AND CAST(split_part(event_time, ':', 3) AS INTEGER) <= 59
              THEN CAST(split_part(event_time, ':', 1) AS INTEGER) * 3600
                 + CAST(split_part(event_time, ':', 2) AS INTEGER) * 60
                 + CAST(split_part(event_time, ':', 3) AS INTEGER) END AS clock_sec,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN CAST(try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS full_ts,
         CASE WHEN TRY_CAST(event_id AS DOUBLE) = floor(TRY_CAST(event_id AS DOUBLE))
              THEN CAST(TRY_CAST(event_id AS DOUBLE) AS INTEGER) END AS sensor_id
  FROM raw_logs
), valid AS (
  SELECT * FROM parsed WHERE clock_sec IS NOT NULL AND sensor_id IS NOT NULL
), segments AS (
  SELECT home_id, seq, clock_sec, sensor_id, event_time,
         CAST(sum(CASE WHEN clock_sec > prev THEN 1 ELSE 0 END)
              OVER (PARTITION BY home_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS day_index
  FROM (SELECT *, lag(clock_sec) OVER (PARTITION BY home_id ORDER BY seq) AS prev FROM valid) x
), anchors AS (
  SELECT NULLIF(regexp_extract(path, 'YH-[0-9]{8}'), '') AS home_id, max(as_of) AS anchor
  FROM dataset_catalog
  WHERE kind = 'log' AND as_of IS NOT NULL AND NULLIF(regexp_extract(path, 'YH-[0-9]{8}'), '') IS NOT NULL
  GROUP BY 1
), dated AS (
  SELECT s.home_id, s.seq, CAST(a.anchor - s.day_index AS TIMESTAMP) + to_seconds(s.clock_sec) AS ts,
         s.sensor_id, s.event_time
  FROM segments s JOIN anchors a ON a.home_id = s.home_id
  UNION ALL
  SELECT home_id, seq, full_ts, sensor_id, event_time FROM parsed
  WHERE clock_sec IS NULL AND full_ts IS NOT NULL AND sensor_id IS NOT NULL
)
, bounds AS (
  SELECT home_id, CAST(CAST(min(ts) AS DATE) AS TIMESTAMP) AS lo, CAST(CAST(max(ts) AS DATE) AS TIMESTAMP) AS hi
  FROM dated GROUP BY home_id
), grid AS (
  SELECT home_id, hi - to_seconds(k * 86400) AS interval_start
  FROM (SELECT home_id, hi, CAST(floor(epoch(hi - lo) / 86400) AS INTEGER) AS k_max FROM bounds) s,
       generate_series(1, k_max) AS t(k)
  WHERE k_max >= 1
), sensors AS (
  SELECT DISTINCT home_id, sensor_id FROM dated
), counts AS (
  SELECT g.home_id, g.interval_start, d.sensor_id, count(*) AS n
  FROM grid g JOIN dated d
    ON d.home_id = g.home_id AND d.ts >= g.interval_start AND d.ts < g.interval_start + to_seconds(86400)
  GROUP BY ALL
)
SELECT g.home_id, g.interval_start, s.sensor_id, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g JOIN sensors s ON s.home_id = g.home_id
LEFT JOIN counts c ON c.home_id = g.home_id AND c.interval_start = g.interval_start AND c.sensor_id = s.sensor_id

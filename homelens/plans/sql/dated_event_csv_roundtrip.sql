-- The dated rows of both raw-log tables, as an export to CSV files must give them back.
WITH logs AS (
  SELECT 'raw_logs' AS log, home_id, seq, event_time, event_id, marquee_text FROM raw_logs
  UNION ALL SELECT 'clock_logs', home_id, seq, event_time, event_id, marquee_text FROM clock_logs
), parsed AS (
  SELECT log, home_id, seq, event_time, event_id, marquee_text,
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
  FROM logs
), valid AS (
  SELECT * FROM parsed WHERE clock_sec IS NOT NULL AND sensor_id IS NOT NULL
), segments AS (
  SELECT log, home_id, seq, clock_sec, sensor_id, event_time, marquee_text,
         CAST(sum(CASE WHEN clock_sec > prev THEN 1 ELSE 0 END)
              OVER (PARTITION BY log, home_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS day_index
  FROM (SELECT *, lag(clock_sec) OVER (PARTITION BY log, home_id ORDER BY seq) AS prev FROM valid) x
), anchors AS (
  SELECT 'raw_logs' AS log, NULLIF(regexp_extract(path, 'YH-[0-9]{8}'), '') AS home_id, max(as_of) AS anchor
  FROM dataset_catalog
  WHERE kind = 'log' AND as_of IS NOT NULL AND NULLIF(regexp_extract(path, 'YH-[0-9]{8}'), '') IS NOT NULL
  GROUP BY 2
  UNION ALL SELECT 'clock_logs', home_id, max(as_of) FROM clock_logs GROUP BY home_id
), dated AS (
  SELECT s.log, s.home_id, s.seq, CAST(a.anchor - s.day_index AS TIMESTAMP) + to_seconds(s.clock_sec) AS ts,
         s.sensor_id, s.event_time, s.marquee_text
  FROM segments s JOIN anchors a ON a.log = s.log AND a.home_id = s.home_id
  UNION ALL
  SELECT log, home_id, seq, full_ts, sensor_id, event_time, marquee_text FROM parsed
  WHERE clock_sec IS NULL AND full_ts IS NOT NULL AND sensor_id IS NOT NULL
)
SELECT log, home_id, seq, ts, sensor_id, event_time, marquee_text FROM dated

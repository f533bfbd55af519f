-- Total and longest uninterrupted time above 0 W per home and known sensor.
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(fecha, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                 THEN CAST(try_strptime(replace(fecha, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS ts
  FROM power_readings
), dedup AS (
  SELECT * FROM parsed WHERE ts IS NOT NULL QUALIFY row_number() OVER (PARTITION BY home_id, ts ORDER BY seq) = 1
), timed AS (
  SELECT *, lead(ts) OVER w AS until, row_number() OVER w AS pos FROM dedup WINDOW w AS (PARTITION BY home_id ORDER BY ts)
), long AS (
  UNPIVOT timed ON COLUMNS(* EXCLUDE (home_id, seq, unnamed_0, fecha, consumo_total, ts, until, pos)) INTO NAME sensor VALUE watts
), active AS (
  SELECT home_id, sensor, ts, until, pos - row_number() OVER (PARTITION BY home_id, sensor ORDER BY pos) AS run
  FROM long WHERE watts > 0 AND NOT isnan(watts) AND until IS NOT NULL
), stretches AS (
  SELECT home_id, sensor, min(ts) AS start, CAST(epoch(max(until)) - epoch(min(ts)) AS BIGINT) AS sec FROM active GROUP BY home_id, sensor, run
), found AS (
  SELECT home_id, sensor, CAST(sum(sec) AS BIGINT) AS active_sec, max(sec) AS longest_sec, arg_min(start, (-sec, start)) AS longest_start
  FROM stretches GROUP BY ALL
)
SELECT h.home_id, c.sensor, coalesce(active_sec, 0) AS active_sec, coalesce(longest_sec, 0) AS longest_sec, longest_start
FROM (SELECT DISTINCT home_id FROM dedup) h CROSS JOIN (SELECT DISTINCT sensor FROM sensor_codes) c
LEFT JOIN found f ON f.home_id = h.home_id AND f.sensor = c.sensor

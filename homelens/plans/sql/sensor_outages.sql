-- Runs of 7 or more logged days of a home on which a sensor seen before reports nothing.
WITH usable AS (
  SELECT DISTINCT home_id, seq, event_time, CAST(event_id AS INTEGER) AS sensor_id FROM activity_events
  WHERE event_time IS NOT NULL AND event_id IS NOT NULL
), logged AS (
  SELECT home_id, day, row_number() OVER (PARTITION BY home_id ORDER BY day) AS no
  FROM (SELECT DISTINCT home_id, CAST(event_time AS DATE) AS day FROM usable) d
), counts AS (
  SELECT home_id, sensor_id, CAST(event_time AS DATE) AS day, count(*) AS n FROM usable GROUP BY ALL
), cells AS (
  -- every logged day from the sensor's first one on
  SELECT l.home_id, s.sensor_id, l.day, l.no, coalesce(c.n, 0) AS n
  FROM (SELECT home_id, sensor_id, min(day) AS first FROM counts GROUP BY ALL) s
  JOIN logged l ON l.home_id = s.home_id AND l.day >= s.first
  LEFT JOIN counts c ON c.home_id = s.home_id AND c.sensor_id = s.sensor_id AND c.day = l.day
), runs AS (
  SELECT *, count(*) FILTER (n > 0) OVER w AS run, avg(n) OVER w AS mean,
         min(CASE WHEN n > 0 THEN day END) OVER (PARTITION BY home_id, sensor_id ORDER BY no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS back
  FROM cells
  WINDOW w AS (PARTITION BY home_id, sensor_id ORDER BY no)
)
SELECT home_id, sensor_id, min(day) FILTER (n = 0) AS first_day, max(day) AS last_day, count(*) FILTER (n = 0) AS silent_days,
       max(back) FILTER (n = 0) AS back_day, max(mean) FILTER (n > 0) AS usual
FROM runs
GROUP BY home_id, sensor_id, run
HAVING count(*) FILTER (n = 0) >= 7

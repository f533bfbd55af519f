-- Non-noise events per home, active day and sensor, zero-filled over the home's sensors.
WITH usable AS (
  SELECT * FROM activity_events
  WHERE event_time IS NOT NULL AND event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY home_id, seq ORDER BY received_at) = 1
), clean AS (
  SELECT home_id, CAST(event_time AS DATE) AS day, event_id AS sensor_id FROM usable
  WHERE NOT (coalesce(contains(marquee_text, 'State'), false)
      OR coalesce(contains(marquee_text, 'Control'), false)
      OR coalesce(contains(marquee_text, 'W'), false)
      OR coalesce(contains(marquee_text, '°C'), false)
      OR coalesce(contains(marquee_text_2, 'Luminosidad'), false)
      OR coalesce(contains(marquee_text_2, 'red'), false)
      OR coalesce(contains(marquee_text_2, 'vecinos'), false)
      OR coalesce(contains(marquee_text_3, '-'), false))
), counts AS (
  SELECT home_id, day, sensor_id, count(*) AS n FROM clean GROUP BY ALL
), days AS (
  SELECT DISTINCT home_id, day FROM counts
), sensors AS (
  SELECT DISTINCT home_id, sensor_id FROM counts
)
SELECT d.home_id, d.day, CAST(s.sensor_id AS INTEGER) AS sensor_id, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM days d
JOIN sensors s ON s.home_id = d.home_id
LEFT JOIN counts c ON c.home_id = d.home_id AND c.day = d.day AND c.sensor_id = s.sensor_id

-- Longest time without a non-noise event per home and calendar day, empty days included.
WITH usable AS (
  SELECT * FROM activity_events
  WHERE event_time IS NOT NULL AND event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY home_id, seq ORDER BY received_at) = 1
), clean AS (
  SELECT * FROM usable
  WHERE NOT (coalesce(contains(marquee_text, 'State'), false)
      OR coalesce(contains(marquee_text, 'Control'), false)
      OR coalesce(contains(marquee_text, 'W'), false)
      OR coalesce(contains(marquee_text, '°C'), false)
      OR coalesce(contains(marquee_text_2, 'Luminosidad'), false)
      OR coalesce(contains(marquee_text_2, 'red'), false)
      OR coalesce(contains(marquee_text_2, 'vecinos'), false)
      OR coalesce(contains(marquee_text_3, '-'), false))
), edges AS (
  -- every event, and the midnight at either end of each day of the home's history
  SELECT home_id, event_time AS t, true AS is_event FROM clean
  UNION ALL
  SELECT home_id, unnest(generate_series(date_trunc('day', min(event_time)), date_trunc('day', max(event_time)) + INTERVAL 1 DAY, INTERVAL 1 DAY)), false
  FROM clean GROUP BY home_id
), stretches AS (
  SELECT home_id, t AS silence_start, is_event,
         epoch_us(lead(t) OVER (PARTITION BY home_id ORDER BY t, is_event)) - epoch_us(t) AS us
  FROM edges
)
SELECT home_id, CAST(silence_start AS DATE) AS day, CAST(count(*) FILTER (is_event) AS BIGINT) AS activity,
       arg_max(silence_start, (us, -epoch_us(silence_start))) AS silence_start, max(us) / 1e6 AS silence_sec
FROM stretches
WHERE us IS NOT NULL
GROUP BY ALL

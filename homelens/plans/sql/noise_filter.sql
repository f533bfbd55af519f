-- Distinct activity events that match no noise rule; rows without time or id stay.
WITH once AS (
  SELECT * FROM activity_events
  QUALIFY row_number() OVER (PARTITION BY home_id, seq ORDER BY received_at) = 1
)
SELECT home_id, seq, event_time AS ts, CAST(event_id AS INTEGER) AS sensor_id,
       marquee_text AS text1, marquee_text_2 AS text2, marquee_text_3 AS text3
FROM once
WHERE NOT (coalesce(contains(marquee_text, 'State'), false)
      OR coalesce(contains(marquee_text, 'Control'), false)
      OR coalesce(contains(marquee_text, 'W'), false)
      OR coalesce(contains(marquee_text, '°C'), false)
      OR coalesce(contains(marquee_text_2, 'Luminosidad'), false)
      OR coalesce(contains(marquee_text_2, 'red'), false)
      OR coalesce(contains(marquee_text_2, 'vecinos'), false)
      OR coalesce(contains(marquee_text_3, '-'), false))

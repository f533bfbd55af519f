-- Weekly change of the hours' shares of non-noise events against all earlier weeks of the home.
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
), weeks AS (
  SELECT home_id, CAST(date_trunc('week', event_time) AS DATE) AS week, count(*) AS activity FROM clean GROUP BY ALL
), hours AS (
  SELECT w.home_id, w.week, w.activity, h.hour,
         (SELECT count(*) FROM clean c WHERE c.home_id = w.home_id AND hour(c.event_time) = h.hour
            AND CAST(date_trunc('week', c.event_time) AS DATE) = w.week) AS n
  FROM weeks w, (SELECT unnest(range(24)) AS hour) h
), changes AS (
  SELECT home_id, week, activity, hour,
         round(n / activity - sum(n) OVER past / sum(activity) OVER past, 9) AS diff
  FROM hours
  WINDOW past AS (PARTITION BY home_id, hour ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT home_id, week, activity, sum(abs(diff)) / 2 AS shift,
       CAST(arg_max(hour, (diff, -hour)) FILTER (diff IS NOT NULL) AS INTEGER) AS up_hour,
       CAST(arg_min(hour, (diff, hour)) FILTER (diff IS NOT NULL) AS INTEGER) AS down_hour
FROM changes
GROUP BY ALL

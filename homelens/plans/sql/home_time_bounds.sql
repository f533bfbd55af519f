-- Earliest and latest usable event per home, and their dates.
SELECT home_id, min(event_time) AS first_ts, max(event_time) AS last_ts,
       CAST(min(event_time) AS DATE) AS first_day, CAST(max(event_time) AS DATE) AS last_day
FROM activity_events
WHERE event_time IS NOT NULL AND event_id IS NOT NULL
GROUP BY home_id

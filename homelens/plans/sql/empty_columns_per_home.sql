-- Per home, the activity columns that are null in every row.
SELECT home_id, 'event_time' AS column_name FROM activity_events GROUP BY home_id HAVING count(event_time) = 0
UNION ALL SELECT home_id, 'event_id' FROM activity_events GROUP BY home_id HAVING count(event_id) = 0
UNION ALL SELECT home_id, 'marquee_text' FROM activity_events GROUP BY home_id HAVING count(marquee_text) = 0
UNION ALL SELECT home_id, 'marquee_text_2' FROM activity_events GROUP BY home_id HAVING count(marquee_text_2) = 0
UNION ALL SELECT home_id, 'marquee_text_3' FROM activity_events GROUP BY home_id HAVING count(marquee_text_3) = 0
UNION ALL SELECT home_id, 'event_source_type' FROM activity_events GROUP BY home_id HAVING count(event_source_type) = 0
UNION ALL SELECT home_id, 'icon_src' FROM activity_events GROUP BY home_id HAVING count(icon_src) = 0
UNION ALL SELECT home_id, 'extra_column' FROM activity_events GROUP BY home_id HAVING count(extra_column) = 0

-- Distinct catalog entries and distinct source rows per kind and home.
WITH entries AS (
  SELECT kind, NULLIF(regexp_extract(path, 'YH-[0-9]{8}'), '') AS home_id, count(*) AS entries
  FROM (SELECT DISTINCT * FROM dataset_catalog) c
  WHERE kind IN ('consumo', 'actividad', 'log', 'intervalos')
  GROUP BY ALL
), data AS (
  SELECT 'consumo' AS kind, home_id, count(DISTINCT seq) AS n_rows FROM power_readings GROUP BY ALL
  UNION ALL SELECT 'actividad', home_id, count(DISTINCT seq) FROM activity_events GROUP BY ALL
  UNION ALL SELECT 'log', home_id, count(DISTINCT seq) FROM raw_logs GROUP BY ALL
  UNION ALL
  SELECT 'intervalos', NULLIF(regexp_extract(path, 'YH-[0-9]{8}'), ''), count(DISTINCT (path, line_no))
  FROM count_file_lines GROUP BY ALL
)
SELECT coalesce(e.kind, d.kind) AS kind, coalesce(e.home_id, d.home_id) AS home_id,
       CAST(coalesce(entries, 0) AS BIGINT) AS entries, CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows
FROM entries e FULL JOIN data d ON e.kind = d.kind AND e.home_id IS NOT DISTINCT FROM d.home_id

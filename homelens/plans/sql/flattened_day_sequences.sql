-- One standardized feature row per interval line of a count file: oldest day first, newest step first.
WITH lines AS (
  SELECT path, line_no, regexp_replace(line, '\r$', '') AS line FROM count_file_lines
), kept AS (
  SELECT * FROM lines WHERE line <> ''
), header AS (
  SELECT path, string_split(line, ',') AS f FROM kept WHERE line_no = 1
), header_ids AS (
  SELECT path, i, CAST(TRY_CAST(trim(f[i]) AS DOUBLE) AS INTEGER) AS sensor_id
  FROM header, generate_series(3, len(f)) AS t(i)
), body AS (
  SELECT path, line_no, string_split(line, ',') AS f FROM kept WHERE line_no > 1
), cells AS (
  SELECT path, line_no,
         CASE WHEN regexp_full_match(f[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END AS interval_start,
         i, TRY_CAST(trim(f[i]) AS BIGINT) AS n
  FROM body, generate_series(3, len(f)) AS t(i)
), steps AS (
  SELECT c.path, c.line_no, CAST(c.interval_start AS TIMESTAMP) AS interval_start, h.sensor_id, coalesce(c.n, 0) AS n
  FROM cells c JOIN header_ids h ON h.path = c.path AND h.i = c.i
  WHERE c.interval_start IS NOT NULL AND h.sensor_id IS NOT NULL
), features AS (
  SELECT DISTINCT path, line_no, interval_start, -1 AS feature,
         CAST(hour(interval_start) * 3600 + minute(interval_start) * 60 + second(interval_start) AS DOUBLE) AS value
  FROM steps
  UNION ALL
  SELECT path, line_no, interval_start, sensor_id, CAST(n AS DOUBLE) FROM steps
), z AS (
  SELECT path, line_no, interval_start, feature,
         CASE WHEN stddev_pop(value) OVER w = 0 THEN 0.0
              ELSE (value - avg(value) OVER w) / stddev_pop(value) OVER w END AS z
  FROM features
  WINDOW w AS (PARTITION BY path, feature)
), flat AS (
  SELECT path, line_no, interval_start, list(z ORDER BY feature) AS features FROM z GROUP BY ALL
)
SELECT path,
       row_number() OVER (PARTITION BY path ORDER BY CAST(interval_start AS DATE), interval_start DESC, line_no) AS pos,
       NULLIF(regexp_extract(path, 'YH-[0-9]{8}'), '') AS home_id, CAST(interval_start AS DATE) AS day, interval_start, features
FROM flat

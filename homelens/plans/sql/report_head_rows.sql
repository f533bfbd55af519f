-- Each home's first 5000 workbook rows by seq, before parsing.
SELECT home_id, seq, pos FROM (
  SELECT home_id, seq, CAST(row_number() OVER (PARTITION BY home_id ORDER BY seq) AS BIGINT) AS pos FROM power_readings
) r WHERE pos <= 5000

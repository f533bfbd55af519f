-- Totals, peaks, box statistics and the home's peak power per home and sensor.
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(fecha, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                 THEN CAST(try_strptime(replace(fecha, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS ts
  FROM power_readings
), good AS (
  SELECT * FROM parsed WHERE ts IS NOT NULL
), dedup AS (
  SELECT * FROM good QUALIFY row_number() OVER (PARTITION BY home_id, ts ORDER BY seq) = 1
), positioned AS (
  SELECT *, row_number() OVER (PARTITION BY home_id ORDER BY seq) AS pos FROM dedup
), long AS (
  SELECT home_id, seq, ts, pos, sensor, CASE WHEN isnan(watts) THEN NULL ELSE watts END AS watts
  FROM (SELECT home_id, seq, ts, pos, luz_pasillo, luz_cocina, luz_salon, luz_bano, luz_dormitorio, luz_entrada, enchufe_salon, persiana_salon, puerta, sensor_movimiento_salon, sensor_movimiento_pasillo, enchufe_cocina, persiana_salida, boton, temperatura, temperatura_salon, temperatura_pasillo, zwave, porterillo, smartimplant, cuarto_lavadora, persiana_dormitorio, descolgar, luminosidad_salon, luminosidad_pasillo, otro, enchufe_despacho, bomba_calor FROM positioned) UNPIVOT INCLUDE NULLS (watts FOR sensor IN (luz_pasillo, luz_cocina, luz_salon, luz_bano, luz_dormitorio, luz_entrada, enchufe_salon, persiana_salon, puerta, sensor_movimiento_salon, sensor_movimiento_pasillo, enchufe_cocina, persiana_salida, boton, temperatura, temperatura_salon, temperatura_pasillo, zwave, porterillo, smartimplant, cuarto_lavadora, persiana_dormitorio, descolgar, luminosidad_salon, luminosidad_pasillo, otro, enchufe_despacho, bomba_calor)) u
), marks AS (
  SELECT *,
    last_value(CASE WHEN watts IS NOT NULL THEN pos END IGNORE NULLS)
      OVER (PARTITION BY home_id, sensor ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_pos,
    last_value(watts IGNORE NULLS)
      OVER (PARTITION BY home_id, sensor ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_val,
    first_value(CASE WHEN watts IS NOT NULL THEN pos END IGNORE NULLS)
      OVER (PARTITION BY home_id, sensor ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_pos,
    first_value(watts IGNORE NULLS)
      OVER (PARTITION BY home_id, sensor ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_val
  FROM long
), filled AS (
  SELECT home_id, sensor, CAST(pos AS BIGINT) AS pos, ts,
         CASE WHEN watts IS NOT NULL THEN watts
              WHEN p_pos IS NOT NULL AND n_pos IS NOT NULL THEN p_val + (n_val - p_val) * (pos - p_pos) / (n_pos - p_pos)
              WHEN p_pos IS NOT NULL THEN p_val END AS watts
  FROM marks
), sorted AS (
  SELECT home_id, sensor, list(watts ORDER BY watts) AS v, count(*) AS n
  FROM filled WHERE watts IS NOT NULL GROUP BY ALL
), qpos AS (
  SELECT *, greatest(least(n * 0.25 - 0.5, n - 1), 0) AS p1,
            greatest(least(n * 0.5 - 0.5, n - 1), 0) AS p2,
            greatest(least(n * 0.75 - 0.5, n - 1), 0) AS p3
  FROM sorted
), quart AS (
  SELECT home_id, sensor, n, v,
    v[CAST(floor(p1) AS INTEGER) + 1] + (v[CAST(ceil(p1) AS INTEGER) + 1] - v[CAST(floor(p1) AS INTEGER) + 1]) * (p1 - floor(p1)) AS q1,
    v[CAST(floor(p2) AS INTEGER) + 1] + (v[CAST(ceil(p2) AS INTEGER) + 1] - v[CAST(floor(p2) AS INTEGER) + 1]) * (p2 - floor(p2)) AS median,
    v[CAST(floor(p3) AS INTEGER) + 1] + (v[CAST(ceil(p3) AS INTEGER) + 1] - v[CAST(floor(p3) AS INTEGER) + 1]) * (p3 - floor(p3)) AS q3
  FROM qpos
), box AS (
  SELECT home_id, sensor, CAST(n AS BIGINT) AS n, q1, median, q3,
    list_min(list_filter(v, lambda x: x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1))) AS lower_whisker,
    list_max(list_filter(v, lambda x: x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1))) AS upper_whisker,
    CAST(len(list_filter(v, lambda x: x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))) AS BIGINT) AS n_outliers
  FROM quart
), totals AS (
  SELECT home_id, sensor, coalesce(sum(watts), 0.0) AS total,
         max(CASE WHEN sensor IN ('luz_pasillo', 'luz_cocina', 'luz_salon', 'luz_bano', 'luz_dormitorio', 'luz_entrada', 'enchufe_salon', 'persiana_salon', 'puerta', 'sensor_movimiento_salon', 'sensor_movimiento_pasillo', 'enchufe_cocina', 'persiana_salida', 'boton', 'temperatura', 'temperatura_salon', 'temperatura_pasillo', 'zwave', 'porterillo', 'smartimplant', 'cuarto_lavadora', 'persiana_dormitorio', 'descolgar', 'luminosidad_salon', 'luminosidad_pasillo') THEN watts END) AS peak
  FROM long GROUP BY ALL
), home_peak AS (
  SELECT home_id, max(watts) AS peak_power FROM long WHERE sensor IN ('luz_pasillo', 'luz_cocina', 'luz_salon', 'luz_bano', 'luz_dormitorio', 'luz_entrada', 'enchufe_salon', 'persiana_salon', 'puerta', 'sensor_movimiento_salon', 'sensor_movimiento_pasillo', 'enchufe_cocina', 'persiana_salida', 'boton', 'temperatura', 'temperatura_salon', 'temperatura_pasillo', 'zwave', 'porterillo', 'smartimplant', 'cuarto_lavadora', 'persiana_dormitorio', 'descolgar', 'luminosidad_salon', 'luminosidad_pasillo') GROUP BY home_id
)
SELECT t.home_id, t.sensor, t.total, t.peak, b.q1, b.median, b.q3, b.lower_whisker, b.upper_whisker, b.n_outliers, h.peak_power
FROM totals t
LEFT JOIN box b ON b.home_id = t.home_id AND b.sensor = t.sensor
LEFT JOIN home_peak h ON h.home_id = t.home_id

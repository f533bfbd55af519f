-- Peak known-sensor reading per home and the days between its first and last reading dates.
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
)
SELECT d.home_id, p.peak_power, CAST(date_diff('day', CAST(min(d.ts) AS DATE), CAST(max(d.ts) AS DATE)) AS INTEGER) AS selected_span_days
FROM dedup d LEFT JOIN (SELECT home_id, max(watts) AS peak_power FROM long WHERE sensor IN ('luz_pasillo', 'luz_cocina', 'luz_salon', 'luz_bano', 'luz_dormitorio', 'luz_entrada', 'enchufe_salon', 'persiana_salon', 'puerta', 'sensor_movimiento_salon', 'sensor_movimiento_pasillo', 'enchufe_cocina', 'persiana_salida', 'boton', 'temperatura', 'temperatura_salon', 'temperatura_pasillo', 'zwave', 'porterillo', 'smartimplant', 'cuarto_lavadora', 'persiana_dormitorio', 'descolgar', 'luminosidad_salon', 'luminosidad_pasillo') GROUP BY home_id) p
  ON p.home_id = d.home_id
GROUP BY d.home_id, p.peak_power

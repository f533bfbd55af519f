-- Long typed readings of every row whose time parses; repeated instants kept.
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(fecha, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                 THEN CAST(try_strptime(replace(fecha, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS ts
  FROM power_readings
)
SELECT home_id, seq, ts, sensor, CASE WHEN isnan(watts) THEN NULL ELSE watts END AS watts
FROM (SELECT home_id, seq, ts, luz_pasillo, luz_cocina, luz_salon, luz_bano, luz_dormitorio, luz_entrada, enchufe_salon, persiana_salon, puerta, sensor_movimiento_salon, sensor_movimiento_pasillo, enchufe_cocina, persiana_salida, boton, temperatura, temperatura_salon, temperatura_pasillo, zwave, porterillo, smartimplant, cuarto_lavadora, persiana_dormitorio, descolgar, luminosidad_salon, luminosidad_pasillo, otro, enchufe_despacho, bomba_calor FROM parsed WHERE ts IS NOT NULL) UNPIVOT INCLUDE NULLS (watts FOR sensor IN (luz_pasillo, luz_cocina, luz_salon, luz_bano, luz_dormitorio, luz_entrada, enchufe_salon, persiana_salon, puerta, sensor_movimiento_salon, sensor_movimiento_pasillo, enchufe_cocina, persiana_salida, boton, temperatura, temperatura_salon, temperatura_pasillo, zwave, porterillo, smartimplant, cuarto_lavadora, persiana_dormitorio, descolgar, luminosidad_salon, luminosidad_pasillo, otro, enchufe_despacho, bomba_calor)) u

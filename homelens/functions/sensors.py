"""Sensor columns of the consumption workbooks."""

from __future__ import annotations

# The 25 known sensors, in dictionary order (codes 00 to 24).
KNOWN_SENSORS: tuple[str, ...] = (
    "luz_pasillo",
    "luz_cocina",
    "luz_salon",
    "luz_bano",
    "luz_dormitorio",
    "luz_entrada",
    "enchufe_salon",
    "persiana_salon",
    "puerta",
    "sensor_movimiento_salon",
    "sensor_movimiento_pasillo",
    "enchufe_cocina",
    "persiana_salida",
    "boton",
    "temperatura",
    "temperatura_salon",
    "temperatura_pasillo",
    "zwave",
    "porterillo",
    "smartimplant",
    "cuarto_lavadora",
    "persiana_dormitorio",
    "descolgar",
    "luminosidad_salon",
    "luminosidad_pasillo",
)

# Sensor columns that appear in workbooks but are not in the dictionary.
EXTRA_SENSORS: tuple[str, ...] = ("otro", "enchufe_despacho", "bomba_calor")

# Every series the consumption report charts; the logger's own total and the index
# and time columns are not sensors.
ALL_SENSORS: tuple[str, ...] = KNOWN_SENSORS + EXTRA_SENSORS
NON_SENSOR_COLUMNS: tuple[str, ...] = ("unnamed_0", "fecha", "consumo_total")

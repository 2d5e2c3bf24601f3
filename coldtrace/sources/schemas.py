"""Declared schemas of the seven raw tables.

Types are declared once here and never inferred at read time, so a file
whose columns drift from the declaration fails instead of loading quietly.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()
_B = T.BooleanType()
_TS = T.TimestampType()
_DATE = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRODUCTS = _struct(
    ("product_id", _S), ("product_name", _S), ("safe_temp_min_c", _D), ("safe_temp_max_c", _D)
)
CARRIERS = _struct(
    ("carrier_id", _S), ("carrier_name", _S), ("fuel_type", _S),
    ("emissions_factor_kg_co2_per_km", _D),
)
ROUTES = _struct(
    ("route_id", _S), ("origin", _S), ("destination", _S), ("transport_mode", _S),
    ("distance_km", _D),
)
SHIPMENTS = _struct(
    ("shipment_id", _S), ("product_id", _S), ("route_id", _S), ("carrier_id", _S),
    ("ship_date", _DATE),
)
SHIPMENT_LEGS = _struct(
    ("leg_id", _S), ("shipment_id", _S), ("leg_sequence", _L), ("device_id", _S),
    ("planned_distance_km", _D), ("leg_start_ts", _TS), ("leg_end_ts", _TS),
    ("is_final_leg", _B), ("has_cold_chain_break", _B),
)
SENSOR_READINGS = _struct(
    ("reading_id", _S), ("leg_id", _S), ("device_id", _S), ("reading_ts", _TS),
    ("ingested_at", _TS), ("temperature_value", _D), ("temperature_unit", _S),
)
SHIPMENT_EVENTS = _struct(
    ("event_id", _S), ("shipment_id", _S), ("leg_id", _S), ("event_type", _S),
    ("event_ts", _TS), ("ingested_at", _TS),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "carriers": CARRIERS,
    "routes": ROUTES,
    "shipments": SHIPMENTS,
    "shipment_legs": SHIPMENT_LEGS,
    "sensor_readings": SENSOR_READINGS,
    "shipment_events": SHIPMENT_EVENTS,
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Declared key of each raw table.
RAW_KEYS: dict[str, str] = {
    "products": "product_id",
    "carriers": "carrier_id",
    "routes": "route_id",
    "shipments": "shipment_id",
    "shipment_legs": "leg_id",
    "sensor_readings": "reading_id",
    "shipment_events": "event_id",
}

# Columns declared not null on the raw tables (keys included).
RAW_NOT_NULL: dict[str, tuple[str, ...]] = {
    "products": ("product_id", "safe_temp_min_c", "safe_temp_max_c"),
    "carriers": ("carrier_id",),
    "routes": ("route_id",),
    "shipments": ("shipment_id", "carrier_id"),
    "shipment_legs": ("leg_id", "shipment_id", "device_id"),
    "sensor_readings": ("reading_id", "leg_id"),
    "shipment_events": ("event_id", "shipment_id", "leg_id"),
}

# Accepted values of the enumerated raw columns, as (table, column) -> values.
ACCEPTED_VALUES: dict[tuple[str, str], tuple[str, ...]] = {
    ("carriers", "fuel_type"): ("diesel", "biodiesel", "electric", "jet_fuel", "marine_diesel"),
    ("routes", "transport_mode"): ("truck", "rail", "air", "sea"),
    ("sensor_readings", "temperature_unit"): ("C", "F"),
    ("shipment_events", "event_type"): ("picked_up", "arrived_checkpoint", "delivered"),
}

# Declared references between raw tables: (child, column, parent, parent column).
RAW_RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("shipments", "product_id", "products", "product_id"),
    ("shipments", "route_id", "routes", "route_id"),
    ("shipments", "carrier_id", "carriers", "carrier_id"),
    ("shipment_legs", "shipment_id", "shipments", "shipment_id"),
    ("sensor_readings", "leg_id", "shipment_legs", "leg_id"),
    ("shipment_events", "shipment_id", "shipments", "shipment_id"),
    ("shipment_events", "leg_id", "shipment_legs", "leg_id"),
)

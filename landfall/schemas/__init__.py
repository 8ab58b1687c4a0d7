"""Declared output schemas and their Spark and Avro forms."""

from landfall.schemas.declared import (
    EARTHQUAKE_AVRO,
    EARTHQUAKE_PARQUET,
    FAN_ENGAGEMENT,
    IMPLEMENT_SENSORS,
    VEHICLE_TELEMETRY,
    Field,
    Schema,
    schema_from_rows,
)

__all__ = [
    "EARTHQUAKE_AVRO",
    "EARTHQUAKE_PARQUET",
    "FAN_ENGAGEMENT",
    "IMPLEMENT_SENSORS",
    "VEHICLE_TELEMETRY",
    "Field",
    "Schema",
    "schema_from_rows",
]

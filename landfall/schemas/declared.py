"""A small declared-schema model: fields with Avro types, logical types and nullability.

One declaration yields the Spark ``StructType`` the jobs build, the Avro schema
JSON handed to the Avro writer, and the order in which fields are conformed.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from typing import Iterable

from pyspark.sql import types as T

from landfall import session

_DECIMAL = re.compile(r"^decimal\((\d+),\s*(\d+)\)$")


@dataclass(frozen=True)
class Field:
    """One declared field.

    ``type`` is an Avro type name (``string``, ``int``, ``long``, ``float``,
    ``double``, ``boolean``, ``bytes``, ``record`` or ``map<float>``);
    ``logical`` is null or one of ``timestamp-millis``, ``date``,
    ``time-millis`` and ``decimal(p,s)``.
    """

    name: str
    type: str
    logical: str | None = None
    required: bool = True
    fields: tuple["Field", ...] = field(default=())

    def spark_type(self, parquet: bool = False) -> T.DataType:
        if self.type == "record":
            return T.StructType(
                [T.StructField(f.name, f.spark_type(parquet), not f.required) for f in self.fields]
            )
        if self.type == "map<float>":
            return T.MapType(T.StringType(), T.FloatType(), False)
        if self.logical == "timestamp-millis":
            return T.TimestampNTZType() if parquet else T.TimestampType()
        if self.logical == "date":
            return T.DateType()
        if self.logical == "time-millis":
            return T.IntegerType()
        if self.logical and self.logical.startswith("decimal"):
            p, s = decimal_parts(self.logical)
            return T.DecimalType(p, s)
        return {
            "string": T.StringType(),
            "int": T.IntegerType(),
            "long": T.LongType(),
            "float": T.FloatType(),
            "double": T.DoubleType(),
            "boolean": T.BooleanType(),
            "bytes": T.BinaryType(),
        }[self.type]

    def avro_type(self, path: str) -> object:
        if self.type == "record":
            base: object = {
                "type": "record",
                "name": path.replace(".", "_"),
                "fields": [f.avro_field(f"{path}.{f.name}") for f in self.fields],
            }
        elif self.type == "map<float>":
            base = {"type": "map", "values": "float"}
        elif self.logical and self.logical.startswith("decimal"):
            p, s = decimal_parts(self.logical)
            base = {"type": "bytes", "logicalType": "decimal", "precision": p, "scale": s}
        elif self.logical:
            base = {"type": self.type, "logicalType": self.logical}
        else:
            base = self.type
        return base if self.required else ["null", base]

    def avro_field(self, path: str) -> dict:
        out: dict = {"name": self.name, "type": self.avro_type(path)}
        if not self.required:
            out["default"] = None
        return out

    def leaves(self) -> int:
        return sum(f.leaves() for f in self.fields) if self.type == "record" else 1


def decimal_parts(logical: str) -> tuple[int, int]:
    m = _DECIMAL.match(logical)
    if not m:
        raise ValueError(f"not a decimal logical type: {logical}")
    return int(m.group(1)), int(m.group(2))


@dataclass(frozen=True)
class Schema:
    """A declared record schema: a name and its top-level fields in order."""

    name: str
    fields: tuple[Field, ...]

    def spark_type(self, parquet: bool = False) -> T.StructType:
        return T.StructType(
            [T.StructField(f.name, f.spark_type(parquet), not f.required) for f in self.fields]
        )

    def avro_json(self, record_name: str | None = None) -> str:
        name = record_name or _record_name(self.name)
        return json.dumps(
            {
                "type": "record",
                "name": name,
                "fields": [f.avro_field(f"{name}.{f.name}") for f in self.fields],
            }
        )

    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def leaves(self) -> int:
        return sum(f.leaves() for f in self.fields)

    def renamed(self, name: str, **renames: str) -> "Schema":
        """A copy with fields renamed at any depth (old name -> new name)."""

        def walk(fs: tuple[Field, ...]) -> tuple[Field, ...]:
            return tuple(
                Field(renames.get(f.name, f.name), f.type, f.logical, f.required, walk(f.fields))
                for f in fs
            )

        return Schema(name, walk(self.fields))


def _record_name(schema_name: str) -> str:
    return "".join(part.capitalize() for part in schema_name.split("_")) or "Record"


def schema_from_rows(name: str, rows: Iterable[tuple[str, str, str | None, bool]]) -> Schema:
    """Build a nested schema from (dotted path, type, logical type, required) rows in order."""
    root: dict = {"children": {}, "order": []}
    for path, ftype, logical, required in rows:
        node = root
        parts = path.split(".")
        for part in parts[:-1]:
            node = node["children"][part]
        leaf = parts[-1]
        node["children"][leaf] = {
            "type": ftype,
            "logical": logical,
            "required": bool(required),
            "children": {},
            "order": [],
        }
        node["order"].append(leaf)

    def build(node: dict) -> tuple[Field, ...]:
        out = []
        for key in node["order"]:
            child = node["children"][key]
            out.append(Field(key, child["type"], child["logical"], child["required"], build(child)))
        return tuple(out)

    return Schema(name, build(root))


# Declared schemas of the three ingestion jobs: field names, Avro types, logical
# types and nullability exactly as the jobs' consumers expect them.

# Earthquake records written to Avro: every field required.
EARTHQUAKE_AVRO = Schema(
    "earthquake",
    (
        Field("UTC_Date", "long", "timestamp-millis"),
        Field("Profundity", "string"),
        Field("Magnitude", "string"),
        Field("Date", "int", "date"),
        Field("Hour", "int", "time-millis"),
        Field("Location", "string"),
        Field("Latitude", "bytes", "decimal(5,3)"),
        Field("Longitude", "bytes", "decimal(6,3)"),
    ),
)

# Earthquake records written to Parquet: the same fields, all nullable.
EARTHQUAKE_PARQUET = Schema(
    "earthquake",
    tuple(Field(f.name, f.type, f.logical, False) for f in EARTHQUAKE_AVRO.fields),
)

# Fan-engagement records written to Avro: every field required.
FAN_ENGAGEMENT = Schema(
    "fan_engagement",
    (
        Field("FanID", "string"),
        Field("RaceID", "string"),
        Field("Timestamp", "string"),
        Field("Timestamp_unix", "long", "timestamp-millis"),
        Field("ViewerLocationCountry", "string"),
        Field("DeviceType", "string"),
        Field("EngagementMetric_secondswatched", "int"),
        Field("PredictionClicked", "boolean"),
        Field("MerchandisingClicked", "boolean"),
    ),
)

# Vehicle telemetry written to Avro.  The input key "Component Temperatures_C"
# holds a space, which Avro names may not; it is written as
# "Component_Temperatures_C".
VEHICLE_TELEMETRY = Schema(
    "vehicle_telemetry",
    (
        Field("Vehicle_ID", "string"),
        Field("Timestamp", "string"),
        Field(
            "GPS_Coordinates",
            "record",
            fields=(Field("Latitude", "double"), Field("Longitude", "double")),
        ),
        Field("Engine_RPM", "int"),
        Field("Engine_Load_Percentage", "int"),
        Field("Fuel_Level_Percentage", "int"),
        Field("Fuel_Consumption_Rate_L_hr", "float"),
        Field("Speed_km_h", "float"),
        Field("Odometer_km", "float"),
        Field("Operating_Hours", "float"),
        Field("Hydraulic_Pressure_psi", "int"),
        Field("Hydraulic_Fluid_Temp_C", "int"),
        Field("Engine_Coolant_Temp_C", "int"),
        Field("Battery_Voltage_V", "float"),
        Field("Gear_Engaged", "string"),
        Field("Accelerator_Pedal_Position_Percentage", "int"),
        Field("Brake_Pedal_Position_Percentage", "int"),
        Field(
            "Diagnostic_Data",
            "record",
            required=False,
            fields=(
                Field("Error_Code", "string", required=False),
                Field(
                    "Warning_Lights",
                    "record",
                    fields=(Field("CheckEngineLight", "string"), Field("LowOilPressure", "string")),
                ),
                Field(
                    "Component_Temperatures_C",
                    "record",
                    fields=(
                        Field("Engine", "int"),
                        Field("Transmission", "int"),
                        Field("HydraulicSystem", "int"),
                    ),
                ),
                Field(
                    "Vibration",
                    "record",
                    fields=(
                        Field("Vibration_Index_X", "float"),
                        Field("Vibration_Index_Y", "float"),
                        Field("Vibration_Index_Z", "float"),
                    ),
                ),
                Field("Component_Wear_Indicators", "map<float>"),
            ),
        ),
    ),
)

# Implement sensor records written to Parquet: one nullable struct column,
# every level nullable.
IMPLEMENT_SENSORS = Schema(
    "implement_sensors",
    (
        Field(
            "Implement",
            "record",
            required=False,
            fields=(
                Field("Implement_ID", "string", required=False),
                Field(
                    "Section_Control_Status",
                    "record",
                    required=False,
                    fields=(
                        Field("Section1", "string", required=False),
                        Field("Section2", "string", required=False),
                        Field("Section3", "string", required=False),
                    ),
                ),
                Field("Flow_Rate_L_min", "double", required=False),
                Field("Seed_Rate_seeds_per_sq_m", "double", required=False),
                Field(
                    "Yield_Monitor_Data",
                    "record",
                    required=False,
                    fields=(
                        Field("Yield_Moisture_Content_Percentage", "double", required=False),
                        Field("Yield_Mass_Flow_Rate_kg_s", "double", required=False),
                        Field("Yield_Rate_Per_Hectare_kg_ha", "double", required=False),
                    ),
                ),
                Field(
                    "Soil_Sensor_Data",
                    "record",
                    required=False,
                    fields=(
                        Field("Soil_Moisture_Percentage", "double", required=False),
                        Field("Soil_Temperature_C", "double", required=False),
                        Field(
                            "Soil_Nutrient_Levels",
                            "record",
                            required=False,
                            fields=(
                                Field("Nitrogen_ppm", "long", required=False),
                                Field("Phosphorus_ppm", "long", required=False),
                                Field("Potassium_ppm", "long", required=False),
                            ),
                        ),
                    ),
                ),
            ),
        ),
    ),
)


session.send_with_tasks(__name__)

"""Farm-vehicle typing: telemetry projection, diagnostics normalisation, implement extraction.

Each line is parsed once as strict JSON.  Lines that are JSON objects feed two
branches, each of which rejects only what breaks its own schema:

* Telemetry: the scalar readings typed (strings as JSON strings; int fields
  from JSON integers, integral numbers or integer-valued strings; float fields
  from numbers or numeric strings, narrowed to 32-bit floats), the GPS pair
  rebuilt from numbers, and diagnostics normalised.  Any absent, null or
  untypable required field, absent GPS or a diagnostics error rejects the line.
* Diagnostics: absent, null or empty gives null.  Otherwise absent lights take
  "", temperatures 0 (numbers truncate toward zero, integer strings convert),
  vibration 0.0 and the wear map {}; a sub-object given as null takes its
  defaults; a value that cannot convert is an error.  The input key
  ``Component Temperatures_C`` is written as ``Component_Temperatures_C``.
* Implement: absent or null gives no record; ``{}`` gives a record.  Yield and
  soil groups are always rebuilt (null leaves when absent); section status and
  nutrient levels pass through, so may be null.  Leaves are typed without
  defaults; a leaf that cannot type rejects the implement.

Work is staged in projections: first every sub-value by path, then its JSON
kind, then the typed values, so each is computed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import jsontext as J
from landfall.schemas.declared import IMPLEMENT_SENSORS, VEHICLE_TELEMETRY

TEMPERATURES_KEY = "Component Temperatures_C"
TELEMETRY_SCALARS = [f for f in VEHICLE_TELEMETRY.fields if f.type not in ("record",)]
LIGHTS = ("CheckEngineLight", "LowOilPressure")
TEMPERATURES = ("Engine", "Transmission", "HydraulicSystem")
VIBRATION = ("Vibration_Index_X", "Vibration_Index_Y", "Vibration_Index_Z")
SECTIONS = ("Section1", "Section2", "Section3")
YIELD = ("Yield_Moisture_Content_Percentage", "Yield_Mass_Flow_Rate_kg_s", "Yield_Rate_Per_Hectare_kg_ha")
SOIL = ("Soil_Moisture_Percentage", "Soil_Temperature_C")
NUTRIENTS = ("Nitrogen_ppm", "Phosphorus_ppm", "Potassium_ppm")

# Sub-values read from each parsed line: column name -> path of object keys.
_PATHS: dict[str, tuple[str, ...]] = {
    **{f"t_{f.name}": (f.name,) for f in TELEMETRY_SCALARS},
    "gps": ("GPS_Coordinates",),
    "gps_lat": ("GPS_Coordinates", "Latitude"),
    "gps_lon": ("GPS_Coordinates", "Longitude"),
    "dd": ("Diagnostic_Data",),
    "dd_err": ("Diagnostic_Data", "Error_Code"),
    "dd_wl": ("Diagnostic_Data", "Warning_Lights"),
    **{f"dd_wl_{n}": ("Diagnostic_Data", "Warning_Lights", n) for n in LIGHTS},
    "dd_ct": ("Diagnostic_Data", TEMPERATURES_KEY),
    **{f"dd_ct_{n}": ("Diagnostic_Data", TEMPERATURES_KEY, n) for n in TEMPERATURES},
    "dd_vib": ("Diagnostic_Data", "Vibration"),
    **{f"dd_vib_{n}": ("Diagnostic_Data", "Vibration", n) for n in VIBRATION},
    "dd_wear": ("Diagnostic_Data", "Component_Wear_Indicators"),
    "im": ("Implement",),
    "im_id": ("Implement", "Implement_ID"),
    "im_scs": ("Implement", "Section_Control_Status"),
    **{f"im_scs_{n}": ("Implement", "Section_Control_Status", n) for n in SECTIONS},
    "im_flow": ("Implement", "Flow_Rate_L_min"),
    "im_seed": ("Implement", "Seed_Rate_seeds_per_sq_m"),
    "im_ymd": ("Implement", "Yield_Monitor_Data"),
    **{f"im_ymd_{n}": ("Implement", "Yield_Monitor_Data", n) for n in YIELD},
    "im_ssd": ("Implement", "Soil_Sensor_Data"),
    **{f"im_ssd_{n}": ("Implement", "Soil_Sensor_Data", n) for n in SOIL},
    "im_snl": ("Implement", "Soil_Sensor_Data", "Soil_Nutrient_Levels"),
    **{f"im_snl_{n}": ("Implement", "Soil_Sensor_Data", "Soil_Nutrient_Levels", n) for n in NUTRIENTS},
}


GROUPS = ("gps", "dd", "dd_wl", "dd_ct", "dd_vib", "dd_wear", "im", "im_scs", "im_ymd", "im_ssd", "im_snl")


ROOT = "_json"


def _loc(name: str) -> J.Loc:
    return J.at(ROOT, *_PATHS[name])


def _t(name: str) -> str:
    return J.ident(f"_t_{name}")


def _k(name: str) -> str:
    return J.ident(f"_k_{name}")


def _r(name: str) -> str:
    return J.ident(f"_r_{name}")


def _v(name: str) -> str:
    return J.ident(f"_v_{name}")


def _absent(name: str) -> str:
    return f"{_k(name)} IN ('absent', 'null')"


def _present(name: str) -> str:
    return f"NOT ({_absent(name)})"


def _group_bad(name: str) -> str:
    """A group that is present, not null and not an object."""
    return f"({_present(name)} AND {_k(name)} != 'object')"


def _bad(path: str, value: str) -> str:
    """A present, non-null source value that gave no typed value."""
    return f"({_present(path)} AND {value} IS NULL)"


def _or(*parts: str) -> str:
    return "(" + " OR ".join(parts) + ")"


def _struct(fields: list[tuple[str, str]]) -> str:
    return "named_struct(" + ", ".join(f"{J.sql_string(name)}, {expr}" for name, expr in fields) + ")"


# The typed leaves: output name -> (path name, how it types).
_TELEMETRY_LEAVES = {
    **{f.name: (f"t_{f.name}", f.type) for f in TELEMETRY_SCALARS},
    "Latitude": ("gps_lat", "double"),
    "Longitude": ("gps_lon", "double"),
}
_DIAG_LEAVES = {
    "d_Error_Code": ("dd_err", "string"),
    **{f"d_{n}": (f"dd_wl_{n}", "string") for n in LIGHTS},
    **{f"d_{n}": (f"dd_ct_{n}", "truncated") for n in TEMPERATURES},
    **{f"d_{n}": (f"dd_vib_{n}", "float_or_bool") for n in VIBRATION},
}
_IMPLEMENT_LEAVES = {
    "i_Implement_ID": ("im_id", "string"),
    **{f"i_{n}": (f"im_scs_{n}", "string") for n in SECTIONS},
    "i_Flow_Rate_L_min": ("im_flow", "double"),
    "i_Seed_Rate_seeds_per_sq_m": ("im_seed", "double"),
    **{f"i_{n}": (f"im_ymd_{n}", "double") for n in YIELD},
    **{f"i_{n}": (f"im_ssd_{n}", "double") for n in SOIL},
    **{f"i_{n}": (f"im_snl_{n}", "long_number") for n in NUTRIENTS},
}
_LEAVES = {**_TELEMETRY_LEAVES, **_DIAG_LEAVES, **_IMPLEMENT_LEAVES}
_DEFAULTS = {**{f"d_{n}": "''" for n in LIGHTS}, **{f"d_{n}": "0" for n in TEMPERATURES}, **{f"d_{n}": "CAST(0.0 AS FLOAT)" for n in VIBRATION}}


def _raw(path: str, how: str) -> str:
    """SQL of a leaf's first typing step (string, double or wide decimal)."""
    s, k, t = _loc(path), _k(path), _t(path)
    if how == "string":
        return J.as_string(s, k, text=t).value_sql
    if how == "double":
        return J.as_double(s, k, text=t).value_sql
    if how == "int":
        return J.integral_decimal(s, k, allow_string=True, text=t)
    if how == "long_number":
        return J.integral_decimal(s, k, allow_string=False, text=t)
    if how == "truncated":
        return J.truncated_decimal(s, k, text=t)
    if how == "float":
        return J.as_float_like(s, k, text=t).value_sql
    if how == "float_or_bool":
        return J.as_float_like(s, k, allow_bool=True, text=t).value_sql
    raise ValueError(how)


def _final(name: str, how: str) -> str:
    """SQL of a leaf's second typing step, on its first-step column."""
    r = _r(name)
    if how in ("int", "truncated"):
        return J.bounded(r, J.INT32)
    if how == "long_number":
        return J.bounded(r, J.INT64)
    if how in ("float", "float_or_bool"):
        return J.narrow_float(r)
    return r


def _wear_map(non_finite: str) -> tuple[str, str]:
    """SQL of the wear map (values as floats, {} when absent) and of its error flag."""
    m = _loc("dd_wear").get("map<string,variant>")
    x = J.Loc("x")
    x_float = J.to_float32(J.as_float_like(x, J.kind_of_text(x.text(), non_finite), allow_bool=True)).value_sql
    converted = f"transform_values({m}, (k, x) -> {x_float})"
    value = f"CASE WHEN {_k('dd_wear')} = 'object' THEN {converted} ELSE CAST(map() AS MAP<STRING, FLOAT>) END"
    bad = _or(_group_bad("dd_wear"), f"exists(map_values(_r_wear), y -> y IS NULL)")
    return value, bad


def _descendants(group: str) -> list[str]:
    """The leaf paths under a group path."""
    prefix = _PATHS[group]
    return [n for n, p in _PATHS.items() if n not in GROUPS and len(p) > len(prefix) and p[: len(prefix)] == prefix]


def _group_kind(group: str, non_finite: str) -> str:
    """The kind of a group: an object whenever one of its known leaves is present;
    otherwise (rare) found from the group's own JSON text."""
    own = J.kind_of_text(_loc(group).text(), non_finite)
    children = _descendants(group)
    if not children:
        return own
    known = " OR ".join(f"{_t(n)} IS NOT NULL" for n in children)
    return f"CASE WHEN {known} THEN 'object' ELSE {own} END"


def _falsy_diagnostics() -> str:
    """``Diagnostic_Data`` that normalises to null: absent, null or empty/zero/false."""
    known = " OR ".join(f"{_t(n)} IS NOT NULL" for n in _descendants("dd"))
    return _or(
        _absent("dd"),
        f"(NOT ({known}) AND {_loc('dd').text()} IN ('{{}}', '[]', '\"\"', 'false'))",
        f"({_k('dd')} = 'number' AND {J.as_double(_loc('dd'), _k('dd')).value_sql} = 0)",
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every line with both branches typed.

    The raw ``value`` is kept only on lines that some branch rejects.  Adds
    ``valid_json``, ``top_kind``, ``is_object`` (the line is a JSON
    object), the telemetry fields (``VEHICLE_TELEMETRY`` layout) with
    ``telemetry_fail`` (first failing field), ``has_diagnostics`` and
    ``diagnostics_bad``, and the ``Implement`` struct with
    ``implement_present`` and ``implement_fail``.
    """
    df, parsed = J.with_parsed(lines, prefix=ROOT)
    # 1. the JSON text of every leaf by path; 2. the kinds of leaves and groups.
    leaves = [n for n in _PATHS if n not in GROUPS]
    df = df.withColumns({f"_t_{n}": F.expr(_loc(n).text()) for n in leaves})
    kinds = {f"_k_{n}": J.kind_of_text(_t(n), parsed.non_finite) for n in leaves}
    kinds.update({f"_k_{g}": _group_kind(g, parsed.non_finite) for g in GROUPS})
    df = df.withColumns({n: F.expr(e) for n, e in kinds.items()})
    # 4. first typing step of each leaf, and the wear map.
    wear_value, wear_bad = _wear_map(parsed.non_finite)
    raw = {f"_r_{name}": _raw(path, how) for name, (path, how) in _LEAVES.items()}
    raw["_r_wear"] = wear_value
    raw["_diag_null"] = _falsy_diagnostics()
    df = df.withColumns({n: F.expr(e) for n, e in raw.items()})
    # The parsed root and the leaf texts are not needed past this point; leaving
    # them out keeps the rows of the later projections small.
    df = df.drop(ROOT, *[f"_t_{n}" for n in leaves])
    # 5. final typed values.
    df = df.withColumns({f"_v_{name}": F.expr(_final(name, how)) for name, (path, how) in _LEAVES.items()})
    # 6. failures, from the typed values and kinds only.
    leaf_bad = {name: _bad(path, _v(name)) for name, (path, _how) in _LEAVES.items()}
    diag_is_object = f"{_k('dd')} = 'object'"
    diag_bad = _or(
        f"(NOT _diag_null AND NOT ({diag_is_object}))",
        f"({diag_is_object} AND "
        + _or(_group_bad("dd_wl"), _group_bad("dd_ct"), _group_bad("dd_vib"), wear_bad, *[leaf_bad[n] for n in _DIAG_LEAVES])
        + ")",
    )
    imp_is_object = f"{_k('im')} = 'object'"
    imp_bad = _or(
        _group_bad("im"),
        f"({imp_is_object} AND "
        + _or(_group_bad("im_scs"), _group_bad("im_ymd"), _group_bad("im_ssd"), _group_bad("im_snl"), *[leaf_bad[n] for n in _IMPLEMENT_LEAVES])
        + ")",
    )
    gps_fail = _or(f"{_k('gps')} != 'object'", f"{_v('Latitude')} IS NULL", f"{_v('Longitude')} IS NULL")
    first = "CAST(NULL AS STRING)"
    for f in reversed(VEHICLE_TELEMETRY.fields):
        if f.name == "GPS_Coordinates":
            first = f"CASE WHEN {gps_fail} THEN 'GPS_Coordinates' ELSE {first} END"
        elif f.name in _TELEMETRY_LEAVES:
            first = f"CASE WHEN {_v(f.name)} IS NULL THEN {J.sql_string(f.name)} ELSE {first} END"
    df = df.withColumns(
        {
            "_diag_bad": F.expr(diag_bad),
            "_imp_bad": F.expr(imp_bad),
            "_scalar_fail": F.expr(first),
        }
    )

    # 7. the branch records.
    def d(n: str) -> str:
        return f"coalesce({_v('d_' + n)}, {_DEFAULTS['d_' + n]})"

    has_diag = "(NOT _diag_null AND NOT _diag_bad)"
    diagnostics = (
        f"CASE WHEN {has_diag} THEN "
        + _struct(
            [
                ("Error_Code", _v("d_Error_Code")),
                ("Warning_Lights", _struct([(n, d(n)) for n in LIGHTS])),
                ("Component_Temperatures_C", _struct([(n, f"CAST({d(n)} AS INT)") for n in TEMPERATURES])),
                ("Vibration", _struct([(n, f"CAST({d(n)} AS FLOAT)") for n in VIBRATION])),
                ("Component_Wear_Indicators", "_r_wear"),
            ]
        )
        + " END"
    )
    telemetry_fail = "coalesce(_scalar_fail, CASE WHEN _diag_bad THEN 'Diagnostic_Data' END)"

    def i(n: str) -> str:
        return _v("i_" + n)

    implement = (
        f"CASE WHEN {_k('im')} = 'object' THEN "
        + _struct(
            [
                ("Implement_ID", i("Implement_ID")),
                ("Section_Control_Status", f"CASE WHEN {_k('im_scs')} = 'object' THEN " + _struct([(n, i(n)) for n in SECTIONS]) + " END"),
                ("Flow_Rate_L_min", i("Flow_Rate_L_min")),
                ("Seed_Rate_seeds_per_sq_m", i("Seed_Rate_seeds_per_sq_m")),
                ("Yield_Monitor_Data", _struct([(n, i(n)) for n in YIELD])),
                (
                    "Soil_Sensor_Data",
                    _struct(
                        [(n, i(n)) for n in SOIL]
                        + [("Soil_Nutrient_Levels", f"CASE WHEN {_k('im_snl')} = 'object' THEN " + _struct([(n, i(n)) for n in NUTRIENTS]) + " END")]
                    ),
                ),
            ]
        )
        + " END"
    )
    kind = J.ident(parsed.kind)
    is_object = f"coalesce({kind} = 'object', false)"
    rejected = f"(NOT {is_object} OR {telemetry_fail} IS NOT NULL OR _imp_bad)"
    outputs = [
        *[f"CASE WHEN {rejected} THEN {J.ident(c)} END AS {J.ident(c)}" if c == "value" else J.ident(c) for c in lines.columns],
        f"{kind} IS NOT NULL AS valid_json",
        f"{kind} AS top_kind",
        f"{is_object} AS is_object",
        *[f"{_v(f.name)} AS {f.name}" for f in VEHICLE_TELEMETRY.fields[:2]],
        _struct([("Latitude", _v("Latitude")), ("Longitude", _v("Longitude"))]) + " AS GPS_Coordinates",
        *[f"{_v(f.name)} AS {f.name}" for f in VEHICLE_TELEMETRY.fields[3:-1]],
        f"{diagnostics} AS Diagnostic_Data",
        f"CASE WHEN {is_object} THEN {telemetry_fail} END AS telemetry_fail",
        f"{has_diag} AS has_diagnostics",
        "_diag_bad AS diagnostics_bad",
        f"{implement} AS Implement",
        f"{_k('im')} = 'object' AS implement_present",
        f"CASE WHEN {is_object} AND _imp_bad THEN 'Implement' END AS implement_fail",
    ]
    return df.selectExpr(*outputs)


TELEMETRY_COLUMNS = VEHICLE_TELEMETRY.names()
IMPLEMENT_COLUMNS = IMPLEMENT_SENSORS.names()

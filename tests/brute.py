"""Plain-Python statements of the ingestion rules, one record at a time.

The tests compare the Spark jobs against these on whole tables.  They are
written for clarity, not speed, and share no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import struct
from decimal import ROUND_HALF_EVEN, Decimal

WS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_W = "[" + re.escape(WS) + "]"
DATETIME = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + _W + r"+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$")
DATE = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$")
TIME = re.compile(r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$")
DECIMAL = re.compile(r"^" + _W + r"*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?" + _W + r"*$")
INT_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
FLOAT_TEXT = re.compile(r"(?i)^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\s*$")
TOKENS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
BAD = object()
INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)


def parse(text):
    """The JSON value of a line, or BAD."""
    try:
        return json.loads(text)
    except ValueError:
        return BAD


def wall(text):
    m = DATETIME.fullmatch(text) if isinstance(text, str) else None
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None


def epoch_millis(text, tz=dt.timezone.utc):
    w = wall(text)
    return None if w is None else int(w.replace(tzinfo=tz).timestamp() * 1000)


def calendar_date(text):
    m = DATE.fullmatch(text) if isinstance(text, str) else None
    if not m:
        return None
    try:
        return dt.date(*map(int, m.groups()))
    except ValueError:
        return None


def time_millis(text):
    m = TIME.fullmatch(text) if isinstance(text, str) else None
    if not m:
        return None
    h, mi, s = map(int, m.groups())
    return (h * 3600 + mi * 60 + s) * 1000 if h <= 23 and mi <= 59 and s <= 59 else None


def decimal3(text, precision, exact=False):
    if not isinstance(text, str) or not DECIMAL.fullmatch(text):
        return None
    d = Decimal(text.strip(WS))
    r = d.quantize(Decimal("0.001"), rounding=ROUND_HALF_EVEN)
    if exact and r != d:
        return None
    return r if abs(r) < 10 ** (precision - 3) else None


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def f32(x):
    if x is BAD or x is None:
        return x
    try:
        return struct.unpack("<f", struct.pack("<f", x))[0]
    except OverflowError:
        return BAD


def in_range(i, bounds):
    return i if bounds[0] <= i <= bounds[1] else BAD


def integral(v, bounds=INT32, allow_string=True):
    if isinstance(v, bool):
        return BAD
    if isinstance(v, int):
        return in_range(v, bounds)
    if isinstance(v, float):
        if math.isfinite(v) and v.is_integer() and abs(v) < 1e30:
            return in_range(int(v), bounds)
        return BAD
    if allow_string and isinstance(v, str) and INT_TEXT.fullmatch(v):
        return in_range(int(v), bounds)
    return BAD


def truncated(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return in_range(v, INT32)
    if isinstance(v, float):
        if math.isfinite(v) and abs(v) < 1e30:
            return in_range(int(v), INT32)
        return BAD
    if isinstance(v, str) and INT_TEXT.fullmatch(v):
        return in_range(int(v), INT32)
    return BAD


def floatlike(v, allow_bool=False):
    if isinstance(v, bool):
        return float(v) if allow_bool else BAD
    if is_number(v):
        return float(v)
    if isinstance(v, str) and FLOAT_TEXT.fullmatch(v):
        return float(v)
    return BAD


def group(d, key):
    """A sub-object: {} when absent or null, BAD when not an object."""
    g = d.get(key)
    if g is None:
        return {}
    return g if isinstance(g, dict) else BAD


def diagnostics(d):
    """Normalised diagnostics: None, BAD or a dict of leaves and the wear map."""
    if d is None or d in ({}, [], "", False) or (is_number(d) and d == 0):
        return None
    if not isinstance(d, dict):
        return BAD
    out = {}
    ec = d.get("Error_Code")
    if ec is not None and not isinstance(ec, str):
        return BAD
    out["Error_Code"] = ec
    wl = group(d, "Warning_Lights")
    ct = group(d, "Component Temperatures_C")
    vib = group(d, "Vibration")
    wear = group(d, "Component_Wear_Indicators")
    if BAD in (wl, ct, vib, wear):
        return BAD
    for n in ("CheckEngineLight", "LowOilPressure"):
        v = wl.get(n)
        if v is not None and not isinstance(v, str):
            return BAD
        out[n] = "" if v is None else v
    for n in ("Engine", "Transmission", "HydraulicSystem"):
        v = ct.get(n)
        out[n] = 0 if v is None else truncated(v)
    for n in ("Vibration_Index_X", "Vibration_Index_Y", "Vibration_Index_Z"):
        v = vib.get(n)
        out[n] = 0.0 if v is None else f32(floatlike(v, allow_bool=True))
    entries = {}
    for k, v in wear.items():
        entries[k] = BAD if v is None else f32(floatlike(v, allow_bool=True))
    out["wear"] = entries
    if any(x is BAD for x in out.values()) or any(x is BAD for x in entries.values()):
        return BAD
    return out


STRINGS = ("Vehicle_ID", "Timestamp", "Gear_Engaged")
INTS = (
    "Engine_RPM", "Engine_Load_Percentage", "Fuel_Level_Percentage", "Hydraulic_Pressure_psi",
    "Hydraulic_Fluid_Temp_C", "Engine_Coolant_Temp_C", "Accelerator_Pedal_Position_Percentage",
    "Brake_Pedal_Position_Percentage",
)
FLOATS = ("Fuel_Consumption_Rate_L_hr", "Speed_km_h", "Odometer_km", "Operating_Hours", "Battery_Voltage_V")


def telemetry(o):
    """The flattened telemetry record of a parsed object, or BAD."""
    out = {}
    for n in STRINGS:
        v = o.get(n)
        if not isinstance(v, str):
            return BAD
        out[n] = v
    gps = o.get("GPS_Coordinates")
    if not isinstance(gps, dict):
        return BAD
    for n in ("Latitude", "Longitude"):
        v = gps.get(n)
        if not is_number(v):
            return BAD
        out[n] = float(v)
    for n in INTS:
        v = o.get(n)
        out[n] = BAD if v is None else integral(v)
    for n in FLOATS:
        v = o.get(n)
        out[n] = BAD if v is None else f32(floatlike(v))
    d = diagnostics(o.get("Diagnostic_Data"))
    if d is BAD or any(x is BAD for x in out.values()):
        return BAD
    out["has_diagnostics"] = d is not None
    return out


def implement(o):
    """None when the object has no implement, BAD when one cannot type, else the flat leaves."""
    im = o.get("Implement")
    if im is None:
        return None
    if not isinstance(im, dict):
        return BAD
    out = {}
    iid = im.get("Implement_ID")
    if iid is not None and not isinstance(iid, str):
        return BAD
    out["Implement_ID"] = iid
    scs = im.get("Section_Control_Status")
    if scs is not None and not isinstance(scs, dict):
        return BAD
    for n in ("Section1", "Section2", "Section3"):
        v = None if scs is None else scs.get(n)
        if v is not None and not isinstance(v, str):
            return BAD
        out[n] = v

    def num(v):
        if v is None:
            return None
        return float(v) if is_number(v) else BAD

    out["Flow_Rate_L_min"] = num(im.get("Flow_Rate_L_min"))
    out["Seed_Rate_seeds_per_sq_m"] = num(im.get("Seed_Rate_seeds_per_sq_m"))
    ymd = group(im, "Yield_Monitor_Data")
    ssd = group(im, "Soil_Sensor_Data")
    if BAD in (ymd, ssd):
        return BAD
    for n in ("Yield_Moisture_Content_Percentage", "Yield_Mass_Flow_Rate_kg_s", "Yield_Rate_Per_Hectare_kg_ha"):
        out[n] = num(ymd.get(n))
    for n in ("Soil_Moisture_Percentage", "Soil_Temperature_C"):
        out[n] = num(ssd.get(n))
    snl = ssd.get("Soil_Nutrient_Levels")
    if snl is not None and not isinstance(snl, dict):
        return BAD
    for n in ("Nitrogen_ppm", "Phosphorus_ppm", "Potassium_ppm"):
        v = None if snl is None else snl.get(n)
        out[n] = None if v is None else integral(v, INT64, allow_string=False)
    if any(x is BAD for x in out.values()):
        return BAD
    return out


FAN_STRINGS = ("FanID", "RaceID", "ViewerLocationCountry", "DeviceType")


def fan(text):
    """(reason, record) of one fan line; record is None when rejected."""
    o = parse(text)
    if not isinstance(o, dict):
        return "json", None
    ts = o.get("Timestamp")
    millis = epoch_millis(ts)
    if millis is None:
        return "timestamp", None
    for k in FAN_STRINGS:
        if not isinstance(o.get(k), str):
            return "schema", None
    e = o.get("EngagementMetric_secondswatched")
    if not (type(e) is int and INT32[0] <= e <= INT32[1]):
        return "schema", None
    for k in ("PredictionClicked", "MerchandisingClicked"):
        if type(o.get(k)) is not bool:
            return "schema", None
    rec = (o["FanID"], o["RaceID"], ts, millis, o["ViewerLocationCountry"], o["DeviceType"], e,
           o["PredictionClicked"], o["MerchandisingClicked"])
    return None, rec

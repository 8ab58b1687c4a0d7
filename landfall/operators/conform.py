"""Conform parsed JSON objects to a declared schema.

Fields are taken in declared order and typed strictly from their JSON kind:
a string field needs a JSON string, an int or long field a JSON integer
within range, a boolean field a JSON boolean, a float or double field a JSON
number.  Nothing is coerced from strings or fractions.  Undeclared keys are
dropped.  A required field that is absent, null or of the wrong kind makes the
record a violation, reported as the first such field in declared order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import jsontext as J
from landfall.schemas.declared import Field, Schema, decimal_parts


@dataclass(frozen=True)
class Conformed:
    """Column names added by ``conform_fields``: one typed column per declared
    field (declared order) and the name of the first failing field, or null."""

    columns: list[tuple[str, str]]
    first_bad: str

    def select_fields(self) -> list[Column]:
        return [F.col(c).alias(name) for name, c in self.columns]


def _typed_scalar(f: Field, sub: J.Loc, kind: str, text: str, non_finite: str) -> J.Typed:
    if f.type == "map<float>":
        x = J.Loc("x")
        each = J.as_double(x, J.kind_of_text(x.text(), non_finite)).value_sql
        # Lines with a bare NaN or Infinity are rare; only they are read value by value.
        rewritten = f"transform_values({sub.get('map<string,variant>')}, (k, x) -> {each})"
        m = f"(CASE WHEN {J.ident(non_finite)} IS NULL THEN {sub.get('map<string,double>')} ELSE {rewritten} END)"
        return J.Typed(f"CASE WHEN {kind} = 'object' THEN transform_values({m}, (k, x) -> CAST(x AS FLOAT)) END", kind)
    if f.logical == "timestamp-millis":
        t = J.as_integer_literal(sub, kind, J.INT64, text)
        return J.Typed(f"timestamp_millis({t.value_sql})", kind)
    if f.logical == "date":
        t = J.as_integer_literal(sub, kind, J.INT32, text)
        return J.Typed(f"date_from_unix_date({t.value_sql})", kind)
    if f.logical and f.logical.startswith("decimal"):
        p, sc = decimal_parts(f.logical)
        dec = f"try_cast({text} AS DECIMAL({p},{sc}))"
        return J.Typed(f"CASE WHEN {kind} = 'number' AND {dec} = try_cast({text} AS DECIMAL(38,18)) THEN {dec} END", kind)
    if f.type == "string":
        return J.as_string(sub, kind)
    if f.type == "boolean":
        return J.as_boolean(sub, kind)
    if f.type == "int":
        return J.as_integer_literal(sub, kind, J.INT32, text)
    if f.type == "long":
        return J.as_integer_literal(sub, kind, J.INT64, text)
    if f.type == "double":
        return J.as_double(sub, kind)
    if f.type == "float":
        return J.to_float32(J.as_double(sub, kind))
    raise ValueError(f"cannot conform field {f.name} of type {f.type}")


def conform_fields(
    df: DataFrame,
    v: str,
    non_finite: str,
    fields: tuple[Field, ...],
    derived: dict[str, Column] | None = None,
    prefix: str = "_c",
) -> tuple[DataFrame, Conformed]:
    """Type the declared ``fields`` of the JSON object in variant column ``v``.

    ``derived`` supplies columns for fields that are computed rather than read
    (for example an epoch time derived from a text field); a null derived value
    in a required field is a violation.  Work is staged in projections (the
    sub-values, then their kinds, then the typed values) so that each
    sub-value is extracted once per row.
    """
    derived = derived or {}
    sub = {f.name: f"{prefix}_t{i}" for i, f in enumerate(fields)}
    kind = {f.name: f"{prefix}_k{i}" for i, f in enumerate(fields)}
    val = {f.name: f"{prefix}_v{i}" for i, f in enumerate(fields)}
    bad = {f.name: f"{prefix}_b{i}" for i, f in enumerate(fields)}
    read = [f for f in fields if f.name not in derived]
    locs = {f.name: J.Loc(v, J.path(f.name)) if not v.isidentifier() else J.at(v, f.name) for f in read}
    df = df.withColumns({sub[f.name]: F.expr(locs[f.name].text()) for f in read})
    df = df.withColumns({kind[f.name]: F.expr(J.kind_of_text(J.ident(sub[f.name]), non_finite)) for f in read})
    values: dict[str, Column] = {}
    for f in fields:
        if f.name in derived:
            value = derived[f.name]
            values[val[f.name]] = value.cast(f.spark_type())
            values[bad[f.name]] = value.isNull() if f.required else F.lit(False)
            continue
        k = J.ident(kind[f.name])
        if f.type == "record":
            inner_root = locs[f.name].get("variant")
            df, inner = conform_fields(df, inner_root, non_finite, f.fields, prefix=f"{prefix}_{len(values)}")
            ok_kind = F.expr(f"{k} = 'object'")
            value = F.when(ok_kind, F.struct(*inner.select_fields()))
            is_bad = F.expr(f"NOT ({k} IN ('absent', 'null', 'object'))") | (ok_kind & F.col(inner.first_bad).isNotNull())
        else:
            typed = _typed_scalar(f, locs[f.name], k, J.ident(sub[f.name]), non_finite)
            value, is_bad = typed.value, typed.bad
        values[val[f.name]] = value.cast(f.spark_type())
        values[bad[f.name]] = is_bad
    df = df.withColumns(values)
    first_bad: Column = F.lit(None).cast("string")
    for f in reversed(fields):
        missing = F.col(val[f.name]).isNull() if f.required else F.lit(False)
        first_bad = F.when(F.col(bad[f.name]) | missing, F.lit(f.name)).otherwise(first_bad)
    fb = f"{prefix}_first_bad"
    df = df.withColumn(fb, first_bad)
    return df, Conformed([(f.name, val[f.name]) for f in fields], fb)


def conform(
    df: DataFrame, parsed: J.Parsed, schema: Schema, derived: dict[str, Column] | None = None, prefix: str = "_c"
) -> tuple[DataFrame, Conformed]:
    """Type the top-level fields of a declared schema from parsed JSON objects."""
    return conform_fields(df, parsed.value, parsed.non_finite, schema.fields, derived, prefix)

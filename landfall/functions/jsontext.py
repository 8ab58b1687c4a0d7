"""Strict JSON parsing and exact, typed access to parsed values, as column expressions.

A line is valid JSON when it holds exactly one JSON value (RFC 8259), with
JSON whitespace (space, tab, CR, LF) allowed around it, the non-finite numbers
``NaN``, ``Infinity`` and ``-Infinity`` accepted, and a repeated object key
keeping its last value.  Spark's variant parser checks the grammar but stops
after the first value, so trailing text is detected separately: with string
literals masked, the brackets of a container must close exactly once, at the
last non-blank character.  Non-finite numbers, which a variant cannot hold,
are rewritten before parsing to strings that begin with a digest of the line.  No
string of the line itself does, so typed access tells the two apart.

Everything here is a built-in Spark expression: no Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bare NaN / Infinity / -Infinity tokens outside string literals: each match
# consumes a run of string literals and other characters, then one token.
_NON_FINITE_TOKEN = r'\G((?:"(?:[^"\\]++|\\.)*+"|-(?!Infinity)|[^"NI-])*+)(-?Infinity|NaN)'


@dataclass(frozen=True)
class Parsed:
    """Names of the columns that ``with_parsed`` adds for one parsed text column.

    ``value`` is the variant (null when the text is not valid JSON), ``kind``
    the kind of the top value (object, array, string, number, boolean, null;
    null when invalid) and ``non_finite`` what stands before the names of bare NaN
    and Infinity tokens that were rewritten to strings; null if there were none.
    """

    value: str
    kind: str
    non_finite: str

    @property
    def v(self) -> Column:
        return F.col(self.value)

    @property
    def k(self) -> Column:
        return F.col(self.kind)

    @property
    def nf(self) -> Column:
        return F.col(self.non_finite)


def _is_one_value(text: Column) -> Column:
    """True when the text is exactly one JSON value, in time linear in its length.

    The parser ignores what follows a value.  So the text is parsed once as the
    only element of an array and once as an object's value: whatever closes one
    wrapper early breaks the other.
    """
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    return (F.size(F.try_variant_get(element, "$", "array<variant>")) == 1) & member.isNotNull()


def with_parsed(df: DataFrame, text: str = "value", prefix: str = "_json") -> tuple[DataFrame, Parsed]:
    """Add the strict parse of column ``text``; see the module docstring for the rules.

    The work is split into successive projections so that each expensive
    expression (a parse, a regular-expression pass) is evaluated once per row.
    """
    t = F.col(text)
    d, rw, cand, nf, first, valid = (f"{prefix}_{n}" for n in ("direct", "rw", "cand", "nfraw", "first", "valid"))
    out = df.withColumn(d, F.try_parse_json(t))
    out = out.withColumns(
        {
            rw: F.when(
                F.col(d).isNull() & t.rlike("NaN|Infinity"),
                F.regexp_replace(t, F.lit(_NON_FINITE_TOKEN), F.concat(F.lit('$1"'), F.md5(t), F.lit('$2"'))),
            ),
            first: F.regexp_extract(t, r"^[ \t\n\r]*(.)", 1),
        }
    )
    out = out.withColumns(
        {
            cand: F.when(F.col(d).isNotNull(), F.col(d)).otherwise(F.try_parse_json(F.col(rw))),
            nf: F.col(d).isNull(),
        }
    ).drop(d)
    # The text that was parsed: the line, or its rewrite when it held NaN or Infinity.
    used = F.when(F.col(nf), F.col(rw)).otherwise(t)
    whole = F.coalesce(_is_one_value(used), F.lit(False))
    out = out.withColumn(valid, F.col(cand).isNotNull() & whole).drop(rw)
    fc = F.col(first)
    names = Parsed(prefix, f"{prefix}_kind", f"{prefix}_nf")
    out = out.withColumns(
        {
            names.value: F.when(F.col(valid), F.col(cand)),
            names.kind: F.when(
                F.col(valid),
                F.when(fc == "{", "object")
                .when(fc == "[", "array")
                .when(fc == '"', "string")
                .when(fc.isin("t", "f"), "boolean")
                .when(fc == "n", "null")
                .otherwise("number"),
            ),
            names.non_finite: F.when(F.col(valid) & F.col(nf), F.concat(F.lit('"'), F.md5(t))),
        }
    ).drop(cand, nf, first, valid)
    return out, names


def path(*keys: str) -> str:
    """A variant path selecting nested object keys, quoting each key."""
    out = "$"
    for k in keys:
        out += '["' + k.replace("\\", "\\\\").replace('"', '\\"') + '"]'
    return out


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A quoted Spark SQL column reference."""
    return "`" + name.replace("`", "``") + "`"


# Typed access is written as Spark SQL expression text: the expressions are
# large and many, and text is handed to the JVM in one call per column, where
# building the same tree from Column objects would take one call per node.
# Leaves are read straight from the parsed root by path; the only values kept
# between projections are short JSON texts, never sub-variants (each of which
# would carry a copy of the whole object's key dictionary).


@dataclass(frozen=True)
class Loc:
    """Where a JSON value sits: a variant SQL expression and a path under it."""

    root: str
    path: str = "$"

    def get(self, sql_type: str) -> str:
        return f"try_variant_get({self.root}, {sql_string(self.path)}, '{sql_type}')"

    def text(self) -> str:
        """SQL for the value's JSON text; null when absent."""
        return f"to_json({self.get('variant')})"


def at(v: str, *keys: str) -> Loc:
    """The location of nested object keys under variant column ``v``."""
    return Loc(ident(v), path(*keys))


def member(v: str, *keys: str) -> str:
    """SQL for the sub-value of variant column ``v`` at nested object keys; null when absent."""
    return at(v, *keys).get("variant")


# Length of the digest before the name of a rewritten number.
_DIGEST = 32


def kind_of_text(t: str, non_finite: str | None = None) -> str:
    """SQL for the kind of a value from its JSON text ``t`` (SQL): absent (null
    text), null, string, number, boolean, object or array.  With
    ``non_finite`` (its column), strings that stand for rewritten NaN or Infinity
    tokens count as numbers."""
    string_kind = "'string'"
    if non_finite is not None:
        string_kind = f"CASE WHEN startswith({t}, {ident(non_finite)}) THEN 'number' ELSE 'string' END"
    return (
        f"CASE WHEN {t} IS NULL THEN 'absent' WHEN {t} = 'null' THEN 'null' "
        f"WHEN startswith({t}, '\"') THEN {string_kind} "
        f"WHEN startswith({t}, '{{') THEN 'object' WHEN startswith({t}, '[') THEN 'array' "
        f"WHEN {t} IN ('true', 'false') THEN 'boolean' ELSE 'number' END"
    )


def kind_of(sub: str, non_finite: str | None = None) -> str:
    """SQL for the kind of the variant column or expression ``sub``."""
    return kind_of_text(f"to_json({ident(sub) if sub.isidentifier() else sub})", non_finite)


@dataclass(frozen=True)
class Typed:
    """SQL for a typed value; ``kind`` is the SQL of the source's kind.

    A value is bad when the source is present and not null but no typed
    value results.
    """

    value_sql: str
    kind: str

    @property
    def bad_sql(self) -> str:
        return f"(NOT ({self.kind} IN ('absent', 'null')) AND ({self.value_sql}) IS NULL)"

    @property
    def value(self) -> Column:
        return F.expr(self.value_sql)

    @property
    def bad(self) -> Column:
        return F.expr(self.bad_sql)


INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)
_INT_TEXT = sql_string(r"^-?[0-9]+$")
_INT_STRING = sql_string(r"^\s*[+-]?[0-9]+\s*$")
_FLOAT_STRING = sql_string(r"(?i)^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\s*$")


def _loc(sub: str | Loc) -> Loc:
    return sub if isinstance(sub, Loc) else Loc(ident(sub) if sub.isidentifier() else sub)


def _text(loc: Loc, text: str | None) -> str:
    return text if text else loc.text()


def bounded(dec: str, bounds: tuple[int, int]) -> str:
    """SQL casting a decimal to INT or BIGINT when within ``bounds``, else null."""
    target = "INT" if bounds == INT32 else "BIGINT"
    return f"CASE WHEN ({dec}) BETWEEN {bounds[0]}BD AND {bounds[1]}BD THEN CAST(({dec}) AS {target}) END"


def _string_value(loc: Loc, text: str | None) -> str:
    """SQL for a JSON string's value: its text without quotes when it holds no
    escapes (the common case), else read from the variant."""
    if not text:
        return loc.get("string")
    return f"CASE WHEN NOT contains({text}, '\\\\') THEN substring({text}, 2, length({text}) - 2) ELSE {loc.get('string')} END"


def _double_value(loc: Loc, text: str | None) -> str:
    """SQL for a JSON number's double, from its canonical text when known (a
    rewritten non-finite number is a quoted name behind a digest)."""
    if not text:
        return f"coalesce({loc.get('double')}, try_cast(substring({loc.get('string')}, {_DIGEST + 1}) AS DOUBLE))"
    name = f"try_cast(substring({text}, {_DIGEST + 2}, length({text}) - {_DIGEST + 2}) AS DOUBLE)"
    return f"CASE WHEN startswith({text}, '\"') THEN {name} ELSE try_cast({text} AS DOUBLE) END"


def as_string(sub: str | Loc, kind: str, text: str | None = None) -> Typed:
    """A JSON string, unchanged; absent or null gives null."""
    return Typed(f"CASE WHEN {kind} = 'string' THEN {_string_value(_loc(sub), text)} END", kind)


def as_boolean(sub: str | Loc, kind: str, text: str | None = None) -> Typed:
    """A JSON boolean; absent or null gives null."""
    value = f"{text} = 'true'" if text else _loc(sub).get("boolean")
    return Typed(f"CASE WHEN {kind} = 'boolean' THEN {value} END", kind)


def as_double(sub: str | Loc, kind: str, text: str | None = None) -> Typed:
    """A JSON number as a double (non-finite numbers included)."""
    return Typed(f"CASE WHEN {kind} = 'number' THEN {_double_value(_loc(sub), text)} END", kind)


def as_integer_literal(sub: str | Loc, kind: str, bounds: tuple[int, int] = INT32, text: str | None = None) -> Typed:
    """A JSON integer literal (no fraction or exponent) within bounds; nothing else.

    The stored type decides, as the text of 12.0 reads 12.
    """
    loc = _loc(sub)
    t = _text(loc, text)
    dec = f"CASE WHEN {kind} = 'number' AND {t} RLIKE {_INT_TEXT} AND schema_of_variant({loc.get('variant')}) = 'BIGINT' THEN try_cast({t} AS DECIMAL(38,0)) END"
    return Typed(bounded(dec, bounds), kind)


def integral_decimal(sub: str | Loc, kind: str, allow_string: bool = True, text: str | None = None) -> str:
    """SQL for the DECIMAL(38,0) of a JSON integer, an integral number or (when
    allowed) an integer-valued string; null otherwise."""
    loc = _loc(sub)
    t = _text(loc, text)
    d = _double_value(loc, text)
    sv = _string_value(loc, text)
    number = (
        f"CASE WHEN {t} RLIKE {_INT_TEXT} THEN try_cast({t} AS DECIMAL(38,0)) "
        f"WHEN NOT isnan({d}) AND abs({d}) < 1.0E37 AND {d} = floor({d}) THEN CAST({d} AS DECIMAL(38,0)) END"
    )
    from_string = f"WHEN {kind} = 'string' AND {sv} RLIKE {_INT_STRING} THEN try_cast(trim({sv}) AS DECIMAL(38,0)) " if allow_string else ""
    return f"CASE WHEN {kind} = 'number' THEN {number} {from_string}END"


def truncated_decimal(sub: str | Loc, kind: str, text: str | None = None) -> str:
    """SQL for the DECIMAL(38,0) that ``int(x)`` gives for a JSON value: numbers
    truncate toward zero, booleans give 1 or 0, integer strings convert."""
    loc = _loc(sub)
    t = _text(loc, text)
    d = _double_value(loc, text)
    sv = _string_value(loc, text)
    from_number = (
        f"CASE WHEN {t} RLIKE {_INT_TEXT} THEN try_cast({t} AS DECIMAL(38,0)) "
        f"WHEN NOT isnan({d}) AND abs({d}) < 1.0E37 THEN CAST(CASE WHEN {d} >= 0 THEN floor({d}) ELSE ceil({d}) END AS DECIMAL(38,0)) END"
    )
    return (
        f"CASE WHEN {kind} = 'number' THEN {from_number} "
        f"WHEN {kind} = 'string' AND {sv} RLIKE {_INT_STRING} THEN try_cast(trim({sv}) AS DECIMAL(38,0)) "
        f"WHEN {kind} = 'boolean' THEN CASE WHEN {t} = 'true' THEN 1BD ELSE 0BD END END"
    )


def _string_to_double(sv: str) -> str:
    t = f"lower(trim({sv}))"
    t = f"regexp_replace({t}, '^([+-]?)(inf|infinity)$', '$1Infinity')"
    t = f"regexp_replace({t}, '^[+-]?nan$', 'NaN')"
    return f"try_cast({t} AS DOUBLE)"


def as_float_like(sub: str | Loc, kind: str, allow_bool: bool = False, text: str | None = None) -> Typed:
    """A double the way ``float(x)`` reads a JSON value: numbers as is, numeric
    strings parsed (including nan and inf), booleans only when allowed."""
    loc = _loc(sub)
    sv = _string_value(loc, text)
    t = _text(loc, text)
    from_bool = f"WHEN {kind} = 'boolean' THEN CASE WHEN {t} = 'true' THEN 1.0D ELSE 0.0D END " if allow_bool else ""
    value = (
        f"CASE WHEN {kind} = 'number' THEN {_double_value(loc, text)} "
        f"WHEN {kind} = 'string' AND {sv} RLIKE {_FLOAT_STRING} THEN {_string_to_double(sv)} {from_bool}END"
    )
    return Typed(value, kind)


def narrow_float(x: str) -> str:
    """SQL narrowing a double to a 32-bit float; null when a finite value overflows."""
    overflow = f"(NOT isnan({x}) AND abs({x}) != double('Infinity') AND abs(CAST({x} AS FLOAT)) = float('Infinity'))"
    return f"CASE WHEN NOT coalesce({overflow}, false) THEN CAST({x} AS FLOAT) END"


def to_float32(t: Typed) -> Typed:
    """Narrow a double to a 32-bit float; a finite value that overflows is bad."""
    return Typed(narrow_float(f"({t.value_sql})"), t.kind)

import json
import time

import pytest
from pyspark.sql import functions as F

from landfall import session
from landfall.functions import jsontext as J

# Made-up lines covering the JSON edge cases: trailing text, non-finite
# numbers, repeated keys, blanks, scalars, nesting and escapes.
LINES = [
    '{"a":1}', '{"a":1} trailing', '{"a":1}}', '{"a":1} {"b":2}', '{"a":NaN}', '{"a":1,"a":2}',
    ' {"a":1} ', "", "   ", "null", "[]", "{bad", "{'a':1}", '{"a":1', '"str"', "12", "true",
    '{"a":Infinity}', '{"a":-Infinity, "b":"NaN x", "c":-5}', '{"a":1}\t', '{"a": 1e400}', '{"a":"}"} ',
    '{"a":"\\u007b"} }', "12 13", '"a""b"', "[1,[2]]]", '{"a":{"b":[1,{"c":2}]}} ', "NaN", '{"a":1}\xa0',
    '{"a":[1,2],"a":{"x":[3]}}', '{"a":"x\\"}"}', " [ ] ", "false", "falsex", '{"k":"false"}', "-Infinity",
    '{"a":1}\n', '{"a":01}', '{"a":+1}', '{"a":1.}', '{"a":"\\x"}', '{"a":"x\ty"}', "[[[[[[[[[[[[1]]]]]]]]]]]]",
    "[[[[[[[[[[[[1]]]]]]]]]]]]]", '{"a":[{"b":[{"c":[{"d":[{"e":[{"f":[{"g":{}}]}]}]}]}]}]}', '{"a":1},',
    '{"x":"{\\"a\\":1}"}', '[1,2] x', '{"a":"b"} "c"', '{"a":"b"} "c',
]


def _python_kind(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")


def test_strict_parse_agrees_with_json_module(spark):
    session.prepare(spark)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(LINES)], "id int, value string")
    out, parsed = J.with_parsed(df)
    got = {r.id: r.kind for r in out.select("id", F.col(parsed.kind).alias("kind")).collect()}
    for i, text in enumerate(LINES):
        assert got[i] == _python_kind(text), repr(text)


def test_last_repeated_key_wins(spark):
    session.prepare(spark)
    df = spark.createDataFrame([('{"a":1,"a":{"b":2}}',)], "value string")
    out, parsed = J.with_parsed(df)
    assert out.select(F.to_json(parsed.v)).first()[0] == '{"a":{"b":2}}'


@pytest.mark.parametrize(
    "text,kind",
    [('{"x":"s"}', "string"), ('{"x":1}', "number"), ('{"x":null}', "null"), ("{}", "absent"),
     ('{"x":{}}', "object"), ('{"x":[1]}', "array"), ('{"x":true}', "boolean"), ('{"x":NaN}', "number")],
)
def test_member_kinds(spark, text, kind):
    session.prepare(spark)
    df = spark.createDataFrame([(text,)], "value string")
    out, parsed = J.with_parsed(df)
    out = out.withColumn("s", F.expr(J.member(parsed.value, "x")))
    assert out.select(F.expr(J.kind_of("s", parsed.non_finite))).first()[0] == kind


def test_deep_long_line_is_parsed_in_linear_time(spark):
    session.prepare(spark)
    # Made-up line: 14 levels deep and about 300 KB long.
    line = "[" * 13 + ",".join(["[1]"] * 75_000) + "]" * 13
    out, parsed = J.with_parsed(spark.createDataFrame([(line,), (line + "]",)], "value string"))
    started = time.monotonic()
    assert [r[0] for r in out.select(parsed.k).collect()] == ["array", None]
    assert time.monotonic() - started < 30

"""Physical plans of the transforms: no Python per row, pruned scans, no shuffles."""

import pytest
from pyspark.sql import functions as F

from landfall import session
from landfall.operators import fan as fan_ops
from landfall.operators import quake as quake_ops
from landfall.operators import vehicle as vehicle_ops
from landfall.plans import fan, quake, vehicle


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _typed_plans(spark, tables):
    session.prepare(spark)
    fan_lines = spark.read.parquet(f"{tables}/fan_lines.parquet")
    vehicle_lines = spark.read.parquet(f"{tables}/vehicle_lines.parquet")
    quake_rows = spark.read.parquet(f"{tables}/quake_rows.parquet")
    return {
        "fan": fan_ops.kept(fan_ops.typed_lines(fan_lines.select("line_id", "value"))),
        "telemetry": vehicle.telemetry_records(vehicle_ops.typed_lines(vehicle_lines.select("line_id", "value"))),
        "implement": vehicle.implement_records(vehicle_ops.typed_lines(vehicle_lines.select("line_id", "value"))),
        "quake_avro": quake_ops.typed_for_avro(quake_rows),
        "quake_parquet": quake_ops.typed_for_parquet(quake_rows),
    }


@pytest.mark.parametrize("name", ["fan", "telemetry", "implement", "quake_avro", "quake_parquet"])
def test_typing_runs_without_python_or_shuffle(spark, tables, name):
    plan = _plan(_typed_plans(spark, tables)[name])
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "Exchange" not in plan


def test_scans_read_only_needed_columns(spark, tables):
    plans = _typed_plans(spark, tables)
    assert "ReadSchema: struct<value:string>" in _plan(plans["fan"])
    head = _plan(quake.half_even_texts(spark, tables))
    assert "ReadSchema: struct<Latitude:string,Longitude:string>" in head


def test_selected_rows_are_not_filtered_in_the_scan(spark, tables):
    """Row selection must not push the parse into a filter below the projections.

    The plan parses the line, its rewrite without non-finite numbers, and the
    two wrappings that show it holds one value; a pushed filter would repeat them.
    """
    session.prepare(spark)
    lines = spark.read.parquet(f"{tables}/fan_lines.parquet").select("line_id", "value")
    plan = _plan(fan_ops.kept(fan_ops.typed_lines(lines)))
    assert plan.count("try_parse_json") + plan.count("parseJson") <= 4


def test_small_scans_are_spread_and_large_ones_left_alone(spark, tables):
    from landfall.sources.text import spread

    small = spark.read.parquet(f"{tables}/fan_lines.parquet")
    assert small.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism
    assert spread(small).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism * 2)
    assert spread(wide) is wide


def test_top_rows_use_a_bounded_sort(spark, tables):
    plan = _plan(quake.head_rows(spark, tables))
    assert "TakeOrderedAndProject" in plan


def test_counts_combine_before_shuffle(spark, tables):
    from landfall.plans import quality

    plan = _plan(quality.unknown_key_rows(spark, tables))
    assert "partial_count" in plan

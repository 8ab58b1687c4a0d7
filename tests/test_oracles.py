import pytest

from landfall.plans import audience, fan, faults, quake, quality, usage, vehicle
from oracle import assert_same_rows

CASES = [
    (quake.head_rows, quake.HEAD_ROWS_SQL),
    (quake.epoch_day_texts, quake.EPOCH_DAYS_SQL),
    (quake.time_millis_texts, quake.TIME_MILLIS_SQL),
    (quake.half_even_texts, quake.HALF_EVEN_SQL),
    (quake.percent_sample_rows, quake.PERCENT_SAMPLES_SQL),
    (quake.export_rows, quake.EXPORTED_ROWS_SQL),
    (quake.object_store_rows, quake.EXPORTED_ROWS_SQL),
    (vehicle.landing_time_rows, vehicle.LANDING_TIMES_SQL),
    (vehicle.strict_parse_rows, vehicle.STRICT_PARSE_SQL),
    (vehicle.implement_rows, vehicle.IMPLEMENT_ROWS_SQL),
    (vehicle.nested_parquet_rows, vehicle.NESTED_PARQUET_ROWS_SQL),
    (vehicle.diagnostics_rows, vehicle.DIAGNOSTICS_ROWS_SQL),
    (vehicle.wear_rows, vehicle.WEAR_ROWS_SQL),
    (vehicle.telemetry_rows, vehicle.TELEMETRY_ROWS_SQL),
    (vehicle.split_reject_rows, vehicle.VEHICLE_REJECTS_SQL),
    (fan.etl_output, fan.ETL_ROWS_SQL),
    (fan.conformed_rows, fan.CONFORMED_ROWS_SQL),
    (fan.etl_rejects, fan.REJECT_ROWS_SQL),
    (fan.parse_enrich_rows, fan.PARSE_ENRICH_SQL),
    (quality.unknown_key_rows, quality.UNKNOWN_KEYS_SQL),
    (quality.epoch_millis_texts, quality.EPOCH_MILLIS_TEXTS_SQL),
    (quality.repeated_line_rows, quality.REPEATED_LINES_SQL),
    (quality.late_line_rows, quality.LATE_LINES_SQL),
    (audience.peak_audience_rows, audience.PEAK_AUDIENCE_SQL),
    (audience.race_engagement_rows, audience.RACE_ENGAGEMENT_SQL),
    (vehicle.whole_file_rows, vehicle.WHOLE_FILES_SQL),
    (usage.daily_usage_rows, usage.DAILY_USAGE_SQL),
    (faults.fault_episode_rows, faults.FAULT_EPISODES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_query_matches_expected_rows_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), folder, sql)

import os
import tempfile

from landfall.sources import text


def test_line_numbers_across_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="run-lines-")
    expected = {}
    for f in range(3):
        path = os.path.join(folder, f"batch-{f}.jsonl")
        with open(path, "w", encoding="utf-8", newline="") as out:
            for i in range(1, 20001 + f * 3000):
                # Made-up lines of uneven length, some blank, for the test.
                line = "" if i % 97 == 0 else ('{"n": %d, "pad": "%s"}' % (i, "x" * (i % 37)))
                out.write(line + "\n")
                expected[(path, i)] = line
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        lines = text.text_lines(spark, f"{folder}/*.jsonl")
        assert lines.rdd.getNumPartitions() > 10
        got = {(r.file_name.replace("file://", "").replace("file:", ""), r.line_no): r.value for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == expected


def test_numbering_leaves_lines_where_they_were_read(spark, tmp_path):
    (tmp_path / "lines.jsonl").write_text("a\n\nb\n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # With many files, Spark no longer takes the table of offsets for a small one.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = text.text_lines(spark, str(tmp_path / "*.jsonl"))
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted((r.line_no, r.value) for r in lines.collect()) == [(1, "a"), (2, ""), (3, "b")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_stream_console_preview_drains_and_stops(spark):
    from landfall.streaming import ingest

    folder = tempfile.mkdtemp(prefix="run-preview-")
    with open(os.path.join(folder, "batch-0.jsonl"), "w", encoding="utf-8") as out:
        # Made-up lines for the test.
        out.write('{"Vehicle_ID": "AGR-1"}\n\n{bad\n')
    # The console sink prints from the JVM; the check is that the stream
    # consumes the landed file and stops on its own.
    ingest.console_preview(ingest.landed_lines(spark, f"{folder}/*.jsonl"), rows=5)
    assert not spark.streams.active

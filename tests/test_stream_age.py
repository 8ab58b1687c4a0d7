import os

from landfall.streaming import ingest


def test_a_file_older_than_the_newest_one_is_still_read_after_a_restart(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()

    def land(name, days_ago):
        file = landing / name
        file.write_text(f"{name}\n")
        moment = 1_710_000_000 - days_ago * 86_400
        os.utime(file, (moment, moment))

    def drain():
        lines = ingest.landed_lines(spark, str(landing)).select("value")
        stream = lines.writeStream.format("parquet").option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "state"))
        stream.trigger(availableNow=True).start().awaitTermination()

    land("new", 0)
    drain()
    land("backfilled", 30)
    drain()
    assert {r.value for r in spark.read.parquet(str(tmp_path / "out")).collect()} == {"new", "backfilled"}

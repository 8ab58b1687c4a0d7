"""landfall: typed ingestion of landed CSV and JSON-lines data on Apache Spark.

The library reads raw earthquake CSV cells, fan-engagement JSON lines and nested
farm-vehicle JSON lines, conforms them to declared schemas with exact timestamp,
decimal and JSON semantics, sets invalid records aside with a reason, splits
nested vehicle records into telemetry and implement outputs, writes Avro and
Parquet under a chosen codec, audits what was written and publishes events once
the data is committed.  Every transform is a DataFrame expression, so the same
code runs in batch and in Structured Streaming.
"""

__all__ = ["session"]

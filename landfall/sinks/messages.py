"""Message sink: keyed JSON messages to a topic, or to an outbox table.

A message is a row of ``topic string, key binary, value binary``.  With broker
options given, messages go to Kafka through Spark's Kafka sink; otherwise they
are appended to an outbox Parquet table, from which a relay can forward them.
Either way a failed send fails the job.  Delivery is at least once, so
consumers deduplicate (file events on ``file_path``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ("topic", "key", "value")


def json_value(*cols: Column) -> Column:
    """A record's fields as UTF-8 JSON bytes, null fields written out."""
    return F.encode(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), "UTF-8")


def publish(
    messages: DataFrame,
    outbox: str | None = None,
    kafka_options: dict[str, str] | None = None,
    correlate: tuple[str, ...] = (),
) -> None:
    """Deliver ``messages`` (topic, key, value) to Kafka or append them to ``outbox``.

    ``correlate`` names extra columns kept beside each message in the outbox
    (for example the source line id), so a delivery can be traced back.
    """
    if kafka_options:
        messages.select(*MESSAGE_COLUMNS).write.format("kafka").options(**kafka_options).save()
        return
    if not outbox:
        raise ValueError("give kafka_options or an outbox path")
    messages.select(*correlate, *MESSAGE_COLUMNS).write.mode("append").parquet(outbox)


def read_outbox(spark, outbox: str) -> DataFrame:
    """The messages appended to an outbox table."""
    return spark.read.parquet(outbox)

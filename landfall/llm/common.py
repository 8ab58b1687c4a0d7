"""What the corpus operators share: table access, batch size and scratch tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.session import fresh_dir, send_with_tasks

send_with_tasks(__name__)

# Rows that travel to Python at once.  Documents are thousands of characters
# long on average, and a few are far longer, so batches hold few rows.
ROWS_PER_BATCH = 1000

# Values are marked in this many bits, of which each bucket holds a part.
MARK_BITS = 27
BUCKET_BITS = 15
_HASH_SEED = 42

# One word: a run of characters that are not ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, with the Arrow batch size that long texts need."""
    small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Lower (never raise) the number of rows in one Arrow batch."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = int(spark.conf.get(key))
    if rows <= 0 or rows > ROWS_PER_BATCH:
        spark.conf.set(key, ROWS_PER_BATCH)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back.

    This cuts the lineage: what was computed once is never computed again, and
    a lost executor costs no more than the tasks that it was running.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def in_fold(id_name: str, folds: int, fold: int) -> Column:
    """Whether the row's id falls in one of ``folds`` equal, fixed parts."""
    return F.crc32(F.col(id_name).cast("string").cast("binary")) % folds == fold


def marks(values: DataFrame, name: str) -> Broadcast:
    """Bits for ``marked``, set where the column's texts fall.

    Their size is fixed (16 MB), so they can go to every task however many values
    there are.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.zeros((len(batch), 1 << BUCKET_BITS), bool)
            for row, places in zip(bits, batch["places"], strict=True):
                row[places] = True
            yield pd.DataFrame({"bucket": batch["bucket"], "bits": [b.tobytes() for b in np.packbits(bits, axis=1)]})

    # Spark's hash is signed; the remainder of the unsigned one is the same for a power of two.
    place = values.select(F.pmod(F.xxhash64(name), F.lit(1 << MARK_BITS)).cast("int").alias("place"))
    buckets = place.groupBy(F.shiftright("place", BUCKET_BITS).alias("bucket")).agg(F.collect_set(F.col("place") % (1 << BUCKET_BITS)).alias("places"))
    found = buckets.mapInPandas(pack, "bucket int, bits binary").toPandas()
    out = np.zeros((1 << MARK_BITS - BUCKET_BITS, 1 << BUCKET_BITS - 3), np.uint8)
    for bucket, bits in zip(found["bucket"], found["bits"], strict=True):
        out[bucket] = np.frombuffer(bits, np.uint8)
    return values.sparkSession.sparkContext.broadcast(out.tobytes())


def marked(bits: bytes, text: str) -> bool:
    """Whether a text may be among the marked ones; true for all of them, and by chance for a few others."""
    place = xxhash.xxh64_intdigest(text.encode(), _HASH_SEED) % (1 << MARK_BITS)
    return bool(bits[place >> 3] >> 7 - place % 8 & 1)

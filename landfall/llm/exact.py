"""Exact deduplication by sorting documents on their content.

Sampled splitters deal the texts into ranges, each range is sorted (spilling to
disk as needed), equal texts end up next to each other, and whole neighbouring
texts are compared.  The range key ends with the document id, so a text with
very many copies is spread over several ranges.  Only the first and last run of
equal texts of a range can go on in another range; these are joined afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.common import small_batches, stored, table
from landfall.session import send_with_tasks

send_with_tasks(__name__)

# Characters of the text at the start of the range key.  They keep the key
# small, as Spark sends sampled keys to the driver.
KEY_CHARACTERS = 24

# Stands for a null id, which so counts as the smallest.
NO_ID = -(2**63)

# Names of the working columns, apart from any that documents have.
_ID, _TEXT, _ROW = "_dedup_id", "_dedup_text", "_dedup_row"
_RUN = "_keep_id long, _size long, _sha256 binary, _range int, _edge boolean, _best boolean"


def _sorted_by_content(rows: DataFrame) -> DataFrame:
    """Rows with an id and a text column, equal texts next to each other, in order of their ids."""
    head, digest = F.substring(_TEXT, 1, KEY_CHARACTERS), F.xxhash64(_TEXT)
    return rows.repartitionByRange(head, digest, _ID).sortWithinPartitions(head, digest, _TEXT, _ID)


def _keyed(docs: DataFrame, id_name: str, text: Column | None) -> list[Column]:
    small_batches(docs.sparkSession)
    return [
        F.coalesce(F.col(id_name).cast("long"), F.lit(NO_ID)).alias(_ID),
        F.coalesce(F.col("text") if text is None else text, F.lit("")).alias(_TEXT),
    ]


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[bytes, list, bool]]:
    """Runs of equal neighbouring texts as (SHA-256, batches of their rows, whether more rows follow)."""
    text, held = None, []
    for batch in batches:
        texts = batch.pop(_TEXT).to_numpy(object)
        start = 0
        for i in range(len(texts)):
            if texts[i] != text:
                if i > start:
                    held.append(batch.iloc[start:i])
                if held:
                    yield hashlib.sha256(text.encode()).digest(), held, True
                text, held, start = texts[i], [], i
        if start < len(texts):
            held.append(batch.iloc[start:])
    if held:
        yield hashlib.sha256(text.encode()).digest(), held, False


def _label_runs(largest: bool, best_only: bool):
    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId()
        out, rows, first = [], 0, True
        for digest, parts, more in _runs(batches):
            # Rows of a run are in order of their ids.
            keep = int((parts[-1] if largest else parts[0])[_ID].iloc[-1 if largest else 0])
            size = sum(map(len, parts))
            best = size - 1 if largest else 0
            seen = 0
            for part in parts:
                mine = [seen + i == best for i in range(len(part))]
                seen += len(part)
                if best_only:
                    part, mine = part[mine], [True] * sum(mine)
                if len(part):
                    out.append((part, mine, keep, size, digest, first or not more))
                    rows += len(part)
            first = False
            if rows >= 1000:
                yield _frame(out, number)
                out, rows = [], 0
        if out:
            yield _frame(out, number)

    return label


def _frame(found: list, number: int) -> pd.DataFrame:
    rows = pd.concat([part for part, *_ in found], ignore_index=True)
    count = [len(part) for part, *_ in found]
    spread = lambda k: [value[k] for value, n in zip(found, count, strict=True) for _ in range(n)]
    return rows.assign(_keep_id=spread(2), _size=spread(3), _sha256=spread(4), _range=number, _edge=spread(5), _best=[x for _, mine, *_ in found for x in mine])


def _joined_edges(runs: DataFrame, largest: bool) -> DataFrame:
    """Complete the runs that ranges have cut, by their SHA-256.

    At most two runs of each range are looked at, so the table of joined runs
    has at most two rows for each partition of the sort and is broadcast.
    """
    order = F.struct("_keep_id", "_range")
    whole = (
        runs.where("_edge and _best")
        .groupBy(F.col("_sha256").alias("_edge_sha256"))
        .agg((F.max(order) if largest else F.min(order)).alias("_winner"), F.sum("_size").alias("_whole_size"))
    )
    joined = runs.join(F.broadcast(whole), F.col("_edge") & (F.col("_sha256") == F.col("_edge_sha256")), "left")
    return joined.select(
        *[c for c in runs.columns if c not in ("_keep_id", "_size", "_best", "_edge", "_range")],
        F.coalesce("_winner._keep_id", "_keep_id").alias("_keep_id"),
        F.coalesce("_whole_size", "_size").alias("_size"),
        (F.col("_best") & (F.col("_winner").isNull() | (F.col("_winner._range") == F.col("_range")))).alias("_best"),
    )


def copy_groups(docs: DataFrame, id_name: str = "doc_id", text: Column | None = None, keep: str = "smallest") -> DataFrame:
    """The group of equal texts of every row: ``id_name, keep_id, group_size, kept, text_sha256``.

    ``text`` is the text to compare, after any normalisation; it defaults to the
    column ``text`` as it is.  A null text counts as empty.  Of equal texts, the
    row with the smallest (or ``largest``) id stays; if rows with that id repeat
    the text, one of them stays.  A null id counts as the smallest.  An empty table gives an empty result.
    """
    largest = keep == "largest"
    ordered = _sorted_by_content(docs.select(*_keyed(docs, id_name, text)))
    runs = stored(ordered.mapInPandas(_label_runs(largest, False), f"{_ID} long, {_RUN}"), "copies")
    no_id = F.lit(NO_ID)
    return _joined_edges(runs, largest).select(
        F.nullif(F.col(_ID), no_id).alias(id_name),
        F.nullif(F.col("_keep_id"), no_id).alias("keep_id"),
        F.col("_size").alias("group_size"),
        F.col("_best").alias("kept"),
        F.lower(F.hex("_sha256")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_name: str = "doc_id", text: Column | None = None, keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` with all their columns, one for each text; rules as in ``copy_groups``."""
    largest = keep == "largest"
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(_ROW)
    ordered = _sorted_by_content(docs.select(*_keyed(docs, id_name, text), row))
    schema = T.StructType([ordered.schema[_ID], ordered.schema[_ROW], *T.StructType.fromDDL(_RUN).fields])
    runs = stored(ordered.mapInPandas(_label_runs(largest, True), schema), "distinct")
    return _joined_edges(runs, largest).where("_best").select(f"{_ROW}.*")


def copy_group_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical texts; the largest id of each group stays."""
    return copy_groups(table(spark, folder, "documents"), keep="largest")

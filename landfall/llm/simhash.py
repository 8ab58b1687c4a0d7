"""Near-duplicate detection with SimHash fingerprints, compared bit by bit.

A fingerprint has 64 bits; each is the majority among the hashes of a
document's word shingles.  Fingerprints that differ in at most ``r`` bits agree
on at least one of ``r + 1`` fixed bands, so sorting on each band in turn puts
every pair to compare close together.  There the fingerprints are stored
vertically, one row of machine words for each bit position.  One operation then
compares a bit of 64 fingerprints, and carry-save counters add up all their
distances at once.  A block is abandoned as soon as every distance in it is too
large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import small_batches, stored, table, text_or_empty
from landfall.llm.components import connected_components
from landfall.session import send_with_tasks

send_with_tasks(__name__)

BITS = 64
SEED = 42
# Hashes whose bits are counted at once.
HASHES = 1 << 14
# Fingerprints that are compared with all later ones of their bands at once.
BLOCK = 256
ALL_ONES = np.uint64(2**64 - 1)
_UPPER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def simhash(text: str, shingle: int) -> int:
    """Fingerprint of the shingles of lower-case words, repeats included.

    A text with fewer words than a shingle has one shingle of all its words;
    without any word the fingerprint is 0.
    """
    words = text.encode().translate(_UPPER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(ends), HASHES):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at : at + HASHES], ends[at : at + HASHES], strict=False)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """The fingerprint of a text column as a signed long."""

    @F.pandas_udf("long")
    def simhashes(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return simhashes(text)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Fingerprints stored vertically: bit ``j`` of word ``w`` in row ``b`` is bit ``b`` of fingerprint ``64 w + j``."""
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def within_radius(queries: np.ndarray, planes: np.ndarray, radius: int) -> np.ndarray:
    """For each query, a bit per stored fingerprint: whether they differ in at most ``radius`` bits.

    The distances are kept as binary counters spread over machine words, and
    grow by a carry-save addition per bit plane.
    """
    digits = radius.bit_length()
    counters = [np.zeros((len(queries), planes.shape[1]), np.uint64) for _ in range(digits)]
    beyond = np.zeros_like(counters[0]) if counters else np.zeros((len(queries), planes.shape[1]), np.uint64)
    for bit in range(BITS):
        asked = np.where(queries >> np.uint64(bit) & np.uint64(1), ALL_ONES, np.uint64(0))
        carry = asked[:, None] ^ planes[bit]
        for i in range(digits):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        beyond |= carry
        if bit % 8 == 7:
            if (_above(counters, radius) | beyond == ALL_ONES).all():
                break
    return ~(beyond | _above(counters, radius))


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Where the number in the counters is above the radius."""
    above, equal = np.uint64(0), ALL_ONES
    for i in reversed(range(len(counters))):
        if radius >> i & 1:
            equal = equal & counters[i]
        else:
            above, equal = above | (equal & counters[i]), equal & ~counters[i]
    return above


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a[i]`` and ``b[i]`` in a forest of row numbers."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def _band_links(radius: int):
    """Links that join the near fingerprints of each band: at most one for each fingerprint and band."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (held["band"] == held["band"].iloc[-1]) & (held["key"] == held["key"].iloc[-1])
            ready = int(np.argmax(last.to_numpy()))
            if ready:
                yield _near_links(held.iloc[:ready], radius)
                held = held.iloc[ready:].reset_index(drop=True)
        if held is not None and len(held):
            yield _near_links(held, radius)

    return links


def _near_links(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    prints = rows["print"].to_numpy(np.int64).view(np.uint64)
    changes = (rows["band"].to_numpy()[1:] != rows["band"].to_numpy()[:-1]) | (rows["key"].to_numpy()[1:] != rows["key"].to_numpy()[:-1])
    ends = np.append(np.flatnonzero(changes) + 1, len(rows))
    root = np.arange(len(rows))
    for start in range(0, len(rows), BLOCK):
        stop = min(start + BLOCK, len(rows))
        reach = ends[np.searchsorted(ends, stop - 1, side="right")]
        for lane in range(start, reach, 64 * BLOCK):
            near = within_radius(prints[start:stop], bit_planes(prints[lane : min(reach, lane + 64 * BLOCK)]), radius)
            for q in np.flatnonzero(near.any(axis=1)):
                found = lane + np.flatnonzero(np.unpackbits(near[q].view(np.uint8), bitorder="little"))
                found = found[(found > start + q) & (found < reach)]
                if len(found):
                    _joined(root, np.full(len(found), start + q), found)
    tied = np.flatnonzero(root != np.arange(len(rows)))
    return pd.DataFrame({"a": prints[root[tied]].view(np.int64), "b": prints[tied].view(np.int64)})


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (``print``) within ``radius`` bits of each other.

    Not every close pair gets a link: in each band the links form trees, so a
    large group costs as many links as it has members.
    """
    cuts = [BITS * i // (radius + 1) for i in range(radius + 2)]
    bands = [
        F.struct(F.lit(i).alias("band"), F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << high - low) - 1 if high - low < 64 else -1)).alias("key"))
        for i, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False))
    ]
    placed = prints.select("print", F.inline(F.array(*bands)))
    ordered = placed.repartition("band", "key").sortWithinPartitions("band", "key", "print")
    return ordered.mapInPandas(_band_links(radius), "a long, b long")


def near_copies(docs: DataFrame, id_name: str = "doc_id", shingle: int = 3, radius: int = 2) -> DataFrame:
    """``id_name, print, component_id`` for every row: its fingerprint and the smallest id that links lead to.

    Documents link if their fingerprints differ in at most ``radius`` bits.
    Null texts count as empty; all texts without words have fingerprint 0 and
    link like any others.  Rows that share an id keep a row each.
    """
    small_batches(docs.sparkSession)
    marked = stored(docs.select(F.col(id_name).alias("id"), fingerprint(text_or_empty(), shingle).alias("print")), "fingerprints")
    distinct = stored(marked.groupBy("print").agg(F.min("id").alias("smallest")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct, radius)).withColumnRenamed("node", "print")
    placed = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = placed.groupBy("root").agg(F.min("smallest").alias("component_id"))
    component = placed.join(smallest, "root").select("print", "component_id")
    return marked.join(component, "print").select(F.col("id").alias(id_name), "print", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` without those near copies whose id isn't the smallest of their group.

    Rows that share an id stay if one of them does.
    """
    stays = F.max(F.col("doc_id") == F.col("component_id"))
    dropped = near_copies(docs, "doc_id", shingle, radius).groupBy("doc_id").agg(stays.alias("stays")).where("not stays")
    return docs.join(stored(dropped.select("doc_id"), "near-copies"), "doc_id", "left_anti").select(*docs.columns)


def near_copy_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents: three-word shingles, at most two differing bits."""
    found = near_copies(table(spark, folder, "documents"), "doc_id", shingle=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

"""Removing passages that repeat across documents, byte by byte.

Strings of a fixed length are dealt out by their minimiser, the smallest hash
among their parts, so equal strings meet wherever they stand.  Neighbouring
strings mostly share their minimiser and travel as one segment.  Two passes keep
most segments from travelling.  Whole copies of a text go by their digest, so only
the smallest document of each text is looked into.  And a repeated string holds its
minimiser with half of the other bytes on one side at least, so segments stay where
they are if no other document has their minimiser with the same bytes before or
behind it.  Of the equal segments that one task cuts, the one with the smallest
document travels: the others are then known to repeat as a whole, so a passage that
stands in a third of all documents is a few segments per task.
Segments with one minimiser are joined and their suffixes sorted; equal strings
then lie next to each other, and each keeps the smallest document that holds it.

Suffixes are sorted by linear grouping.  Suffixes with the same Lyndon prefix
form a group, and the groups are in the order of these prefixes.  Within a
group, order follows from the suffixes behind the prefix.  These are smaller,
so their order is known by then, and no names are assigned anew.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import small_batches, stored, table, text_or_empty
from landfall.session import send_with_tasks

send_with_tasks(__name__)

LENGTH = 50
# Bytes of the parts whose hashes are compared; three machine words.
PART = 24
# Minimisers that several documents have are marked, with the bytes before or behind
# them, by several bits each.  There are this many bits for each of them, so however
# large the corpus, about one in a hundred of the others looks marked.  Such segments
# travel without need, and the result stays the same.
BITS_PER_MARK = 10
# The bits are made and looked up in this many parts, each for one range of hashes.
BUCKET_BITS = 12
# One factor for each of a mark's bits.
_SPREAD = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)

# Different segments that a task remembers at a time.  With fewer, more of them travel.
REMEMBERED = 200_000

# Spans that are settled where they were cut have no segment.
_SEGMENT = "minimiser long, doc_id long, digest long, start long, stop long, segment binary"
_SPAN = "doc_id long, digest long, start long, stop long"


def suffix_array(text: bytes, depth: int | None = None) -> list[int]:
    """Starts of all suffixes of ``text`` in order, or in the order of their first ``depth`` bytes."""
    n = len(text)
    depth = depth or n
    # From the end, each suffix takes in the Lyndon words behind it that are greater.
    after = [n] * (n + 1)
    # The last suffix whose Lyndon prefix ends at each place, and for each suffix the next such one.
    follower, other = [-1] * (n + 1), [-1] * n
    for i in range(n - 1, -1, -1):
        end, first = i + 1, text[i]
        # Mostly the first byte decides, and nothing is copied.
        while end < n and first <= text[end] and (first < text[end] or text[i:end] < text[end : after[end]]):
            end = after[end]
        after[i] = end
        other[i], follower[end] = follower[end], i
    prefixes = [text[i : min(after[i], i + depth)] for i in range(n)]
    sizes = Counter(prefixes)
    free, at = {}, 0
    for prefix in sorted(sizes):
        free[prefix], at = at, at + sizes[prefix]
    order = [0] * n
    # The empty suffix comes before all others; each place is filled before it is read.
    for done in chain((n,), order):
        i = follower[done]
        while i >= 0:
            prefix = prefixes[i]
            place = free[prefix]
            order[place], free[prefix] = i, place + 1
            i = other[i]
    return order


def segments(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Minimisers of all strings of ``length`` bytes, as runs: value, first start, end of starts, and contexts.

    A run has the strings that share one place of their minimiser.  Its two
    contexts are hashes of the minimiser with the bytes before and with those
    behind it; of any other run with an equal string, one context is the same.
    Where neither can be told, both are 0.
    """
    count = len(data) - length + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros((0, 2), np.uint64),)
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    parts = len(data) - PART + 1
    part = np.zeros(parts, np.uint64)
    for i in range(0, PART, 8):
        part = (part ^ words[i : i + parts]) * np.uint64(0x9E3779B97F4A7C15)
        part ^= part >> np.uint64(32)
    width, reach, value = length - PART + 1, 1, part
    while 2 * reach <= width:
        value, reach = np.minimum(value[:-reach], value[reach:]), 2 * reach
    if reach < width:
        value = np.minimum(value[: reach - width], value[width - reach :])
    start = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
    size = np.diff(start, append=count)
    if size.max() > width:
        # One place serves as many strings as there are parts in each; longer runs repeat themselves.
        pieces = -(-size // width)
        start = np.repeat(start, pieces) + (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * width
    end = np.append(start[1:], count)
    # The minimiser's place in the run's last string, if all of its strings hold it.
    place = end - 1 + np.argmin(part[(end - 1)[:, None] + np.arange(width)], axis=1)
    side = width // 2
    own = part[place]
    context = np.stack([own * np.uint64(3) ^ part[np.maximum(place - side, 0)], own * np.uint64(5) ^ part[np.minimum(place + side, parts - 1)]], axis=1)
    context *= np.uint64(0xD6E8FEB86659FD93)
    context ^= context >> np.uint64(32)
    context[place >= start + width] = 0
    return value[start].view(np.int64), start, end, context


def first_documents(owners: dict[bytes, int], length: int = LENGTH) -> dict[bytes, np.ndarray]:
    """For each segment, the smallest document that holds each of its strings.

    ``owners`` has the smallest document of each distinct segment.
    """
    found = {segment: np.full(len(segment) - length + 1, owner) for segment, owner in owners.items()}
    text = b"".join(owners)
    # Where each string stands; None where a segment ends within the length.
    home = [(segment, i) if i <= len(segment) - length else None for segment in owners for i in range(len(segment))]
    run, previous = [], None
    for at in suffix_array(text, length):
        place = home[at]
        if place is None:
            continue
        string = text[at : at + length]
        if string == previous:
            run.append(place)
            continue
        if len(run) > 1:
            _share(found, run)
        run, previous = [place], string
    _share(found, run)
    return found


def _share(found: dict[bytes, np.ndarray], run: list[tuple[bytes, int]]) -> None:
    if len(run) > 1:
        first = min(found[segment][i] for segment, i in run)
        for segment, i in run:
            found[segment][i] = first


def _bucketed(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each context's bucket, and the next 32 bits, which tell those of a bucket apart well enough."""
    return contexts >> np.uint64(64 - BUCKET_BITS), (contexts >> np.uint64(32 - BUCKET_BITS)).astype(np.uint32)


def mark_places(values: np.ndarray, factor: np.uint32, width: int) -> np.ndarray:
    """The bit that stands for each value among the ``width`` bits of its bucket, one for each factor."""
    return ((values * factor).astype(np.uint64) * np.uint64(width) >> np.uint64(32)).view(np.int64)


def _contexts(length: int):
    """The contexts of a task's documents, by bucket; one that two or more documents have comes twice."""

    def distinct(contexts: np.ndarray) -> np.ndarray:
        contexts = np.sort(contexts, axis=None)
        return contexts[np.append(True, contexts[1:] != contexts[:-1])[: len(contexts)]]

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [distinct(segments(text.encode(), length)[3]) for batch in batches for text in batch["text"]]
        values, counts = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
        values = np.repeat(values, np.minimum(counts, 2))
        bucket, short = _bucketed(values)
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(values) else []
        yield pd.DataFrame({"bucket": bucket[starts].astype(np.int32) if len(values) else [], "found": [v.tobytes() for v in np.split(short, starts[1:])][: len(starts)]})

    return collect


def _shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The contexts of each bucket that come more than once, from rows sorted by bucket."""

    def row(bucket: int, found: list[bytes]) -> pd.DataFrame:
        values, counts = np.unique(np.frombuffer(b"".join(found), np.uint32), return_counts=True)
        values = values[counts > 1]
        return pd.DataFrame({"bucket": [bucket], "size": [len(values)], "found": [values.tobytes()]})

    current, found = None, []
    for batch in batches:
        for bucket, values in zip(batch["bucket"], batch["found"], strict=True):
            if bucket != current:
                if found:
                    yield row(current, found)
                current, found = bucket, []
            found.append(values)
    if found:
        yield row(current, found)


def _marks(width: int):
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for bucket, found in zip(batch["bucket"], batch["found"], strict=True):
                bits = np.zeros(width, bool)
                for factor in _SPREAD:
                    bits[mark_places(np.frombuffer(found, np.uint32), factor, width)] = True
                yield pd.DataFrame({"bucket": [bucket], "bits": [np.packbits(bits).tobytes()]})

    return mark


def shared_contexts(texts: DataFrame, length: int) -> np.ndarray:
    """Packed bits, a row for each bucket, that mark the contexts that more than one document has."""
    found = texts.mapInPandas(_contexts(length), "bucket int, found binary").repartition("bucket").sortWithinPartitions("bucket")
    shared = stored(found.mapInPandas(_shared, "bucket int, size long, found binary"), "shared-contexts")
    most = shared.agg(F.max("size")).first()[0] or 0
    width = 8 * (most * BITS_PER_MARK // 8 + 1)
    bits = np.zeros((1 << BUCKET_BITS, width // 8), np.uint8)
    for bucket, part in shared.select("bucket", "found").mapInPandas(_marks(width), "bucket int, bits binary").toPandas().itertuples(index=False):
        bits[bucket] = np.frombuffer(part, np.uint8)
    return bits


def is_marked(contexts: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each context is marked; true for all that are shared, and by chance for a few others."""
    bucket, short = _bucketed(contexts.ravel())
    flat, row = bits.reshape(-1), bucket.view(np.int64) * bits.shape[1]
    left = np.arange(len(short))
    for factor in _SPREAD:
        place = mark_places(short[left], factor, 8 * bits.shape[1])
        left = left[(flat[row[left] + (place >> 3)] >> (7 - (place & 7)) & 1).astype(bool)]
    found = np.zeros(len(short), bool)
    found[left] = True
    return found.reshape(contexts.shape)


def _cut(length: int, shared):
    def travelling(data: bytes) -> Iterator[tuple[int, int, int]]:
        minimiser, start, end, context = segments(data, length)
        marked = is_marked(context, shared.value).any(axis=1) | ~context.any(axis=1)
        return zip(minimiser[marked].tolist(), start[marked].tolist(), end[marked].tolist(), strict=True)

    least: dict[bytes, int] = {}

    def cut_text(doc_id: int, digest: int, data: bytes) -> Iterator[tuple]:
        settled = None
        for minimiser, start, end in travelling(data):
            stop = end + length - 1
            segment = data[start:stop]
            if least.get(segment, doc_id) < doc_id:
                if settled and start <= settled[1]:
                    settled[1] = stop
                    continue
                if settled:
                    yield digest, doc_id, digest, *settled, None
                settled = [start, stop]
            else:
                least[segment] = doc_id
                yield minimiser, doc_id, digest, start, stop, segment
        if settled:
            yield digest, doc_id, digest, *settled, None
        if len(least) > REMEMBERED:
            least.clear()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least.clear()
        for batch in batches:
            for at in range(0, len(batch), 100):
                rows = []
                part = batch.iloc[at : at + 100]
                for doc_id, digest, text in zip(part["doc_id"], part["digest"], part["text"], strict=True):
                    rows += cut_text(doc_id, digest, text.encode())
                yield pd.DataFrame(rows, columns=["minimiser", "doc_id", "digest", "start", "stop", "segment"])

    return cut


def _repeated(length: int):
    """Spans of strings that a smaller document holds, from segments sorted by minimiser."""

    def spans(group: list[tuple]) -> Iterator[tuple]:
        if len({doc for doc, *_ in group}) < 2:
            return
        owners: dict[bytes, int] = {}
        for doc, _, _, segment in group:
            owners[segment] = min(doc, owners.get(segment, doc))
        first = first_documents(owners, length) if len(owners) > 1 else {}
        for doc, digest, start, segment in group:
            if owners[segment] < doc:
                # A smaller document has the whole segment.
                yield doc, digest, start, start + len(segment)
            elif first and first[segment].min() < doc:
                edge = np.diff(np.concatenate([[0], first[segment] < doc, [0]]).astype(np.int8))
                for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1), strict=True):
                    yield doc, digest, start + int(a), start + int(b) + length - 1

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, group = None, []
        for batch in batches:
            out = []
            for minimiser, doc, digest, start, stop, segment in zip(*(batch[c] for c in ("minimiser", "doc_id", "digest", "start", "stop", "segment")), strict=True):
                if segment is None:
                    out.append((doc, digest, start, stop))
                    continue
                if minimiser != current:
                    out += spans(group)
                    current, group = minimiser, []
                group.append((doc, digest, start, segment))
            yield pd.DataFrame(out, columns=["doc_id", "digest", "start", "stop"])
        yield pd.DataFrame(list(spans(group)), columns=["doc_id", "digest", "start", "stop"])

    return find


def whole_copies(texts: DataFrame) -> DataFrame:
    """``doc_id, digest, stop`` of texts that a smaller document holds as a whole; ``stop`` is their length."""
    light = stored(texts.select("doc_id", "digest", F.sha2("text", 256).alias("sha256"), F.octet_length("text").cast("long").alias("stop")), "digests")
    first = light.groupBy("sha256").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return stored(light.join(first, "sha256").where("doc_id > first").select("doc_id", "digest", "stop").distinct(), "whole-copies")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row; ``kept`` is what is left of the text's UTF-8 bytes.

    A byte goes if a string of ``length`` bytes covers it that also stands in a
    document with a smaller id.  Strings are looked up in the texts as they
    came.  A null text counts as empty, and texts shorter than ``length`` stay
    whole.  Rows that share an id count as one document where strings are
    compared.
    """
    small_batches(docs.sparkSession)
    # Rows are told apart by id and text, as ids may repeat.
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn("digest", F.xxhash64("text"))
    copies = whole_copies(texts)
    firsts = texts.join(copies, ["doc_id", "digest"], "left_anti")
    shared = docs.sparkSession.sparkContext.broadcast(shared_contexts(firsts, length))
    cut = firsts.mapInPandas(_cut(length, shared), _SEGMENT).repartition("minimiser").sortWithinPartitions("minimiser")
    spans = stored(cut.mapInPandas(_repeated(length), _SPAN), "repeats")
    spans = spans.union(copies.where(F.col("stop") >= length).select("doc_id", "digest", F.lit(0).cast("long"), "stop"))
    spans = spans.groupBy("doc_id", "digest").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def remove(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for data, found in zip((t.encode() for t in text), spans, strict=True):
            parts, done, runs = [], 0, 0
            for span in found if found is not None else []:
                if span["start"] > done or not runs:
                    parts.append(data[done : span["start"]])
                    runs += 1
                done = max(done, span["stop"])
            kept = b"".join([*parts, data[done:]])
            rows.append((len(data), len(data) - len(kept), runs, kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, ["doc_id", "digest"], "left").select("doc_id", remove("text", "spans").alias("left")).select("doc_id", "left.*")


def repeat_rows(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when strings of 50 bytes that repeat go."""
    left = without_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

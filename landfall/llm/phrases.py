"""Words that belong together: phrases whose words meet more often than by chance.

Every prefix of up to two words has a stripe, a counter of the words that follow
it.  Each task counts its own texts into stripes, and stripes of the same prefix
are added up word by word.  The merged stripes answer all that is asked: how
often a phrase occurs is its last word's count in the stripe of the words
before it, the empty prefix has the counts of single words, and the largest
count in a phrase's own stripe shows whether a longer phrase takes its place.

A stripe is cut into blocks by its next words, so a busy prefix is merged by many
tasks, and the single words, which all share the empty prefix, by the whole cluster.
Blocks travel in compressed parcels, one for each place where they are merged.

Most phrases of a text are rare.  A first pass therefore counts phrases by their
hashes alone and marks the frequent ones; only these enter the stripes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.common import small_batches, stored, table, text_or_empty
from landfall.session import send_with_tasks

send_with_tasks(__name__)

LEAST = 10
SUBSUMED_PERCENT = 50
TOP = 2000
LONGEST = 3

_PIECE_END = re.compile(rb"[.,;:!?\x0a-\x0d]+")
# No byte of UTF-8 text; stands for the end of a piece.
_END = b"\xff"
# Three word numbers fit a 64-bit key, so a task hands out its stripes before it has
# read this many words.  Longer texts are read in parts.
_ID_BITS = 21
WORDS_AT_ONCE = (1 << _ID_BITS) - 1
PART = 1 << 20
_ROWS = 100_000
# Frequent phrases are marked in this many bits.  The size is fixed, so the bits can
# go to every task; if hashes meet in a bit, rare phrases enter the stripes and leave
# them again by their counts.
MARK_BITS = 27
_BUCKET_BITS = 12
# Hashes of one bucket that are compared at once; a bucket with more is marked as a whole.
_MOST_HASHES = 1 << 26

# Blocks of a stripe whose prefix is not empty.  More of them make more and smaller rows.
BLOCKS = 16
# Parcels for each partition of the shuffle, so that chance deals them out evenly.
PARCELS = 4
# Stripes that are packed, and entries that are merged, at once.
_PACKED_AT_ONCE = 1 << 20
_MERGED_AT_ONCE = 1 << 21

_STRIPE = pa.schema({"lang": pa.string(), "prefix": pa.string(), "next": pa.list_(pa.string()), "counts": pa.list_(pa.int64())})
_ENTRY = ["lang", "prefix", "next"]


class _Numbers(dict):
    """Numbers of words in order of appearance."""

    def __init__(self) -> None:
        super().__init__({_END: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    @cached_property
    def hashes(self) -> np.ndarray:
        """A hash of each word; asked for once all words are in."""
        return np.fromiter(map(xxhash.xxh64_intdigest, self), np.uint64, len(self))

    @cached_property
    def texts(self) -> pa.Array:
        return pa.array([b"", *list(self)[1:]], pa.binary()).cast(pa.string())


class _Words:
    """Words of one language as numbers, 0 between pieces, with what their numbers stand for.

    Phrases that end within the first ``counted`` words are left out.
    """

    def __init__(self, lang: str, ids: np.ndarray, counted: int, numbers: _Numbers) -> None:
        self.lang, self.ids, self.counted, self.numbers = lang, ids, counted, numbers
        self.inside = ids > 0

    def whole(self, length: int) -> np.ndarray:
        """Where phrases of so many words start."""
        out = np.ones(max(0, len(self.ids) - length + 1), bool)
        for i in range(length):
            out &= self.inside[i : i + len(out)]
        out[: max(0, self.counted - length + 1)] = False
        return out

    def hashes(self) -> Iterator[np.ndarray]:
        """For each length, the hashes of the phrases that start at each place."""
        out = word = (self.numbers.hashes ^ np.uint64(xxhash.xxh64_intdigest(self.lang.encode())))[self.ids]
        for length in range(1, LONGEST + 1):
            if length > 1:
                out = out[:-1] + word[length - 1 :]
            out = (out ^ out >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            yield out ^ out >> np.uint64(32)


def _numbered(handed_out):
    """Read texts as numbered words, and hand them out before there are too many."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, found, size, carried = _Numbers(), {}, 0, {}

        def full() -> Iterator[pa.RecordBatch]:
            for lang, ids in found.items():
                yield from handed_out(_Words(lang, np.concatenate(ids), carried.get(lang, 0), numbers))

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                # Lower case of bytes changes A-Z alone.
                words = [*_PIECE_END.sub(b" \xff ", text.encode().lower()).split(), _END]
                for at in range(0, len(words), PART):
                    # A later part begins with the last words before it, for the phrases that cross over.
                    before = min(at, LONGEST - 1)
                    part = words[at - before : at + PART]
                    if before or size + len(part) > WORDS_AT_ONCE:
                        yield from full()
                        numbers, found, size, carried = _Numbers(), {}, 0, {lang: before}
                    found.setdefault(lang, []).append(np.fromiter(map(numbers.__getitem__, part), np.int64, len(part)))
                    size += len(part)
        yield from full()

    return read


def _at_most(times: int, values: np.ndarray) -> np.ndarray:
    """The values in order, each as often as it comes but no more than so many times."""
    values = np.sort(values)
    return values[np.append(np.ones(min(times, len(values)), bool), values[times:] != values[:-times])]


def _steps(values: np.ndarray) -> bytes:
    """Sorted 32-bit values as compressed differences; their first bytes, which are mostly small, stand together."""
    steps = np.diff(values, prepend=np.uint32(0)).astype(">u4")
    return pa.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _from_steps(found: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(found, 4 * size, "zstd"), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(">u4").ravel(), dtype=np.uint32)


def _hashed(least: int):
    """Hashes of all phrases, dealt into buckets; one that comes more than ``least`` times needs no more."""

    def phrases(words: _Words) -> Iterator[pa.RecordBatch]:
        values = _at_most(least, np.concatenate([h[words.whole(i)] for i, h in enumerate(words.hashes(), 1)]))
        edge = np.searchsorted(values, np.arange(1 << _BUCKET_BITS, dtype=np.uint64) << np.uint64(64 - _BUCKET_BITS))
        # The next 32 bits tell the hashes of a bucket apart well enough.
        short = (values >> np.uint64(32 - _BUCKET_BITS)).astype(np.uint32)
        parts = np.split(short, edge[1:])
        columns = [
            pa.array(np.arange(len(edge), dtype=np.int32)),
            pa.array([len(part) for part in parts], pa.int64()),
            pa.array([_steps(part) for part in parts], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "size", "found"])

    return _numbered(phrases)


def _frequent(least: int):
    """The bits of each bucket, from rows sorted by bucket."""

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, parts, size, full = None, [], 0, False

        def marked() -> pd.DataFrame:
            values = np.sort(np.concatenate(parts))
            bits = np.zeros(1 << MARK_BITS - _BUCKET_BITS, bool)
            often = values[least - 1 :] == values[: len(values) - least + 1]
            bits[values[least - 1 :][often] >> np.uint32(32 - MARK_BITS + _BUCKET_BITS)] = True
            bits |= full
            return pd.DataFrame({"bucket": [current], "bits": [np.packbits(bits).tobytes()]})

        for batch in batches:
            for bucket, count, found in zip(batch["bucket"], batch["size"], batch["found"], strict=True):
                if bucket != current:
                    if parts:
                        yield marked()
                    current, parts, size, full = bucket, [], 0, False
                if full:
                    continue
                parts.append(_from_steps(found, count))
                size += len(parts[-1])
                if size > _MOST_HASHES:
                    parts = [_at_most(least, np.concatenate(parts))]
                    size = len(parts[0])
                    full = size > _MOST_HASHES // 2
        if parts:
            yield marked()

    return mark


def frequent_marks(texts: DataFrame, least: int) -> Broadcast:
    """Packed bits, set where the hash of a phrase falls that occurs ``least`` times or more."""
    counts = texts.mapInArrow(_hashed(least), "bucket int, size long, found binary").repartition("bucket").sortWithinPartitions("bucket")
    found = counts.mapInPandas(_frequent(least), "bucket int, bits binary").toPandas()
    bits = np.zeros((1 << _BUCKET_BITS, 1 << MARK_BITS - _BUCKET_BITS - 3), np.uint8)
    for bucket, part in zip(found["bucket"], found["bits"], strict=True):
        bits[bucket] = np.frombuffer(part, np.uint8)
    return texts.sparkSession.sparkContext.broadcast(bits.ravel())


def _parcels(read, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes with one ``parcel`` number as a compressed value."""
    held, size = [], 0

    def packed() -> pa.RecordBatch:
        stripes = pa.Table.from_batches(held)
        parcel = stripes["parcel"].to_numpy()
        order = np.argsort(parcel, kind="stable")
        parcel = parcel[order]
        stripes = stripes.select(_STRIPE.names).take(order).combine_chunks().to_batches()[0]
        starts = np.flatnonzero(np.append(True, parcel[1:] != parcel[:-1]))
        raw = [stripes.slice(a, b - a).serialize() for a, b in zip(starts, np.append(starts[1:], len(parcel)), strict=True)]
        values = [pa.compress(r, "zstd", asbytes=True) for r in raw]
        columns = [pa.array(parcel[starts], pa.int32()), pa.array([r.size for r in raw], pa.int64()), pa.array(values, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["parcel", "size", "stripes"])

    for batch in read(batches):
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows
        if size >= _PACKED_AT_ONCE:
            yield packed()
            held, size = [], 0
    if held:
        yield packed()


def _merged(least: int):
    """Stripes added up word by word, from parcels sorted by number; entries below ``least`` go."""

    def added(parts: list[pa.Table]) -> pa.Table:
        total = pa.concat_tables(parts).group_by(_ENTRY).aggregate([("f", "sum")])
        return total.select([*_ENTRY, "f_sum"]).rename_columns([*_ENTRY, "f"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, size = None, [], 0

        def frequent() -> Iterator[pa.RecordBatch]:
            total = added(parts)
            yield from total.filter(pc.greater_equal(total["f"], least)).to_batches(max_chunksize=_ROWS)

        for batch in batches:
            for parcel, raw, stripes in zip(*(batch[c].to_pylist() for c in ("parcel", "size", "stripes")), strict=True):
                if parcel != current:
                    if parts:
                        yield from frequent()
                    current, parts, size = parcel, [], 0
                found = pa.ipc.read_record_batch(pa.decompress(stripes, raw, "zstd"), _STRIPE)
                stripe = pc.list_parent_indices(found["next"])
                columns = [found["lang"].take(stripe), found["prefix"].take(stripe), found["next"].flatten(), found["counts"].flatten()]
                parts.append(pa.table(columns, [*_ENTRY, "f"]))
                size += len(stripe)
                if size >= _MERGED_AT_ONCE:
                    parts, size = [added(parts)], 0
        if parts:
            yield from frequent()

    return merge


def _stripes(blocks: int, parcels: int, marks: Broadcast):
    """The stripes of a task's texts, of frequent phrases only."""

    def marked(hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - MARK_BITS)
        return (marks.value[place >> np.uint64(3)] >> (7 - place % np.uint64(8)).astype(np.uint8) & 1).astype(bool)

    def rows(words: _Words) -> Iterator[pa.RecordBatch]:
        text = words.numbers.texts
        for length, hashes in enumerate(words.hashes(), 1):
            whole = words.whole(length)
            start = np.flatnonzero(whole & marked(hashes))
            if length <= 2:
                # Words of one block get neighbouring numbers, so sorted keys hold whole blocks.
                block = (words.numbers.hashes % np.uint64(blocks if length == 1 else BLOCKS)).astype(np.int64)
                by_block = np.argsort(block, kind="stable")
                rank = np.empty_like(by_block)
                rank[by_block] = np.arange(len(by_block))
            key = np.zeros(len(start), np.int64)
            for i in range(length):
                word = words.ids[start + i]
                key = key << _ID_BITS | (rank[word] if i == length - 1 else word)
            key, counts = np.unique(key, return_counts=True)
            if length == 1:
                # The phrase of no words occurs once for every word.
                key, counts = np.append(key, rank[0]), np.append(counts, whole.sum())
            following, prefix = by_block[key & (1 << _ID_BITS) - 1], key >> _ID_BITS
            edge = (prefix[1:] != prefix[:-1]) | (block[following[1:]] != block[following[:-1]])
            starts = np.flatnonzero(np.append(True, edge)) if len(key) else np.zeros(0, np.int64)
            for at in range(0, len(starts), _ROWS):
                first = starts[at : at + _ROWS]
                end = starts[at + _ROWS] if at + _ROWS < len(starts) else len(key)
                before = [text.take(pa.array(prefix[first] >> _ID_BITS * i & (1 << _ID_BITS) - 1)) for i in reversed(range(length - 1))]
                offsets = pa.array(np.append(first, end) - first[0], pa.int32())
                # A prefix's blocks go to neighbouring parcels.
                home = np.zeros(len(first), np.uint64)
                for i in range(length - 1):
                    word = prefix[first] >> _ID_BITS * i & (1 << _ID_BITS) - 1
                    home = (home ^ words.numbers.hashes[word]) * np.uint64(0x9E3779B97F4A7C15)
                home = (home >> np.uint64(32)) + block[following[first]].astype(np.uint64)
                columns = [
                    pa.array([words.lang] * len(first), pa.string()),
                    pc.binary_join_element_wise(*before, " ") if before else pa.array([""] * len(first), pa.string()),
                    pa.ListArray.from_arrays(offsets, text.take(pa.array(following[first[0] : end]))),
                    pa.ListArray.from_arrays(offsets, pa.array(counts[first[0] : end], pa.int64())),
                    pa.array((home % np.uint64(parcels)).astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, [*_STRIPE.names, "parcel"])

    return partial(_parcels, _numbered(rows))


def phrase_counts(texts: DataFrame, least: int) -> DataFrame:
    """``lang, prefix, next, f``: phrases of up to three words that occur ``least`` times or more.

    A phrase is its ``prefix`` and the word ``next``.  Both are empty for the
    number of all words.  ``texts`` has ``lang`` and ``text`` without nulls.
    """
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = texts.select("lang", "text")
    stripes = _stripes(partitions, PARCELS * partitions, frequent_marks(texts, least))
    parcels = texts.mapInArrow(stripes, "parcel int, size long, stripes binary").repartition("parcel").sortWithinPartitions("parcel")
    return parcels.mapInArrow(_merged(least), "lang string, prefix string, next string, f long")


def _spaced(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def collocations(docs: DataFrame, least: int = LEAST, subsumed_percent: int = SUBSUMED_PERCENT, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's phrases of two and three words that hold together best.

    Texts are lower-cased (A-Z), and phrases don't cross ``.,;:!?`` or line
    breaks.  A phrase occurs ``a`` times among ``n`` words.  Of its cuts into two
    parts, which occur ``l`` and ``r`` times, the one with the lowest
    ``score = floor(1000000 a a / (l r))`` counts.  A phrase is left out if it
    stands inside a longer one that occurs at least ``subsumed_percent`` as often.
    A null language is ``und``, and a null text is empty.  Rows that repeat count
    each time.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().alias("text"))
    found = stored(phrase_counts(texts, least), "phrases")
    single, prefix = F.col("prefix") == "", F.col("prefix")
    total = found.where(single & (F.col("next") == "")).select("lang", F.col("f").alias("n"))
    phrase = F.when(single, F.col("next")).otherwise(_spaced(prefix, F.col("next")))
    parts = found.where(~prefix.contains(" ") & (F.col("next") != "")).select("lang", phrase.alias("part"), "f")

    # A phrase of three words has a cut after its first word and one after its second.
    first, second = F.substring_index(prefix, " ", 1), F.substring_index(prefix, " ", -1)
    long = prefix.contains(" ")
    inner = _spaced(second, F.col("next"))

    def cut(k: Column, left: Column, right: Column) -> Column:
        return F.struct(k.alias("k"), left.alias("left"), right.alias("right"))

    last = cut(F.when(long, 2).otherwise(1), prefix, F.col("next"))
    cuts = F.when(long, F.array(cut(F.lit(1), first, inner), last)).otherwise(F.array(last))
    candidates = found.where(~single).select("lang", phrase.alias("phrase"), F.col("f").alias("a"), F.inline(cuts))
    left = parts.select("lang", F.col("part").alias("left"), F.col("f").alias("l"))
    right = parts.select("lang", F.col("part").alias("right"), F.col("f").alias("r"))
    whole = [F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r")]
    exact = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (whole[0] * whole[0]), whole[1] * whole[2])
    scored = candidates.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", exact)
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    longer = found.where(long).select("lang", F.explode(F.array(prefix, inner)).alias("phrase"), "f")
    longer = longer.groupBy("lang", "phrase").agg(F.max("f").alias("longest"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longest") < subsumed_percent * F.col("a"), F.lit(True)))
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # The first of every part of a language, then the first of these.
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    parted = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    parted = parted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    ranked = parted.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(total), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents."""
    return collocations(table(spark, folder, "documents"))

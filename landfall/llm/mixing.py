"""Mixing sources to target weights, in whole documents.

Every source gets a target number of words.  Its documents are dealt into
blocks by a hash of their ids; whole passes over a source take all its blocks,
and the last, partial pass takes blocks in a random order until the target is
met.  In the block where the target falls, documents are chosen that fill what is
left; what they can't fill is passed on to the next blocks.

A splitting tree then deals the blocks out to output shards.  At each node the
blocks of all sources are divided between the two halves of the shards by a
multivariate hypergeometric draw, so every shard gets a random sample of the
mix while the quotas stay exact.  Draws are seeded by node, so each worker
walks the tree to its own shards without any shared list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.common import WORD, small_batches, stored, table, text_or_empty
from landfall.session import send_with_tasks

send_with_tasks(__name__)

MOST_PASSES = 3
# A block holds about this many words and at most about this many documents.
BLOCK_WORDS = 1 << 16
BLOCK_DOCUMENTS = 1 << 12
SHARD_WORDS = 1 << 24
SEED = 20

_WORKING = ["_id", "_source", "_size"]


def cyclic_weights(sources: list[str | None]) -> list[float]:
    """Weights 1, 2, 3, repeating, over sources in code point order with null last."""
    order = sorted(range(len(sources)), key=lambda i: (sources[i] is None, sources[i] or ""))
    weights = [0.0] * len(sources)
    for place, i in enumerate(order):
        weights[i] = place % 3 + 1.0
    return weights


def capped_targets(sizes: list[int], weights: list[float], most: float = MOST_PASSES) -> list[float]:
    """Share the sum of sizes by weight, where no target exceeds ``most`` times its size.

    What a capped source can't take is shared again among the others by weight.
    """
    size, weight = np.array(sizes, float), np.array(weights, float)
    target, free, left = np.zeros(len(size)), np.ones(len(size), bool), size.sum()
    while free.any():
        target[free] = left * weight[free] / weight[free].sum()
        over = free & (target > most * size)
        if not over.any():
            break
        target[over] = most * size[over]
        left -= target[over].sum()
        free &= ~over
    return target.tolist()


def shard_quotas(quotas: list[int], shards: int, shard: int, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """For one shard: how many blocks of each source come before it, and how many it gets."""
    before, here = np.zeros(len(quotas), np.int64), np.array(quotas, np.int64)
    total, low, high = int(here.sum()), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        left = total * middle // shards - total * low // shards
        draw = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(here, left)
        if shard < middle:
            here, high = draw, middle
        else:
            before, here, low = before + draw, here - draw, middle
    return before, here


def _shard_ranges(quotas: list[int], shards: int):
    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                before, here = shard_quotas(quotas, shards, int(shard))
                some = np.flatnonzero(here)
                yield pd.DataFrame({"source_no": some, "first": before[some], "count": here[some], "shard": int(shard)})

    return ranges


def _fill(part: pd.DataFrame) -> pd.DataFrame:
    """Documents of one block, largest first, whose sizes add up to at most what is left."""
    part = part.sort_values(["size", "order", "id"], ascending=[False, True, True])
    left, taken = int(part["left"].iloc[0]), []
    for size in part["size"]:
        taken.append(size <= left)
        left -= size * taken[-1]
    return part.loc[taken, ["source_no", "block", "id", "size"]]


def _filling(docs: DataFrame, gaps: dict[int, int], typical: dict[int, float]) -> DataFrame:
    """Documents that fill each source's gap: ``source_no, block, id, size``.

    ``docs`` are those of the blocks that the partial pass doesn't take whole,
    with the block's ``place`` in the random order.  What one block can't fill
    goes on to the next ones, until less than a typical document is missing.
    Then one more document is taken if that comes closer to the target.
    """
    spark = docs.sparkSession
    taken = spark.createDataFrame([], "source_no int, block long, id long, size long")
    gaps, first = dict(gaps), dict.fromkeys(gaps, 0)
    going = [s for s in gaps if gaps[s] > 0]
    by_place = Window.partitionBy("source_no").orderBy("place")
    while going:
        state = spark.createDataFrame([(s, gaps[s], first[s]) for s in going], "source_no int, gap long, from_place long")
        fitting = docs.join(F.broadcast(state), "source_no").where("place >= from_place and size between 1 and gap")
        blocks = fitting.groupBy("source_no", "block", "place", "gap").agg(F.sum("size").alias("words"))
        blocks = blocks.withColumn("left", F.col("gap") - F.sum("words").over(by_place) + F.col("words")).where("left > 0")
        blocks = stored(blocks.select("source_no", "block", "place", "words", "left"), "filling-blocks")
        chosen = fitting.drop("place").join(blocks, ["source_no", "block"])
        whole = chosen.where("words <= left").select(*taken.columns)
        part = chosen.where("words > left").select("source_no", "block", "id", "size", "order", "left")
        part = part.groupBy("source_no", "block").applyInPandas(_fill, taken.schema)
        new = stored(whole.unionByName(part), "filling")
        for r in new.groupBy("source_no").agg(F.sum("size").alias("size")).collect():
            gaps[r["source_no"]] -= r["size"]
        # Where no block was too large, every document that fits is taken.
        first = {r["source_no"]: r["place"] + 1 for r in blocks.where("words > left").collect()}
        going = [s for s in first if gaps[s] >= typical[s]]
        taken = taken.unionByName(new)
    state = spark.createDataFrame([(s, gap) for s, gap in gaps.items() if gap > 0], "source_no int, gap long")
    others = docs.join(F.broadcast(state), "source_no").where("size > 0 and size < 2 * gap").join(taken.select("source_no", "id"), ["source_no", "id"], "left_anti")
    closest = F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "order", "id", "block", "size")).alias("best")
    last = others.groupBy("source_no").agg(closest).select("source_no", "best.block", "best.id", "best.size")
    return stored(taken.unionByName(last), "filled")


def _planned(rows: DataFrame, weights: Callable[[list[str | None]], list[float]]) -> DataFrame:
    """Add to rows of ``_id, _source, _size``: ``_source_size, _target, _shards`` (one shard for each copy taken)."""
    spark = rows.sparkSession
    light = stored(rows.select(*_WORKING), "sizes")
    totals = light.groupBy("_source").agg(F.sum("_size").alias("size"), F.count("*").alias("documents")).collect()
    if not totals:
        return rows.select("*", F.lit(0).cast("long").alias("_source_size"), F.lit(0.0).alias("_target"), F.array().cast("array<int>").alias("_shards"))
    totals.sort(key=lambda r: (r["_source"] is None, r["_source"] or ""))
    targets = capped_targets([r["size"] for r in totals], weights([r["_source"] for r in totals]))
    sources = spark.createDataFrame(
        [
            (i, r["_source"], r["size"], t, max(1, -(-r["size"] // BLOCK_WORDS), -(-r["documents"] // BLOCK_DOCUMENTS)))
            for i, (r, t) in enumerate(zip(totals, targets, strict=True))
        ],
        "source_no int, source string, _source_size long, _target double, block_count long",
    )
    block = F.pmod(F.xxhash64(F.lit(SEED), "_id"), "block_count").alias("block")

    def placed(frame: DataFrame) -> DataFrame:
        return frame.join(sources, frame["_source"].eqNullSafe(sources["source"])).select(*frame.columns, "source_no", "_source_size", "_target", block)

    # Passes over the whole source, and words of the last, partial pass.
    passes = F.when(F.col("_source_size") > 0, F.floor(F.col("_target") / F.col("_source_size") + 1e-9)).otherwise(0).cast("int")
    blocks = placed(light).groupBy("source_no", "block").agg(
        F.sum("_size").alias("words"), F.first("_source_size").alias("_source_size"), F.first("_target").alias("_target")
    )
    shuffled = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(SEED + 1), "block"), "block")
    blocks = (
        blocks.withColumn("passes", passes)
        .withColumn("rest", F.round(F.col("_target") - F.col("passes") * F.col("_source_size")).cast("long"))
        .withColumn("left", F.col("rest") - F.sum("words").over(shuffled) + F.col("words"))
        .withColumn("place", F.row_number().over(shuffled).cast("long"))
        .select("source_no", "block", "words", "passes", "left", "place")
    )
    blocks = stored(blocks, "blocks")
    gaps = {r["source_no"]: r["left"] for r in blocks.where("left > 0 and left < words").collect()}
    not_whole = blocks.where(F.col("source_no").isin(list(gaps)) & (F.col("left") < F.col("words"))).select("source_no", "block", "place")
    loose = placed(light).join(not_whole, ["source_no", "block"]).groupBy("source_no", "block", "place", F.col("_id").alias("id")).agg(F.sum("_size").alias("size"))
    loose = stored(loose.withColumn("order", F.xxhash64(F.lit(SEED + 3), "id")), "loose")
    filled = _filling(loose, gaps, {i: r["size"] / r["documents"] for i, r in enumerate(totals)})
    split = filled.select("source_no", "block").distinct().withColumn("split", F.lit(True))
    blocks = blocks.join(split, ["source_no", "block"], "left").withColumn("split", F.coalesce("split", F.lit(False)))
    blocks = stored(blocks.withColumn("partial", F.col("split") | ((F.col("words") > 0) & (F.col("left") >= F.col("words")))), "taken-blocks")

    units = blocks.withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("passes") + F.col("partial").cast("int") + 1))).where("pass <= passes + int(partial)")
    order = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(SEED + 2), "block", "pass"), "block", "pass")
    units = units.select("source_no", "block", "pass", (F.row_number().over(order) - 1).cast("long").alias("place"))
    counts = {r["source_no"]: r["count"] for r in units.groupBy("source_no").count().collect()}
    quotas = [counts.get(i, 0) for i in range(len(totals))]
    shards = max(1, -(-sum(r["size"] for r in totals) // SHARD_WORDS))
    ranges = spark.range(shards).mapInPandas(_shard_ranges(quotas, shards), "source_no int, first long, count long, shard int")
    seats = ranges.select("source_no", "shard", F.explode(F.expr("sequence(first, first + count - 1)")).alias("place"))
    dealt = units.join(seats, ["source_no", "place"]).groupBy("source_no", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "shard")))["shard"].alias("seats"))
    decided = stored(blocks.select("source_no", "block", "split").join(dealt, ["source_no", "block"], "left"), "decided")

    result = placed(rows).join(decided.select("source_no", "block", "split", "seats"), ["source_no", "block"])
    filled = filled.select(F.col("source_no").alias("_filled_no"), F.col("id").alias("_filled"))
    result = result.join(filled, F.col("split") & (F.col("source_no") == F.col("_filled_no")) & (F.col("_id") == F.col("_filled")), "left")
    whole = F.coalesce("seats", F.array().cast("array<int>"))
    taken = F.when(F.col("split") & F.col("_filled").isNull(), F.slice(whole, F.lit(1), F.size(whole) - 1)).otherwise(whole)
    return result.select(*rows.columns, "_source_size", "_target", taken.alias("_shards"))


def _sized(docs: DataFrame) -> list:
    return [
        F.col("doc_id").alias("_id"),
        F.col("source").alias("_source"),
        F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("_size"),
    ]


def mix_plan(docs: DataFrame, weights: Callable[[list[str | None]], list[float]] = cyclic_weights) -> DataFrame:
    """For every document its size in words, its source's size and target, and the shard of each copy taken.

    A null text has size 0; a null source is a source of its own.  Rows that
    share an id are taken or left together.  One row per source passes through
    the driver.
    """
    planned = _planned(docs.select(*_sized(docs)), weights)
    return planned.select(F.col("_id").alias("doc_id"), F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), F.col("_shards").alias("shards"))


def mixed(docs: DataFrame, weights: Callable[[list[str | None]], list[float]] = cyclic_weights) -> DataFrame:
    """The mixed documents: every copy taken as a row with the columns of ``docs``.

    Copies of a shard are together and in random order.
    """
    small_batches(docs.sparkSession)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    copies = _planned(docs.select(*_sized(docs), row), weights).select("_id", "_row", F.posexplode("_shards").alias("_pass", "_shard"))
    order = F.xxhash64(F.lit(SEED + 4), "_id", "_pass")
    # A shard is cut in parts of random documents, so that no task holds all of it.
    parts = F.pmod(order, F.lit(16))
    return copies.repartition("_shard", parts).sortWithinPartitions("_shard", order).select("_row.*")


def mix_rows(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with weights 1, 2, 3 over the sources."""
    plan = mix_plan(table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).alias("taken"), "shards")

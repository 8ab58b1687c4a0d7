"""Nearest neighbours by inner product, as a join of vector blocks.

Queries and candidates are dealt into blocks, and every pair of blocks is one
group of the join.  In a group, vectors are rounded to 8-bit integers and
multiplied tile by tile.  The rounding errors are known, so each product comes
with a bound on its own error.  Pairs that may still be among the nearest are
computed again from the original vectors in double precision.  Heaps then merge
the nearest of all blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import stored, table
from landfall.session import send_with_tasks

send_with_tasks(__name__)

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 8192
# Queries of a block that are compared with all its candidates at once.
TILE = 256
# Pairs whose exact products are computed at once.
PAIRS = 1 << 17

_FOUND = "query_id long, vec_id long, score double"


class Rounded:
    """Vectors as 8-bit integers times a scale each, with the norms of what rounding lost."""

    def __init__(self, vectors: np.ndarray) -> None:
        scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
        whole = np.rint(vectors / scale)
        # Sums of products of 8-bit integers are exact in 32-bit floats up to
        # 1000 dimensions, and far faster there than in integers.
        self.tiles = whole.astype(np.int8).astype(np.float32 if vectors.shape[1] <= 1000 else np.float64)
        self.scale = scale[:, 0]
        self.norm = np.linalg.norm(whole * scale, axis=1)
        self.lost = np.linalg.norm(vectors - whole * scale, axis=1)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of paired rows, added up in order of the dimensions, so equal vectors score equally."""
    total = np.zeros(len(a))
    for i in range(a.shape[1]):
        total += a[:, i] * b[:, i]
    return total


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int) -> pd.DataFrame:
    """For each query, its ``count`` nearest candidates with another id; ties go to the smaller id."""
    # Of equal vectors only those with the smallest ids can be chosen, one more
    # than asked for as the query itself may be among them.
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    new = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
    start = np.flatnonzero(new)[np.cumsum(new) - 1]
    kept = np.arange(len(ids)) - start <= count
    ids, vectors = ids[kept], vectors[kept]

    stored_side, asked = Rounded(vectors), Rounded(queries)
    found = []
    for at in range(0, len(queries), TILE):
        part = slice(at, at + TILE)
        about = (asked.tiles[part] @ stored_side.tiles.T) * np.outer(asked.scale[part], stored_side.scale)
        bound = np.outer(asked.norm[part] + asked.lost[part], stored_side.lost) + np.outer(asked.lost[part], stored_side.norm)
        # A little more for the rounding of these doubles themselves.
        bound = bound * (1 + 1e-6) + 1e-9 * np.outer(asked.norm[part] + asked.lost[part], stored_side.norm + stored_side.lost)
        other = query_ids[part, None] != ids[None, :]
        if len(ids) > count:
            low = np.where(other, about - bound, -np.inf)
            threshold = np.partition(low, len(ids) - count, axis=1)[:, len(ids) - count]
            other &= about + bound >= threshold[:, None]
        q, c = np.nonzero(other)
        score = np.concatenate([exact_products(queries[at + q[i : i + PAIRS]], vectors[c[i : i + PAIRS]]) for i in range(0, len(q), PAIRS)] or [np.zeros(0)])
        best = np.lexsort((ids[c], -score, q))
        q, c, score = q[best], c[best], score[best]
        first = np.searchsorted(q, q)
        top = np.arange(len(q)) - first < count
        found.append(pd.DataFrame({"query_id": query_ids[at + q[top]], "vec_id": ids[c[top]], "score": score[top]}))
    return pd.concat(found, ignore_index=True)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(float)


def _merged(count: int):
    """Merge the blocks' lists of each query with a heap of ``count``; rows come sorted by query."""

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, heap = None, []

        def done() -> list[tuple]:
            ranked = sorted(heap, reverse=True)
            return [(current, rank, -negative, score) for rank, (score, negative) in enumerate(ranked, 1)]

        for batch in batches:
            out = []
            for query, vec, score in zip(batch["query_id"], batch["vec_id"], batch["score"], strict=True):
                if query != current:
                    out += done()
                    current, heap = query, []
                if len(heap) < count:
                    heapq.heappush(heap, (score, -vec))
                else:
                    heapq.heappushpop(heap, (score, -vec))
            if out:
                yield pd.DataFrame(out, columns=["query_id", "rank", "vec_id", "score"])
        if heap:
            yield pd.DataFrame(done(), columns=["query_id", "rank", "vec_id", "score"])

    return merge


def nearest(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's nearest rows of ``vec_id, embedding``, nearest first.

    Nearness is the inner product in double precision, and ties go to the
    smaller id.  A query's own id is no candidate.  Vectors that are null,
    empty or zero, or that hold a null, infinite or undefined component, take
    no part; vectors are only compared with others of their length.  An id that
    repeats among the queries is asked once, with the smallest of its vectors;
    among candidates each row stands for itself.
    """
    usable = (F.size("embedding") > 0) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
    rows = rows.select("vec_id", "embedding", F.size("embedding").alias("length"), is_query.alias("asked"), F.monotonically_increasing_id().alias("row"))
    asked, total = rows.agg(F.count_if("asked"), F.count("*")).first()
    query_blocks, blocks = max(1, -(-asked // QUERY_BLOCK)), max(1, -(-total // CANDIDATE_BLOCK))

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = rows.where("asked").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    queries = queries.select("vec_id", "embedding", F.size("embedding").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("query_block"), numbers(blocks).alias("block"))
    stored_side = rows.select("vec_id", "embedding", "length", numbers(query_blocks).alias("query_block"), F.pmod("row", F.lit(blocks)).cast("int").alias("block"))

    def compare(asked: pd.DataFrame, those: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(those):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in_block(asked["vec_id"].to_numpy(), _matrix(asked["embedding"]), those["vec_id"].to_numpy(), _matrix(those["embedding"]), count)

    key = ["length", "query_block", "block"]
    found = stored(queries.groupBy(*key).cogroup(stored_side.groupBy(*key)).applyInPandas(compare, _FOUND), "nearest")
    ordered = found.repartition("query_id").sortWithinPartitions("query_id")
    return ordered.mapInPandas(_merged(count), "query_id long, rank int, vec_id long, score double")


def nearest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)

"""Hard negatives: rows of another label that are almost as near as the positives.

Vectors are searched in blocks.  In each block an inverted multi-index splits
the vectors into halves and gives each half a codebook; a pair of codewords is
a cell.  The product of an anchor with any vector of a cell is at most the sum of
two half scores, each the codeword's product plus its radius times the norm of
the anchor's half.  A heap visits cells by this bound, best first, and the search
of a block ends once every window of scores that is asked for is certified: no
cell that is left can hold a better row for it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.common import stored
from landfall.session import send_with_tasks

send_with_tasks(__name__)

POSITIVES = 5
NEGATIVES = 3
# A negative scores between these percentages of its positive's score.
WINDOW = (50, 95)
# Components are scaled by this and rounded down.
SCALE = 256

ANCHOR_BLOCK = 2048
BLOCK = 8192
CODEWORDS = 8
ROUNDS = 4

_FOUND = "anchor_id long, window int, vec_id long, score long"


def codebook(half: np.ndarray, words: int = CODEWORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codewords by k-means, each vector's codeword, and each codeword's radius."""
    centres = np.unique(half[np.linspace(0, len(half) - 1, min(words, len(half))).astype(int)], axis=0)
    for _ in range(ROUNDS):
        code = np.argmin((centres**2).sum(1) - 2 * half @ centres.T, axis=1)
        for c in np.unique(code):
            centres[c] = half[code == c].mean(axis=0)
    code = np.argmin((centres**2).sum(1) - 2 * half @ centres.T, axis=1)
    radius = np.zeros(len(centres))
    np.maximum.at(radius, code, np.linalg.norm(half - centres[code], axis=1))
    return centres, code, radius


class MultiIndex:
    """The vectors of one block, by the codewords of their two halves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.middle = vectors.shape[1] // 2
        halves = vectors[:, : self.middle], vectors[:, self.middle :]
        self.books = [codebook(h) for h in halves]
        cell = self.books[0][1] * len(self.books[1][0]) + self.books[1][1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels = ids[order], labels[order]
        self.vectors = vectors[order]
        cells = len(self.books[0][0]) * len(self.books[1][0])
        self.edge = np.searchsorted(cell[order], np.arange(cells + 1))

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells that hold vectors, with bounds on their products with the anchor, largest first."""
        bounds = []
        for (centres, _, radius), half in zip(self.books, (anchor[: self.middle], anchor[self.middle :]), strict=True):
            bounds.append(centres @ half + radius * np.linalg.norm(half))
        order = [np.argsort(-b) for b in bounds]
        first, second = (b[o].tolist() for b, o in zip(bounds, order, strict=True))
        # A little more for the rounding of these doubles.
        slack = 1e-9 * (1 + sum(np.abs(b).max() for b in bounds))
        heap = [(-(first[0] + second[0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(second):
                heapq.heappush(heap, (-(first[i] + second[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-(first[i + 1] + second[0]), i + 1, 0))
            cell = order[0][i] * len(second) + order[1][j]
            if self.edge[cell] < self.edge[cell + 1]:
                yield slack - bound, slice(self.edge[cell], self.edge[cell + 1])

    def search(self, anchor: np.ndarray, eligible: np.ndarray, windows: list[tuple[float, float]], count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the ``count`` best eligible rows of each window ``(low, high)``, ties to smaller ids."""
        seen: list[np.ndarray] = []
        scores: list[np.ndarray] = []
        best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0))] * len(windows)
        open_from, due = min(low for low, _ in windows), 1

        def certify() -> float:
            """Settle the best rows so far; what no later cell may reach any more closes a window."""
            rows, found = np.concatenate(seen), np.concatenate(scores)
            least = np.inf
            for w, (low, high) in enumerate(windows):
                inside = np.flatnonzero((found >= low) & (found <= high))
                if len(inside) > count:
                    worst = np.partition(found[inside], len(inside) - count)[len(inside) - count]
                    inside = inside[found[inside] >= worst]
                place = inside[np.lexsort((self.ids[rows[inside]], -found[inside]))][:count]
                best[w] = self.ids[rows[place]], found[place]
                least = min(least, found[place[-1]] if len(place) == count else low)
            return least

        for bound, rows in self.cells(anchor):
            if bound < open_from:
                break
            taken = np.flatnonzero(eligible[rows]) + rows.start
            seen.append(taken)
            scores.append(self.vectors[taken] @ anchor)
            if len(seen) == due:
                open_from, due = certify(), 2 * due
        if seen:
            certify()
        return best


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(float)


def _search(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], same_label: bool, count: int) -> DataFrame:
    """Each anchor's best rows in each of its ``windows``, of every block: ``anchor_id, window, vec_id, score``."""
    asked_blocks, blocks = max(1, -(-counts[0] // ANCHOR_BLOCK)), max(1, -(-counts[1] // BLOCK))

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = anchors.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(asked_blocks)).cast("int").alias("asked_block"), numbers(blocks).alias("block"))
    searched = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), numbers(asked_blocks).alias("asked_block"))

    def find(asked: pd.DataFrame, those: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(those):
            index = MultiIndex(those["vec_id"].to_numpy(), those["label"].to_numpy(), _matrix(those["vector"]))
            of_label = {label: (index.labels == label) == same_label for label in asked["label"].unique()}
            for anchor, label, vector, windows in zip(asked["vec_id"], asked["label"], _matrix(asked["vector"]), asked["windows"], strict=True):
                eligible = of_label[label] & (index.ids != anchor)
                asked_for = [(w["low"], w["high"]) for w in windows]
                for w, (ids, scores) in enumerate(index.search(vector, eligible, asked_for, count)):
                    out += [(anchor, w, i, s) for i, s in zip(ids.tolist(), scores.tolist(), strict=True)]
        return pd.DataFrame(out, columns=["anchor_id", "window", "vec_id", "score"]).astype("int64")

    key = ["length", "asked_block", "block"]
    found = asked.groupBy(*key).cogroup(searched.groupBy(*key)).applyInPandas(find, _FOUND)
    best = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchors of ``vec_id, embedding, label``.

    Components are scaled to whole numbers, and a score is their inner product,
    exact below 2^53.  An anchor's positives are its best other rows
    of the same label.  The negatives of each are the best rows of another label
    that score between 50 and 95 percent of the positive's score.  Higher scores
    come first, then smaller ids.  Rows with a null id, label or vector, or with
    a component that is null, infinite or undefined, take no part.  Vectors meet
    only others of their length.  Of anchors that share an id the smallest asks.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & F.coalesce(finite, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
    rows = usable.select("vec_id", F.col("label").cast("long").alias("label"), whole.alias("vector"), F.size("embedding").alias("length"), is_anchor.alias("asked"))
    rows = stored(rows, "whole-vectors")
    counts = rows.agg(F.count_if("asked"), F.count("*")).first()
    rows, asked = rows.drop("asked"), rows.where("asked").groupBy("vec_id").agg(F.min(F.struct("label", "vector", "length")).alias("own"))
    asked = stored(asked.select("vec_id", "own.*"), "anchors")

    def window(low: Column, high: Column) -> Column:
        return F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))

    any_score = F.array(window(F.lit("-Infinity"), F.lit("Infinity")))
    near = stored(_search(asked.withColumn("windows", any_score), rows, counts, True, positives), "positives")
    near = near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # In whole numbers, the window's edges are rounded inwards.
    low = F.ceil(WINDOW[0] * F.col("positive_score").cast("decimal(20,0)") / 100)
    high = F.floor(WINDOW[1] * F.col("positive_score").cast("decimal(20,0)") / 100)
    windows = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("window", window(low, high).alias("w")))).alias("sorted"))
    windows = windows.select(F.col("anchor_id").alias("vec_id"), F.col("sorted.w").alias("windows"))
    far = _search(asked.join(windows, "vec_id"), rows, counts, False, negatives)
    found = far.select("anchor_id", "window", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(found, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

"""Document quality from the text and from where the text was published.

A linear classifier turns a text into the odds that it is good.  The mean of
those odds over a host says how good the host is, and over a path of the host
how good that part is.  Both are posteriors of an empirical Bayes model: a host
with few documents stays close to the mean of all hosts, a path with few
documents close to its host.  How close is estimated from how much hosts, or
paths, differ beyond chance.  A document's score combines its own evidence with
the posterior of its path, from which its own evidence is left out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import small_batches, stored, table, text_or_empty
from landfall.session import send_with_tasks

send_with_tasks(__name__)

DIMENSIONS = 1 << 13
# Labelled documents the classifier is fitted on, at most about this many.
TRAINING_DOCUMENTS = 3000
GROUP = 64
# Probabilities stay this far from 0 and 1, so no single text outweighs everything.
CERTAINTY = 1e-3


def text_features(texts: list[str]) -> np.ndarray:
    """One row per text: hashed character trigrams and words, as square roots of their counts."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    half = DIMENSIONS // 2
    for i, text in enumerate(texts):
        raw = text.encode()
        if len(raw) >= 3:
            b = np.frombuffer(raw, np.uint8).astype(np.uint32)
            slot = ((b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA6B + b[2:] * 0xC2B2AE35) >> 15) % half
            row = np.sqrt(np.bincount(slot, minlength=half))
            out[i, :half] = row / np.linalg.norm(row)
        letters = np.frombuffer(b" " + raw.lower() + b" ", np.uint8)
        letter = ((letters >= 97) & (letters <= 122)) | (letters >= 128)
        if letter.any():
            # A word's slot follows from running sums up to its start and its end.
            value = (letters.astype(np.uint64) + 7) ** 3 * letter
            place = np.cumsum(letter, dtype=np.uint64)
            sums = np.cumsum(value), np.cumsum(value * place)
            edge = np.diff(letter.astype(np.int8))
            start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
            total = sums[0][end] - sums[0][start]
            shape = sums[1][end] - sums[1][start] - total * place[start]
            slot = ((total * np.uint64(0x9E3779B97F4A7C15) + shape * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(40)).astype(np.int64) % half
            row = np.sqrt(np.bincount(slot, minlength=half))
            out[i, half:] = row / np.linalg.norm(row)
    return out


def logistic(x: np.ndarray, good: np.ndarray, steps: int = 300, penalty: float = 1e-5) -> np.ndarray:
    """Weights of a logistic regression, by accelerated gradient descent; rows have length 2 at most."""
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        wrong = 1 / (1 + np.exp(-(x @ ahead))) - good
        new = ahead - (wrong @ x / len(x) + penalty * ahead)
        ahead = new + np.float32(step / (step + 3)) * (new - w)
        w = new
    return w


def fit_classifier(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit on a random, bounded sample of labelled documents; zero weights if none is labelled.

    A document is good if its quality is 1 and it isn't toxic.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", (F.expr("quality = 1 and coalesce(toxic, 0) = 0")).cast("int").alias("good"))
    share = min(1.0, TRAINING_DOCUMENTS / max(1, known.count()))
    # The sample is bounded, so it goes to the texts and no text has to move.
    chosen = stored(known.where(F.rand(seed=1) < share), "labelled")
    rows = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id")

    def features(batches):
        for batch in batches:
            for start in range(0, len(batch), GROUP):
                part = batch.iloc[start : start + GROUP]
                yield pd.DataFrame({"good": part["good"], "x": [r.astype(np.float16).tobytes() for r in text_features(list(part["text"]))]})

    sample = rows.mapInPandas(features, "good int, x binary").toPandas().sort_values(["good", "x"])
    if sample["good"].nunique() < 2:
        return np.zeros(DIMENSIONS + 1, np.float32)
    x = np.ones((len(sample), DIMENSIONS + 1), np.float32)  # the last column is the bias
    for i, row in enumerate(sample["x"]):
        x[i, :-1] = np.frombuffer(row, np.float16)
    return logistic(x, sample["good"].to_numpy(np.float32))


def evidence(weights: np.ndarray, text: Column) -> Column:
    """The classifier's probability that a text is good."""

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        margins = [text_features(list(texts.iloc[i : i + GROUP])) @ weights[:-1] + weights[-1] for i in range(0, len(texts), GROUP)]
        return pd.Series(1 / (1 + np.exp(-np.concatenate(margins or [np.zeros(0)]).astype(float))))

    return probability(text)


def prior_weight(groups: DataFrame, parent: Column) -> float:
    """How many documents the prior counts for in the mean of a group with ``n, mean, spread``.

    This is the variance within groups over the variance between them, by the
    method of moments.
    """
    moments = groups.select("n", "spread", ((F.col("mean") - parent) ** 2).alias("apart")).agg(
        F.sum(F.col("spread") * F.col("n")).alias("within"), F.sum(F.col("apart") * F.col("n")).alias("between"), F.sum("n").alias("n"), F.count("*").alias("groups")
    ).first()
    n = max(moments["n"] or 0, 1)
    within = (moments["within"] or 0) / n
    between = max((moments["between"] or 0) / n - within * moments["groups"] / n, 1e-9)
    return min(max(within / between, 1e-9), 1e9)


def posterior(n: Column, total: Column, weight: float, parent: Column) -> Column:
    """The mean of ``n`` documents whose evidence adds up to ``total``, drawn towards ``parent``."""
    return (total + weight * parent) / (n + weight)


def site_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """``doc_id, evidence, host_quality, path_quality, score, kept`` for every row of ``docs``.

    ``score`` is the probability that the document is good, given its text and
    its path's posterior; documents of 0.5 or more are kept.  Null hosts and
    paths form groups of their own.  A null text counts as empty.
    """
    small_batches(docs.sparkSession)
    weights = fit_classifier(docs, labels)
    probability = F.least(F.greatest(evidence(weights, text_or_empty()), F.lit(CERTAINTY)), F.lit(1 - CERTAINTY))
    read = stored(docs.select("doc_id", host.alias("host"), path.alias("path"), probability.alias("evidence")), "evidence")
    paths = read.groupBy("host", "path").agg(F.count("*").alias("n"), F.avg("evidence").alias("mean"), F.var_pop("evidence").alias("spread"))
    paths = stored(paths, "paths")
    overall = paths.agg(F.sum(F.col("n") * F.col("mean")) / F.sum("n")).first()[0] or 0.5
    hosts = paths.groupBy("host").agg(
        F.sum("n").alias("n"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"),
        (F.sum(F.col("n") * (F.col("spread") + F.col("mean") ** 2)) / F.sum("n") - (F.sum(F.col("n") * F.col("mean")) / F.sum("n")) ** 2).alias("spread"),
    )
    host_weight = prior_weight(hosts, F.lit(overall))
    hosts = hosts.select(F.col("host").alias("site"), F.col("n").alias("host_n"), (F.col("n") * F.col("mean")).alias("host_total"))
    hosts = hosts.withColumn("host_quality", posterior(F.col("host_n"), F.col("host_total"), host_weight, F.lit(overall)))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("site"))).drop("site")
    path_weight = prior_weight(paths, F.col("host_quality"))
    total = F.col("n") * F.col("mean")
    sites = paths.select(F.col("host").alias("site"), F.col("path").alias("part"), "n", total.alias("total"), "host_n", "host_total", "host_quality")
    sites = sites.withColumn("path_quality", posterior(F.col("n"), F.col("total"), path_weight, F.col("host_quality")))
    joined = read.join(sites, F.col("host").eqNullSafe(F.col("site")) & F.col("path").eqNullSafe(F.col("part")))

    def odds(p: Column) -> Column:
        return F.log(p / (1 - p))

    # What the other documents of the site say.
    own = F.col("evidence")
    host_others = posterior(F.col("host_n") - 1, F.col("host_total") - own, host_weight, F.lit(overall))
    others = posterior(F.col("n") - 1, F.col("total") - own, path_weight, host_others)
    others = F.least(F.greatest(others, F.lit(CERTAINTY)), F.lit(1 - CERTAINTY))
    score = 1 / (1 + F.exp(-(odds(own) + odds(others) - odds(F.lit(overall)))))
    return joined.select("doc_id", "evidence", "host_quality", "path_quality", score.alias("score")).withColumn("kept", F.col("score") >= 0.5)


def quality_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, with its source as host and the source's languages as paths."""
    return site_quality(table(spark, folder, "documents"), table(spark, folder, "labels"), F.col("source"), F.col("lang"))

"""Language identification in two steps: the family first, then the language.

Texts become counts of hashed letter trigrams.  Linear support vector machines
first choose the language family.  Within the family, one machine per pair of
languages votes, so closely related languages are told apart by what separates
exactly those two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import in_fold, small_batches, table
from landfall.session import send_with_tasks

send_with_tasks(__name__)

# ISO 639-1 codes by family.  A code that is not listed forms its own family.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
    "uralic": ["fi", "et", "hu"],
}

UNDETERMINED = "und"
DIMENSIONS = 4096
# Most training documents per language; they are drawn at random.
TRAINING_DOCUMENTS = 600
# Families whose machines one task fits together.
MACHINES = 16
# Training documents that are unpacked at once.
UNPACKED = 8192
# Texts are turned into trigram counts in groups of at most this many.
GROUP = 128

# Every ASCII byte that is not a letter separates words.
_LETTERS_ONLY = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes), language)


def trigram_features(texts: list[str]) -> np.ndarray:
    """One row per text: square roots of hashed trigram counts, scaled to length 1."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for i, text in enumerate(texts):
        words = b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())
        if words:
            b = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint32)
            slot = ((b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA6B + b[2:] * 0xC2B2AE35) >> 15) % DIMENSIONS
            row = np.sqrt(np.bincount(slot, minlength=DIMENSIONS))
            out[i] = row / np.linalg.norm(row)
    return out


class Sample:
    """Training documents, of whose trigram features only those above zero are kept."""

    def __init__(self, languages: list[str], slots: list[bytes], values: list[bytes]):
        self.language = np.array(languages, object)
        self.ends = np.cumsum([0, *(len(v) // 4 for v in values)])
        self.slots = np.frombuffer(b"".join(slots), np.uint16)
        self.values = np.frombuffer(b"".join(values), np.float32)

    def unpacked(self, rows: np.ndarray) -> np.ndarray:
        """Features of the rows, with a last column of ones for the bias."""
        out = np.zeros((len(rows), DIMENSIONS + 1), np.float32)
        for i, row in enumerate(rows):
            part = slice(self.ends[row], self.ends[row + 1])
            out[i, self.slots[part]] = self.values[part]
        out[:, -1] = 1
        return out


def linear_svms(sample: Sample, rows: np.ndarray, positive: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> np.ndarray:
    """Weights (bias last) of a support vector machine with squared hinge loss for each column of ``positive``.

    Both classes weigh the same.  Accelerated gradient descent with the step
    that the loss's curvature bound allows.
    """
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    ones = positive.sum(axis=0)
    share = np.where(positive, 0.5 / np.maximum(1, ones), 0.5 / np.maximum(1, len(rows) - ones)).astype(np.float32)
    parts = [slice(i, i + UNPACKED) for i in range(0, len(rows), UNPACKED)]
    only = sample.unpacked(rows) if len(parts) == 1 else None
    w = ahead = np.zeros((positive.shape[1], DIMENSIONS + 1), np.float32)
    for step in range(steps):
        gradient = penalty * ahead
        for part in parts:
            x = sample.unpacked(rows[part]) if only is None else only
            slack = np.maximum(0, 1 - y[part] * (x @ ahead.T))
            gradient = gradient - (2 * share[part] * y[part] * slack).T @ x
        new = ahead - gradient / 4
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


@dataclass
class Model:
    """Families with one machine each, and one machine per pair of languages in a family."""

    families: dict[str, list[str]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        x = trigram_features(texts)
        x = np.hstack([x, np.ones((len(x), 1), np.float32)])
        names = list(self.families)
        share = _confidence(x @ self.family_weights.T)
        family = share.argmax(axis=1)
        score = share.max(axis=1)
        language = np.full(len(x), UNDETERMINED, object)
        for f, name in enumerate(names):
            rows = np.flatnonzero(family == f)
            codes = self.families[name]
            if len(rows):
                votes = np.zeros((len(rows), len(codes)))
                for i, j in combinations(range(len(codes)), 2):
                    p = _sigmoid(x[rows] @ self.pair_weights[codes[i], codes[j]])
                    votes[:, i] += p
                    votes[:, j] += 1 - p
                best = votes.argmax(axis=1)
                language[rows] = np.array(codes, object)[best]
                if len(codes) > 1:
                    score[rows] *= votes.max(axis=1) / (len(codes) - 1)
        return language, score


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-4 * np.clip(margin, -10, 10).astype(float)))


def _confidence(margins: np.ndarray) -> np.ndarray:
    p = _sigmoid(margins)
    return p / p.sum(axis=1, keepdims=True)


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> Model | None:
    """Fit the model on labelled rows; None if no row has both a text and a label.

    Every label is learned.  The machines are fitted in parallel tasks, on at
    most about ``TRAINING_DOCUMENTS`` whole texts per language.
    """
    spark = docs.sparkSession
    small_batches(spark)
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    share = labelled.groupBy("lang").agg((F.lit(TRAINING_DOCUMENTS) / F.count("*")).alias("share"))
    # Drawn row by row, so a text with very many copies can't fill the sample.
    drawn = labelled.withColumn("draw", F.rand(seed=1)).join(F.broadcast(share), "lang").where("draw < share").select("lang", "text")
    found = drawn.mapInPandas(_sample_features, "lang string, slots binary, found binary").toPandas().sort_values(["lang", "slots", "found"])
    if not len(found):
        return None
    sample = spark.sparkContext.broadcast(Sample(list(found["lang"]), list(found["slots"]), list(found["found"])))
    families: dict[str, list[str]] = {}
    for code in sorted(set(found["lang"])):
        families.setdefault(family_of(code), []).append(code)
    names = list(families)
    pairs = [pair for codes in families.values() for pair in combinations(codes, 2)]
    groups = [names[i : i + MACHINES] for i in range(0, len(names), MACHINES)]

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        language = sample.value.language
        family = np.array([family_of(code) for code in language], object)
        for job in (int(i) for batch in batches for i in batch["id"]):
            if job < len(groups):
                rows = np.arange(len(language))
                positive = np.stack([family == name for name in groups[job]], axis=1)
            else:
                a, b = pairs[job - len(groups)]
                rows = np.flatnonzero((language == a) | (language == b))
                positive = (language[rows] == a)[:, None]
            yield pd.DataFrame({"job": [job], "weights": [linear_svms(sample.value, rows, positive).astype(np.float32).tobytes()]})

    jobs = len(groups) + len(pairs)
    fitted = spark.range(0, jobs, 1, jobs).mapInPandas(fit, "job int, weights binary").toPandas().sort_values("job")
    weights = [np.frombuffer(w, np.float32).reshape(-1, DIMENSIONS + 1) for w in fitted["weights"]]
    return Model(families, np.concatenate(weights[: len(groups)]), {pair: w[0] for pair, w in zip(pairs, weights[len(groups) :], strict=True)})


def _sample_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), GROUP):
            part = batch.iloc[start : start + GROUP]
            features = trigram_features(list(part["text"]))
            slots = [np.flatnonzero(row).astype(np.uint16) for row in features]
            found = [row[s].tobytes() for row, s in zip(features, slots, strict=True)]
            yield pd.DataFrame({"lang": part["lang"], "slots": [s.tobytes() for s in slots], "found": found})


def predict_language(model: Model | None, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` for a text column.

    Null texts and texts without any letter give ``und`` and a score of 0.  If
    there was nothing to learn from, the other texts give null and a score of 0.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        lang = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        rows = [i for i, t in enumerate(texts) if t is not None and any(map(str.isalpha, t))]
        if model is None:
            lang[rows], rows = None, []
        for start in range(0, len(rows), GROUP):
            part = rows[start : start + GROUP]
            lang[part], score[part] = model.predict([texts.iloc[i] for i in part])
        return pd.DataFrame({"lang": lang, "score": np.clip(score, 0, 1)})

    return predict(text)


def language_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, with four fifths of the ids to learn from.

    Rows with repeated ids are predicted one by one.  Other columns of the
    table are never read.
    """
    docs = table(spark, folder, "documents")
    model = train(docs.where(~in_fold("doc_id", 5, 0)))
    return docs.select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), predict_language(model, F.col("text")).alias("found")
    ).select("doc_id", "held_out", F.coalesce("found.lang", F.lit(UNDETERMINED)).alias("lang_pred"), F.col("found.score").alias("score"))


def in_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has a letter; null values of ``lang`` are filled with the text's language.

    They stay null if no row has a label to learn from.
    """
    small_batches(docs.sparkSession)
    found = docs.withColumn("_found", predict_language(train(docs), F.col("text"))).where(~F.col("_found.lang").eqNullSafe(UNDETERMINED))
    return found.withColumn("lang", F.coalesce("lang", "_found.lang")).select(*docs.columns)

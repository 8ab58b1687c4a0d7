"""Sanitising personal data: identifiers by their form, other terms by what they reveal.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern and checksum.  A term that gives such an identifier away is as sensitive
as the identifier itself.  How much a term tells about an identifier is their
pointwise mutual information over the corpus, as a share of the identifier's
own information; a term whose share exceeds the threshold is hidden wherever it
stands.  Copies of a text count once, and the two must share more texts than
chance explains, given how many pairs are tested.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import marked, marks, small_batches, stored, table, text_or_empty
from landfall.session import send_with_tasks

send_with_tasks(__name__)

KINDS = ["email", "ip", "card", "phone", "term"]
# Share of an identifier's information that a term may tell.
DISCLOSURE = 0.9
# Probability that any pair at all passes the test by chance.
SIGNIFICANCE = 0.01
# Identifiers in fewer texts than this show nothing: whatever stands there with
# them may do so by chance.
LEAST_TEXTS = 2

_LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_ADDRESS = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]+")
_SPAN = "array<struct<start int, kind int, end int>>"


def _addresses(text: str) -> Iterator[re.Match]:
    """Matches of the address pattern, tried only where an @ has a local part before it."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _ADDRESS.match(text, start) if start < at else None
        if found:
            yield found
            done = found.end()
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """Spans ``(start, kind, end)`` in code points, sorted by start, then kind."""
    spans = [(m.start(), 0, m.end()) for m in _addresses(text)]
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (q.lstrip("0") or "0" for q in m[0].split("."))):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _people(text: str, spans: list[tuple[int, int, int]]) -> list[str]:
    return sorted({text[start:end].lower() for start, _, end in spans})


def _identified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The identifiers of each text that has any."""
    for batch in batches:
        found = pd.DataFrame({"digest": batch["digest"], "people": [_people(t, identifiers(t)) for t in batch["text"]]})
        yield found[found["people"].map(len) > 0]


def _terms_of_texts(wanted: Broadcast):
    """How many texts each term stands in, and the terms of texts with an identifier that is wanted.

    Terms inside identifiers don't count.
    """
    columns = ["term", "n", "people", "terms"]

    def counted(counts: Counter) -> pd.DataFrame:
        return pd.DataFrame([(term, n, None, None) for term, n in counts.items()], columns=columns)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans, parts, done = identifiers(text), [], 0
                for start, _, end in spans:
                    parts.append(text[done:start])
                    done = max(done, end)
                terms = {t.lower() for t in set(_TERM.findall(" ".join([*parts, text[done:]])))}
                counts.update(terms)
                people = [p for p in _people(text, spans) if marked(wanted.value, p)]
                if people:
                    rows.append((None, None, people, list(terms)))
            yield pd.DataFrame(rows, columns=columns)
            if len(counts) > 500_000:
                yield counted(counts)
                counts.clear()
        yield counted(counts)

    return find


def _spans_and_hits(wanted: Broadcast):
    """Identifiers of each text, and the words that may be disclosing terms."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, known = wanted.value, {}

        def hit(word: str) -> bool:
            if word not in known:
                if len(known) > 500_000:
                    known.clear()
                known[word] = marked(bits, word.lower())
            return known[word]

        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            base, hits = [], []
            for text in batch["text"]:
                spans = identifiers(text)
                base.append([{"start": s, "kind": k, "end": e} for s, k, e in spans])
                words = _TERM.finditer(text) if any(map(hit, set(_TERM.findall(text)))) else ()
                hits.append([{"term": m[0].lower(), "start": m.start(), "end": m.end()} for m in words if hit(m[0])])
            rows = range(row, row := row + len(batch))
            yield pd.DataFrame({"row": rows, "doc_id": batch["doc_id"].to_numpy(), "base": base, "hits": hits})

    return find


def chance(together: np.ndarray, with_term: np.ndarray, with_identifier: np.ndarray, total: int) -> np.ndarray:
    """Upper bound on the natural logarithm of the probability that so many texts share both by chance.

    This is Chernoff's bound for draws without replacement.
    """
    share, expected = together / with_identifier, with_term / total
    with np.errstate(divide="ignore", invalid="ignore"):
        rest = np.where(share < 1, (1 - share) * np.log((1 - share) / (1 - expected)), 0)
        bound = -with_identifier * (share * np.log(share / expected) + rest)
    return np.where(share > expected, bound, 0.0)


def disclosing_terms(texts: DataFrame, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """Terms that tell more than the allowed share of some identifier's information, and not by chance.

    All counts are of whole, different texts.  Identifiers in fewer than
    ``least_texts`` of them are left out.
    """
    texts = texts.select("text", F.xxhash64("text").alias("digest"))
    total = texts.select("digest").distinct().count()
    people = texts.mapInPandas(_identified, "digest long, people array<string>").dropDuplicates(["digest"])
    people = people.select(F.explode("people").alias("identifier")).groupBy("identifier").agg(F.count("*").alias("with_identifier"))
    people = stored(people.where(F.col("with_identifier") >= least_texts), "identifiers")
    if people.isEmpty():
        return people.select(F.col("identifier").alias("term")).limit(0)
    schema = "term string, n long, people array<string>, terms array<string>"
    read = stored(texts.dropDuplicates(["digest"]).mapInPandas(_terms_of_texts(marks(people, "identifier")), schema), "terms")
    with_term = read.where("term is not null").groupBy("term").agg(F.sum("n").alias("with_term"))
    pairs = read.where("people is not null").select("terms", F.explode("people").alias("identifier")).select("identifier", F.explode("terms").alias("term"))
    pairs = stored(pairs.groupBy("identifier", "term").agg(F.count("*").alias("together")).join(people, "identifier"), "pairs")
    least = float(np.log(SIGNIFICANCE / max(pairs.count(), 1)))
    own = F.log2(F.lit(float(total)) / F.col("with_identifier"))
    shared = F.log2(F.col("together") * F.lit(float(total)) / (F.col("with_term") * F.col("with_identifier")))
    rated = pairs.join(with_term, "term").where((own > 0) & (shared > DISCLOSURE * own))

    def significant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [batch[c].to_numpy(float) for c in ("together", "with_term", "with_identifier")]
            yield batch.loc[chance(*counts, total) < least, ["term"]]

    return rated.mapInPandas(significant, "term string").distinct()


def private_spans(docs: DataFrame, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """``doc_id, base, spans`` for every row: identifiers, and all spans to hide.

    Spans are structs of start, kind (a place in ``KINDS``) and end, in code
    points and in order.  A null text counts as empty.
    """
    small_batches(docs.sparkSession)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    terms = stored(disclosing_terms(texts, least_texts), "disclosing-terms")
    schema = f"row long, doc_id long, base {_SPAN}, hits array<struct<term string, start int, end int>>"
    read = stored(texts.mapInPandas(_spans_and_hits(marks(terms, "term")), schema), "spans")
    # Each text asks once for each of its words, and learns which of them are terms.
    asked = read.where(F.size("hits") > 0).select("row", F.explode(F.array_distinct("hits.term")).alias("term"))
    revealing = asked.join(terms, "term").groupBy("row").agg(F.collect_set("term").alias("terms"))
    joined = read.join(revealing, "row", "left")
    own = F.filter("hits", lambda h: F.array_contains("terms", h["term"]))
    own = F.transform(own, lambda h: F.struct(h["start"].alias("start"), F.lit(KINDS.index("term")).alias("kind"), h["end"].alias("end")))
    spans = F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", own)))
    return joined.select("doc_id", "base", spans.alias("spans"))


def written(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', element_at(array({kinds}), s.kind + 1), s.start, s.end)), ',')")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first one shows."""

    @F.pandas_udf("string")
    def hide(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for text, marks in zip(texts, found, strict=True):
            parts, done = [], 0
            for mark in marks if text is not None and marks is not None else []:
                if mark["start"] >= done:
                    parts += [text[done : mark["start"]], f"[{KINDS[mark['kind']]}]"]
                done = max(done, mark["end"])
            out.append(None if text is None else "".join([*parts, text[done:]]))
        return pd.Series(out)

    return hide(text, spans)


def private_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = private_spans(table(spark, folder, "documents"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = {i})) as long)").alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))

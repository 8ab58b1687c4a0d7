"""Token counts, phrases and hard negatives against plain versions of the same rules, on small made-up tables."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm import negatives, phrases, tokens

SCHEMA = "doc_id long, text string, lang string, n_tokens string, prefix string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = ["the", "river", "Stone", "it's", "über", "niño", "don't!", "x,y", "42", "(a)", "東京", "½", "é", "\U0001f600", "a\x1cb"]
    gaps = [" "] * 12 + ["  ", "\n", " \n ", "\t", "\n\n ", "\xa0", "  ", "\r\n"]
    out = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(1, 80))) for _ in range(60)]
    special = "end \n <|endoftext|> start<|endoftext|>"
    return [*out, None, "", " ", "  ", "\n ", " a", "a ", special, "x" * 50_000, out[0], "y " * 30_000]


def test_token_counts_are_the_tokenizers(spark, texts):
    file = tokens.default_tokenizer()
    tokenizer = Tokenizer.from_file(file)
    docs = spark.createDataFrame([(i, t, None, "x", None) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: tuple(r[1:]) for r in tokens.token_counts(docs, file).collect()}
    counts = [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]
    assert found == {i: (len((t or "").encode()), n, n > 512) for i, (t, n) in enumerate(zip(texts, counts, strict=True))}
    assert tokens.token_counts(docs.limit(0), file).count() == 0


def test_pieces_can_be_encoded_alone():
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    for c in range(0x3100):
        text = f"a{chr(c)} {chr(c)} b {chr(c)}  c{chr(c)}"
        parts = tokens.pieces(text)
        assert "".join(parts) == text
        assert sum(len(tokenizer.encode(p, add_special_tokens=False)) for p in parts) == len(tokenizer.encode(text, add_special_tokens=False))


def _phrases(rows, least, top):
    """The rules of collocations, counted phrase by phrase."""
    counts, total = {}, Counter()
    for lang, text in rows:
        lang, f = lang or "und", counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            f.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        kept = []
        for p, a in f.items():
            if len(p) < 2 or a < least or any(len(q) == 3 > len(p) and b >= least and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in f.items()):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("part", [phrases.PART, 7])
def test_phrases_agree_with_plain_counts(spark, texts, monkeypatch, part):
    monkeypatch.setattr(phrases, "PART", part)
    rng = random.Random(part)
    words = ["New", "york", "city", "of", "the", "über", "\x00", "a"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice("       \t.\n,") for _ in range(rng.randint(0, 60)))) for _ in range(150)]
    rows += [("en", t) for t in texts[:63]] + [("und", "of the of the of the")]
    docs = spark.createDataFrame([(i, t, lang, None, "x") for i, (lang, t) in enumerate(rows)], SCHEMA)
    found = phrases.collocations(docs, least=4, top=50)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = _phrases(rows, 4, 50)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 50
    assert phrases.collocations(docs.limit(0)).count() == 0


def _negatives(rows, anchors):
    vectors = {i: [int(np.floor(256 * float(x))) for x in v] for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    out = []
    for a in anchors:
        score = {i: sum(x * y for x, y in zip(vectors[a], v, strict=True)) for i, v in vectors.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(near[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.2, 2.0])
def test_negatives_agree_with_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(negatives, "BLOCK", 150)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 8)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 10))
    rows = [(i, [float(x) for x in np.float32(centres[i % 6] + spread * rng.normal(size=10))], i % 5) for i in range(500)]
    rows[40:90] = [(i, rows[40][1], i % 3) for i in range(40, 90)]
    rows += [(500, [0.0] * 10, 1)]
    odd = [(600, None, 1), (650, [1.0, None] * 5, 1), (700, rows[0][1], None), (750, [float("inf")] * 10, 1), (800, [], 1), (None, rows[0][1], 1), (850, [1.0], 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)
    expected = _negatives(rows, range(0, 501, 50))
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 20
    assert negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_a_certified_window_ends_the_search():
    rng = np.random.default_rng(1)
    vectors = np.rint(np.repeat(rng.normal(size=(8, 16)) * 500, 50, axis=0) + rng.normal(size=(400, 16)))
    index = negatives.MultiIndex(np.arange(400), np.zeros(400), vectors)
    read = []
    cells = index.cells
    index.cells = lambda anchor: (read.append(c) or c for c in cells(anchor))
    ((ids, _),) = index.search(vectors[0], np.ones(400, bool), [(-np.inf, np.inf)], 5)
    assert set(ids) <= set(range(50)) and len(read) < 8

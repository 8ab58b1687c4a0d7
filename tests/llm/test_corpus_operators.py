"""Corpus operators on small made-up tables with nulls, empty and repeated rows, and clashing column names."""

import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm import exact, language, mixing, neighbours, packing, privacy, repeats, scoring, simhash, site_quality

SCHEMA = "doc_id long, text string, lang string, source string, _size string, kept string"
LINE = "This made-up sentence is long enough to be cut out wherever it stands again. "


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["the", "and", "house", "river", "stone", "grey", "walks", "sing", "über", "niño"]
    out = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(24)]
    return [*out, out[0], out[0], None, "", "   ", "42 !!", LINE + out[3], out[5] + " " + LINE, "x" * 70_000, out[7].upper()]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", None][i % 3], "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("keep,choose", [("smallest", min), ("largest", max)])
def test_copy_groups(docs, none, texts, keep, choose):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    expected = {i: (choose(g), len(g), i == choose(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r[1:]) for r in exact.copy_groups(docs, keep=keep).collect()} == expected
    left = exact.without_copies(docs, keep=keep)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {choose(g) for g in groups.values()}
    assert exact.copy_groups(none).count() == exact.without_copies(none).count() == 0


def test_a_text_that_fills_many_ranges_keeps_one_row(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.col("id").cast("string")).otherwise("same").alias("text"))
    found = exact.copy_groups(rows).where("text_sha256 = sha2('same', 256)")
    assert found.select("keep_id", "group_size").distinct().collect() == [(1, 3333)]
    assert found.where("kept").count() == 1


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_agree_with_all_pairs(docs, none, texts):
    prints = [_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    found = {r.doc_id: (r["print"] % 2**64, r.component_id) for r in simhash.near_copies(docs).collect()}
    assert found == {i: (prints[i], root[i]) for i in range(len(texts))}
    assert simhash.near_copies(none).count() == 0
    assert {r.doc_id for r in simhash.one_of_each(docs).collect()} == set(root)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_sliced_distances(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 2**63, 3, np.uint64)
    prints = np.array([base[i % 3] ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, i % 8, replace=False))) for i in range(130)], np.uint64)
    near = simhash.within_radius(prints, simhash.bit_planes(prints), radius)
    bits = np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")[:, :130]
    assert (bits == (np.bitwise_count(prints[:, None] ^ prints) <= radius)).all()


def test_mix_meets_capped_targets(spark, none):
    assert mixing.capped_targets([10, 100, 100], [3, 1, 2]) == [30, 60, 120]
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', int(id % 7))").alias("text"), F.expr("element_at(array('a','b',null), int(id % 3) + 1)").alias("source"))
    plan = mixing.mix_plan(rows).selectExpr("*", "size(shards) * size taken").toPandas()
    assert (plan["taken"] <= 3 * plan["size"]).all() and len(plan) == 3000
    by_target = plan.groupby("target")["taken"].sum()
    assert all(abs(t - taken) <= 3 for t, taken in by_target.items()) and len(by_target) == 3
    assert mixing.mixed(rows).count() == plan["shards"].map(len).sum()
    assert mixing.mix_plan(none).count() == 0


def test_a_long_document_leaves_no_gap(spark):
    # Every block has one document that is far longer than the others together.
    size = F.when(F.col("id") % 40 == 0, 150_000).otherwise(500)
    rows = spark.range(1200).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), size.cast("int")).alias("text"), F.expr("element_at(array('a','b','c'), int(id % 3) + 1)").alias("source"))
    plan = mixing.mix_plan(rows).selectExpr("target", "size(shards) * size taken").groupBy("target").agg(F.sum("taken").alias("taken")).collect()
    assert len(plan) == 3 and all(abs(r.target - r.taken) <= 500 for r in plan)


def test_splitting_tree_deals_out_every_block_once():
    quotas = [17, 0, 5, 40]
    ranges = [mixing.shard_quotas(quotas, 7, s) for s in range(7)]
    assert (sum(here for _, here in ranges) == quotas).all()
    assert all((a[0] + a[1] == b[0]).all() for a, b in zip(ranges, ranges[1:], strict=False))


def test_packed_ids_are_the_tokenizers(docs, none, texts):
    file = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(file)
    pieces = packing.packed(docs, file).toPandas()
    for i, part in pieces.sort_values("start").groupby("doc_id"):
        ids = [int(x) for piece in part["ids"] for x in piece]
        assert ids == [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        assert all(zlib.crc32(np.array(x, "<u4").tobytes()) == c for x, c in zip(part["ids"], part["ids_crc32"], strict=True))
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= packing.CAPACITY
    assert set(pieces["doc_id"]) == set(range(len(texts))) and packing.packed(none, file).count() == 0


def test_language_of_odd_texts(docs, none, texts):
    found = {r.doc_id: r.p for r in docs.select("doc_id", language.predict_language(language.train(docs), F.col("text")).alias("p")).collect()}
    assert {i for i, p in found.items() if p["lang"] == "und"} == {i for i, t in enumerate(texts) if not any(map(str.isalpha, t or ""))}
    assert all(0 <= p["score"] <= 1 for p in found.values())
    assert language.train(none) is None


def test_unlabelled_documents_stay(docs, texts):
    found = language.in_known_language(docs.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert {r.doc_id for r in found} == {i for i, t in enumerate(texts) if any(map(str.isalpha, t or ""))}
    assert all(r.lang is None for r in found)


def test_every_labelled_language_is_learned(spark):
    # Made-up languages, each with words of its own.
    rng = random.Random(4)
    words = {f"x{i:02}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(6)] for i in range(70)}
    rows = [(" ".join(rng.choices(own, k=12)), code) for code, own in words.items() for _ in range(4)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = docs.select("lang", language.predict_language(language.train(docs), F.col("text"))["lang"].alias("found")).collect()
    assert all(r.lang == r.found for r in found)


def test_language_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    right = language.language_rows(spark, folder).where("held_out").join(known, "doc_id").agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0]
    assert right > 0.97


def test_nearest_agree_with_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", 100)
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in np.float32(rng.normal(size=6))] for _ in range(300)]
    vectors[50:120] = [vectors[50]] * 70
    odd = [None, [], [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    df = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    found = neighbours.nearest(df, F.col("vec_id") % 20 == 0, 20).toPandas()
    assert set(found["query_id"]) == set(range(0, 300, 20))
    for query, part in found.groupby("query_id"):
        scores = {i: sum(a * b for a, b in zip(vectors[query], v, strict=True)) for i, v in enumerate(vectors) if i != query}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:20]
        assert part.sort_values("rank")["vec_id"].tolist() == best
    assert neighbours.nearest(df.where("vec_id < 0"), F.lit(True)).count() == 0


def test_identifiers_by_pattern():
    # All of these identifiers are made up.
    text = "mail a.b@c.example.org or 10.0.0.255, not 10.0.0.256; card 4111 1111 1111 1111, +1 (555) 010-9999"
    assert [(privacy.KINDS[k], text[s:e]) for s, k, e in privacy.identifiers(text)] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]


def _plain_identifiers(text):
    """The same patterns as regular expressions, without any shortcut."""
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda t: True),
        (r"[0-9]+(?:\.[0-9]+){3}", lambda t: all(int(p) <= 255 for p in t.split("."))),
        (r"[0-9](?:[ -]?[0-9])+", lambda t: 14 <= len(d := re.sub("[^0-9]", "", t)) <= 19 and privacy.passes_luhn(d)),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda t: 10 <= len(re.sub("[^0-9]", "", t)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (pattern, passes) in enumerate(kinds) for m in re.finditer(pattern, text) if passes(m[0]))


def test_identifiers_agree_with_the_patterns():
    # Made-up texts from the characters of identifiers.
    rng = random.Random(8)
    for _ in range(20_000):
        text = "".join(rng.choices(["1", "25", "4111 1111 1111 1111", ".", "@", "a", "b-c", " ", "+1", "(", ")", "-", "é"], k=rng.randint(0, 14)))
        assert privacy.identifiers(text) == _plain_identifiers(text), text


def test_a_million_digits_take_no_time():
    start = time.process_time()
    assert privacy.identifiers("7" * 1_000_000 + "." * 1000) == []
    assert time.process_time() - start < 5


def test_columns_and_texts_of_private_rows(spark, tmp_path):
    # Made-up people.
    rows = ["mail zo@example.com", None, "call +1 555 010 9999 now or 10.0.0.1"]
    spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = privacy.private_rows(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r[1:5]) for r in found] == [(1, 0, 0, 0), (0, 0, 0, 0), (0, 1, 0, 1)]
    spans = ["email:5:19", "", "phone:5:20,ip:28:36"]
    assert [r.spans for r in found] == spans and [r.base_sha256 for r in found] == [hashlib.sha256(s.encode()).hexdigest() for s in spans]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    hidden = docs.join(privacy.private_spans(docs), "doc_id").select("doc_id", privacy.sanitised(F.col("text"), F.col("spans"))).collect()
    assert dict(map(tuple, hidden)) == {0: "mail [email]", 1: None, 2: "call [phone] now or [ip]"}


def test_a_term_that_reveals_an_identifier_is_hidden_everywhere(spark, none):
    # Made-up people: the nickname stands with one address only, the other words stand everywhere.
    rows = [(i, f"note {'xyzuvw'[i]}{'q' * i} from Zorbel at zorbel@example.com today") for i in range(6)]
    rows += [(i, f"note from nobody today {i}") for i in range(6, 60)] + [(60, "Zorbel was here"), (61, None), (62, "")]
    found = {r.doc_id: r for r in privacy.private_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[60].spans] == [(0, privacy.KINDS.index("term"), 6)]
    assert not found[7].spans and not found[61].spans and len(found) == 63
    assert privacy.private_spans(none).count() == 0


def test_a_revealing_term_may_stand_far_from_the_identifier(spark):
    # Made-up people: the address stands in the footer of four notes; copies of one note prove nothing.
    rows = [f"Zorbel wrote note {i}. {'and so on ' * 30} zorbel@example.com" for i in range(4)]
    rows += ["Quimby wrote and so on quimby@example.com"] * 9 + [f"someone wrote and so on, note {i}" for i in range(400)]
    found = privacy.private_spans(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    terms = {rows[r.doc_id][s.start : s.end] for r in found for s in r.spans if s.kind == privacy.KINDS.index("term")}
    assert {t.lower() for t in terms} == {"zorbel"}


def test_suffix_array():
    rng = random.Random(2)
    for _ in range(500):
        text = bytes(rng.choices(b"ab\0c", k=rng.randint(0, 40)))
        assert repeats.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])
        assert [text[i : i + 3] for i in repeats.suffix_array(text, 3)] == sorted(text[i : i + 3] for i in range(len(text)))


def test_unshared_contexts_stay_unmarked_however_many_are_shared(spark, monkeypatch):
    # One bucket's share of a corpus with hundreds of millions of repeated passages.
    monkeypatch.setattr(repeats, "_contexts", lambda length: lambda batches: (b[["bucket", "found"]] for b in batches))
    rng = np.random.default_rng(2)
    contexts = rng.integers(0, 1 << 52, 200_000, np.uint64)
    found = (contexts[:100_000] >> np.uint64(20)).astype(np.uint32).tobytes()
    bits = repeats.shared_contexts(spark.createDataFrame([(0, found), (0, found)], "bucket int, found binary"), 50)
    marked = repeats.is_marked(contexts, bits)
    assert marked[:100_000].all() and marked[100_000:].mean() < 0.02


def _without_repeats(texts):
    first, expected = {}, {}
    for i, text in enumerate(t.encode() if t else b"" for t in texts):
        gone = bytearray(len(text))
        for p in range(len(text) - 49):
            if first.setdefault(text[p : p + 50], i) < i:
                gone[p : p + 50] = b"\1" * 50
        expected[i] = bytes(c for c, g in zip(text, gone, strict=True) if not g)
    return expected


def test_repeats_agree_with_brute_force(docs, none, texts):
    assert {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(docs).collect()} == _without_repeats(texts)
    assert repeats.without_repeats(none).count() == 0


def test_repeats_in_texts_that_repeat_themselves(spark):
    # Made-up texts: passages with short periods, shared at every offset and cut at every length.
    rng = random.Random(9)
    source = ["-" * 150, "ab" * 60, "=-~" * 50, "the cat sat on " * 9, "".join(rng.choices("abcdefgh ", k=400))]
    texts = []
    for _ in range(300):
        parts = []
        for _ in range(rng.randint(1, 3)):
            whole = rng.choice(source)
            at = rng.randint(0, len(whole) - 40)
            parts += ["".join(rng.choices("xyz", k=rng.randint(0, 9))), whole[at : at + rng.randint(40, 110)]]
        texts.append("".join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(docs).collect()} == _without_repeats(texts)


def test_long_runs_take_little_memory():
    tracemalloc.start()
    data = b"x" + b"-" * 100_000 + b"y"
    _, start, end, _ = repeats.segments(data)
    owners = {data[s : e + 49]: i for i, (s, e) in enumerate(zip(start, end, strict=True))}
    repeats.first_documents(owners)
    assert tracemalloc.get_traced_memory()[1] < 100e6
    tracemalloc.stop()


def test_scores(docs, none, texts):
    found = {r.doc_id: r for r in scoring.text_scores(docs, F.col("doc_id") % 5 == 0).collect()}
    assert len(found) == len(texts)
    assert found[0].n_tokens == len(texts[0].split()) + 1 and found[26].n_tokens == found[27].n_tokens == 1
    assert all(r.score <= 0 and r.base_score < 0 for r in found.values())
    assert scoring.text_scores(none, F.lit(False)).count() == 0


def test_scores_depend_on_the_words_before(spark):
    # Made-up sentences of a few fixed phrases; every word is frequent, only their order tells texts apart.
    rng = random.Random(3)
    phrases = ["the grey house", "walks along a river", "stones sing at night", "nobody saw it"]
    texts = [" ".join(rng.choices(phrases, k=12)) for _ in range(300)]
    mixed = [" ".join(rng.sample(t.split(), len(t.split()))) for t in texts[:30]]
    rows = spark.createDataFrame(list(enumerate([*texts, *mixed])), "doc_id long, text string").repartition(2)
    found = {r.doc_id: r for r in scoring.text_scores(rows, (F.col("doc_id") < 30) | (F.col("doc_id") >= 300)).collect()}
    for i in range(30):
        assert found[i].score > found[300 + i].score + 5
        assert abs(found[i].base_score - found[300 + i].base_score) < 1e-9
        assert found[i].score > found[i].base_score


def _site_quality(rows):
    """The rating of ``(host, path, evidence)`` rows, group by group."""

    def weight(groups):
        # groups: of each, its documents' evidence and the mean it is drawn towards.
        n = sum(len(e) for e, _ in groups)
        within = sum(sum((x - np.mean(e)) ** 2 for x in e) for e, _ in groups) / n
        between = sum(len(e) * (np.mean(e) - parent) ** 2 for e, parent in groups) / n
        return within / max(between - within * len(groups) / n, 1e-9)

    overall = np.mean([e for _, _, e in rows])
    hosts = {h: [e for g, _, e in rows if g == h] for h, _, _ in rows}
    paths = {(h, p): [e for *site, e in rows if site == [h, p]] for h, p, _ in rows}
    a = weight([(e, overall) for e in hosts.values()])
    quality = {h: (sum(e) + a * overall) / (len(e) + a) for h, e in hosts.items()}
    b = weight([(e, quality[h]) for (h, _), e in paths.items()])
    out = []
    for h, p, e in rows:
        host = (sum(hosts[h]) - e + a * overall) / (len(hosts[h]) - 1 + a)
        path = (sum(paths[h, p]) - e + b * host) / (len(paths[h, p]) - 1 + b)
        odds = e / (1 - e) * path / (1 - path) * (1 - overall) / overall
        out.append((quality[h], (sum(paths[h, p]) + b * quality[h]) / (len(paths[h, p]) + b), odds / (1 + odds)))
    return out


def test_site_quality_shrinks_small_sites(spark, docs, none, monkeypatch):
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(24)], "doc_id long, quality int, toxic int")
    found = site_quality.site_quality(docs, labels, F.col("source"), F.col("lang")).toPandas()
    assert len(found) == docs.count() and found["score"].between(0, 1).all()
    assert site_quality.site_quality(none, labels, F.col("source"), F.col("lang")).count() == 0
    # Texts that say themselves how good they are: one good site, one bad, and a lone document.
    monkeypatch.setattr(site_quality, "evidence", lambda weights, text: text.cast("double"))
    rng = random.Random(6)
    rows = [("good", rng.choice("pq"), round(rng.uniform(0.6, 0.9), 3)) for _ in range(40)]
    rows += [("bad", None, round(rng.uniform(0.1, 0.4), 3)) for _ in range(30)] + [(None, "p", 0.95)]
    df = spark.createDataFrame([(i, str(e), h, p) for i, (h, p, e) in enumerate(rows)], "doc_id long, text string, host string, path string")
    found = site_quality.site_quality(df, labels, F.col("host"), F.col("path")).orderBy("doc_id").select("host_quality", "path_quality", "score").toPandas()
    assert np.allclose(found.to_numpy(), _site_quality(rows))
    assert found["host_quality"].iloc[-1] < 0.95

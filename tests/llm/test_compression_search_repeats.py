"""Vector codes, ranked search and repeated passages against plain versions."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventlens.llm import codes, ranking

DOCS = "doc_id long, text string, source string, row long, found long, item long, score long"


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


# Vector codes


def plain_codes(rows, parts, entries, rounds):
    """Codebooks and codes by comparing every part with every entry in every round."""
    kept = [r for r in rows if r[1] and all(v is not None and math.isfinite(v) for v in r[1])]
    vectors = [[math.floor(256 * v) for v in r[1]] for r in sorted(kept, key=lambda r: r[0])]
    width = len(vectors[0]) // parts
    cut = [[v[p * width : (p + 1) * width] for v in vectors] for p in range(parts)]
    books = [[list(x) for x in cut[p][:entries]] for p in range(parts)]

    def nearest(x, book):
        far = [sum((a - b) ** 2 for a, b in zip(x, entry)) for entry in book]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        for p in range(parts):
            own = defaultdict(list)
            for x in cut[p]:
                own[nearest(x, books[p])[0]].append(x)
            for k, xs in own.items():
                books[p][k] = [sum(c) // len(xs) for c in zip(*xs)]
    found = [[nearest(cut[p][i], books[p]) for p in range(parts)] for i in range(len(vectors))]
    ids = sorted(r[0] for r in kept)
    return {i: ("".join(f"{c:02x}" for c, _ in f), sum(e for _, e in f)) for i, f in zip(ids, found)}, books


def test_vector_codes(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(i % 3, 1) for _ in range(32)], i % 4 or None, "s") for i in range(300)]
    rows += [(1000, None, 1, "s"), (1001, [None] + [0.0] * 31, 1, "s"), (1002, [math.nan] * 32, 2, None), (1003, [math.inf] * 32, 2, "s")]
    rows += [(-5, rows[7][1], 1, "s"), (1004, rows[7][1], None, "s"), (1005, [], 2, "s")]
    save(spark, tmp_path, "embeddings", rows, "vec_id long, embedding array<float>, label int, codes string")
    as_floats = [(r[0], r[1] and [None if v is None else float(np.float32(v)) for v in r[1]], r[2]) for r in rows]
    expected, books = plain_codes(as_floats, 16, 64, 2)
    by_label = Counter()
    labels = {r[0]: r[2] for r in rows}
    for i, (_, error) in expected.items():
        by_label[labels[i]] += error
    digest = hashlib.sha256(",".join(str(v) for book in books for entry in book for v in entry).encode()).hexdigest()
    got = codes.embedding_codes(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == expected and len(got) == len(expected)
    assert all(r.label_error == by_label[labels[r.vec_id]] and r.codebooks_sha256 == digest for r in got)


def test_bounds_save_comparisons():
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(400, 2, 4)) * 20 + rng.integers(0, 5, (400, 1, 1)) * 900)
    history = [x[:5].transpose(1, 0, 2).copy()]
    state = np.zeros((400, 2), np.uint8), np.zeros((400, 2)), np.zeros((400, 2), np.uint8)
    assert codes.assign(x, history, *state) == 800
    history.append(history[0] + 3)
    history.append(history[0])  # back where it was: no net displacement
    assert codes.assign(x, history, *state) < 200
    for part in range(2):
        assert (state[0][:, part] == codes.nearest(x[:, part], history[-1][part])[0]).all()


def test_no_vectors(spark, tmp_path):
    save(spark, tmp_path, "embeddings", [(1, None, 2)], "vec_id long, embedding array<float>, label int")
    assert codes.embedding_codes(spark, str(tmp_path)).collect() == []


# Ranked search


def plain_ranking(docs, items):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in term.findall(text or "")]

    counted = [(i, Counter(terms(t))) for i, t in docs]
    n = sum(1 for _, c in counted if c)
    total = sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms(text)
                if c[t]
            )
            if score > 0:
                scores.append((-score, math.inf if doc is None else doc))
        out += [(item, rank, None if doc == math.inf else doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    return out


def test_ranking(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_DOCUMENTS", 7)
    rng = random.Random(2)
    words = ["alpha", "Beta", "gamma,", "délta", "É", "漢字", "x1", "42", "a_b", "K", "{z}", "\x7f"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 40))), "s", 1, 2, 3, 4) for i in range(120)]
    docs += [(200, None, *[None] * 5), (201, "", *[None] * 5), (None, "alpha x1", *[None] * 5), (202, "beta " * 40_000, *[None] * 5), docs[5]]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 9)))) for i in range(12)] + [(50, None), (51, "unseen"), (52, "ALPHA alpha")]
    save(spark, tmp_path, "documents", docs, DOCS)
    save(spark, tmp_path, "benchmark", items, "item_id long, text string")
    expected = plain_ranking([d[:2] for d in docs], items)
    got = [tuple(r) for r in ranking.benchmark_matches(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    read = [spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in ("documents", "benchmark")]
    assert sorted((tuple(r) for r in ranking.rank(*read, bundle_items=4).collect()), key=str) == sorted(expected, key=str)


def test_nothing_to_rank(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.rank(docs, items).collect() == []
    assert ranking.rank(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).collect() == []


# Repeated passages


def plain_repeats(docs):
    first = {}
    for doc, text in docs:
        raw = (text or "").encode()
        for i in range(len(raw) - 49):
            first[raw[i : i + 50]] = min(first.get(raw[i : i + 50], math.inf), math.inf if doc is None else doc)
    out = []
    for doc, text in docs:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - 49):
            if first[raw[i : i + 50]] < (math.inf if doc is None else doc):
                gone[i : i + 50] = [True] * 50
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out.append((doc, len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)

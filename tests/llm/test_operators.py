"""The document operators against plain versions, on small rows with odd ones among them."""

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from eventlens.llm import embeddings, exact, licences, packing, personal, pieces, quality, scoring, sharding, simhash
from eventlens.llm.common import numbered, stored, without_rows
from eventlens.llm.components import connected_components

DOCS = "doc_id long, text string, source string, shard string, row long"


def texts():
    """Made-up texts: words, near and exact copies, nulls, empty and very long ones."""
    rng = random.Random(3)
    words = ["alpha", "Beta", "gamma,", "delta", "éà", "漢字", "x1", "42"]
    out = [None, "", " ", "\n\t", "One", "one", "Same text here", "same TEXT here", "É", "é", "a  b", "word " * 30_000]
    out += [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    return out + out[-20:]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    rows = [(i, t, None, "s", 7) for i, t in enumerate(texts())] + [(None, "no id", None, None, None), (6, "Same text here", None, "s", 7)]
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none") / "documents")
    spark.createDataFrame([], DOCS).write.parquet(path)
    return spark.read.schema(DOCS).parquet(path)


def roots(items, linked):
    """The smallest item each item reaches, by trying all pairs."""
    root = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_components(spark):
    edges = [(i, i + 1) for i in range(40, 60)] + [(3, 9), (9, 3), (9, 12), (5, 5), (None, 4), (70, 45)]
    got = connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**{i: 40 for i in [*range(40, 61), 70]}, 3: 3, 9: 3, 12: 3}


def test_rows_keep_their_numbers_however_files_are_split(spark, docs):
    def split(together):
        spark.conf.set("spark.sql.files.openCostInBytes", "0" if together else "4m")
        spark.conf.set("spark.sql.files.minPartitionNum", "1" if together else "4")
        return spark.read.parquet(*docs.inputFiles())

    try:
        apart = {r.row: (r.doc_id, r.text) for r in numbered(split(False), "doc_id", "text").collect()}
        dropped = [(n,) for n, (doc_id, _) in apart.items() if doc_id is not None and doc_id % 2]
        again = split(True)
        assert again.rdd.getNumPartitions() == 1
        assert {r.row: (r.doc_id, r.text) for r in numbered(again, "doc_id", "text").collect()} == apart
        left = without_rows(again, spark.createDataFrame(dropped, "row long")).collect()
        assert len(left) == len(apart) - len(dropped) and not any(r.doc_id and r.doc_id % 2 for r in left)
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_rows_of_no_file_are_written_once(spark, docs):
    twice = docs.union(docs)
    assert exact.without_duplicates(spark, twice).count() == exact.without_duplicates(spark, docs).count()
    assert stored(docs) is docs and stored(twice) is not twice


def test_exact_duplicates(spark, docs, nothing):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[hashlib.sha256((r.text or "").encode().lower()).hexdigest()].append(-1 if r.doc_id is None else r.doc_id)
    got = exact.duplicate_groups(spark, docs).collect()
    assert len(got) == docs.count()
    for r in got:
        group = groups[hashlib.sha256((r.text or "").encode().lower()).hexdigest()]
        assert (-1 if r.keep_id is None else r.keep_id, r.group_size) == (max(group), len(group))
    left = exact.without_duplicates(spark, docs)
    assert left.count() == len(groups) and left.columns == docs.columns
    assert exact.without_duplicates(spark, nothing).count() == 0


def test_simhash_groups(spark, docs, nothing):
    got = {r.row: r for r in simhash.near_duplicate_groups(spark, docs).collect()}
    prints = {r.fingerprint for r in got.values()}
    root = roots(sorted(prints), lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    smallest = defaultdict(lambda: math.inf)
    for r in got.values():
        smallest[root[r.fingerprint]] = min(smallest[root[r.fingerprint]], math.inf if r.doc_id is None else r.doc_id)
    assert all((math.inf if r.component_id is None else r.component_id) == smallest[root[r.fingerprint]] for r in got.values())
    assert simhash.without_near_duplicates(spark, docs).count() == len(set(root.values()))
    assert simhash.near_duplicate_groups(spark, nothing).count() == 0


@pytest.mark.parametrize("distance,bucket", [(1, 64), (2, 64), (2, 2), (1, 2)])
def test_simhash_links_miss_nothing(spark, distance, bucket):
    rng = random.Random(5)
    made = {rng.getrandbits(64) for _ in range(20)}
    for _ in range(3):
        made |= {p ^ (1 << rng.randrange(64)) for p in made}
    made = sorted(p - (p >> 63 << 64) for p in made)
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in made], "fingerprint long"), distance, bucket)
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= distance
    got = connected_components(spark, links).collect()
    want = roots(made, near)
    assert {**{p: p for p in made}, **{r.node: r.component for r in got}} == want


def test_shards_are_exact_and_uniform(spark, docs, nothing):
    got = sharding.shuffle_into_shards(docs, 4, seed=1, block_rows=5).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(len(s) for s in slots.values()) in ([23, 23, 24, 24], [24] * 4, [23, 24, 24, 24], [23, 23, 23, 24], [23] * 4)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(r.text for r in got) == Counter(r.text for r in docs.collect())
    counts, sizes = np.array([7, 0, 12, 5]), np.array([9, 9, 6])
    matrix = np.array([sharding.source_row(counts, sizes, i, seed=2) for i in range(4)])
    assert (matrix.sum(axis=1) == counts).all() and (matrix.sum(axis=0) == sizes).all()
    assert sharding.shuffle_into_shards(nothing, 4).count() == 0


def test_shards_survive_other_file_splits(spark, docs, monkeypatch):
    monkeypatch.setattr(sharding, "SOURCE_ROWS", 8)
    dealt = sharding.shuffle_into_shards(docs, 3, seed=1, block_rows=5)
    columns = ["text", "doc_id", "shard", "slot"]
    want = Counter(dealt.select(columns).collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        assert Counter(sharding.shuffle_into_shards(docs, 3, seed=1, block_rows=5).select(columns).collect()) == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert {r.shard for r in dealt.collect()} == {0, 1, 2}


def test_document_shards_checksums(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = sharding.document_shards(spark, str(tmp_path)).collect()
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter((i, len(t) + 1, zlib.crc32(t)) for i, t in rows)


def test_draws_of_any_size_follow_one_law(monkeypatch):
    def drawn():
        rng = np.random.default_rng(4)
        return [sharding.draw_from_two(rng, 30, 50, 20) for _ in range(20_000)]

    numpys = Counter(drawn())
    monkeypatch.setattr(sharding, "NUMPY_PLACES", 0)
    halved = Counter(drawn())
    total = math.comb(80, 20)
    for k in range(21):
        share = 20_000 * math.comb(30, k) * math.comb(50, 20 - k) / total
        for found in (numpys, halved):
            assert abs(found[k] - share) < 5 * share**0.5 + 5
    monkeypatch.undo()
    free = np.array([4 * 10**11, 1, 0, 6 * 10**11, 5])
    split = sharding.split_draw(np.random.default_rng(0), free, 5 * 10**11)
    assert split.sum() == 5 * 10**11 and (split <= free).all() and abs(split[0] - 2 * 10**11) < 10**7


def test_packing(spark, docs, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    got = packing.packed_sequences(spark, docs).collect()
    whole = defaultdict(dict)
    for r in got:
        if r.doc_id is not None and r.doc_id != 6:
            whole[r.doc_id][r.piece] = bytes(r.ids)
    for i, text in enumerate(texts()):
        if i != 6:
            ids = np.frombuffer(b"".join(p for _, p in sorted(whole[i].items())), dtype="<u4").tolist()
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    rows = defaultdict(list)
    for r in got:
        rows[r.sequence_id].append((r.offset, r.length))
    for places in rows.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert packing.packed_sequences(spark, nothing).count() == 0


@pytest.mark.parametrize("text", [" " * 2_000_000, "a" + "\n \t" * 20_000 + "b", "\u3000" * 10_000 + "  c", "x" + " " * 10_001 + "<s>" + " " * 9_999])
def test_long_white_space_keeps_its_ids(text):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        found = packing.ByteBpe(file.read()).encode(text)
    assert found.tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_packed_lengths_are_few_bins():
    def best(items, room):
        """The fewest bins, by trying everything."""
        def put(i, free):
            if i == len(items):
                return len(free)
            options = [put(i + 1, [f - items[i] * (k == j) for k, f in enumerate(free)]) for j, f in enumerate(free) if f >= items[i]]
            return min([*options, put(i + 1, [*free, room - items[i]])])
        return put(0, [])

    rng = random.Random(1)
    for _ in range(60):
        items = sorted((rng.randint(1, 12) for _ in range(7)), reverse=True)
        bins = packing.pack_lengths(Counter(items), 12)
        assert sum((Counter({x: n * many for x, n in held}) for many, held in bins), Counter()) == Counter(items)
        assert sum(many for many, _ in bins) <= best(items, 12) + 1


def test_personal_data(spark, tmp_path):
    made = [  # made-up addresses and numbers
        "mail a.b+c@x-y.example.com, a@b.c_x@d.e or +1 (017) 555-7713!",
        "4111 1111 1111 1111 1 and 4111-1111-1111-1111, 1.2.3.4.5.6.7.8 999.1.1.1 é 10.0.0.1",
        None, "", "@" * 500, "1" * 5000,
    ] + [f"my badge number {n}12345{n} is new" for n in range(3)] + [f"my badge number {c} is old" for c in ("10.0.0.1", "10.0.0.2", "10.0.0.3", "10.0.0.4")]
    path = str(tmp_path / "d")
    spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").write.parquet(path)
    frame = spark.read.parquet(path)
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def right(kind, value):
        digits = re.sub(r"\D", "", value)
        if kind == 1:
            return all(int(p) <= 255 for p in value.split("."))
        luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0
        return kind == 0 or (16 <= len(digits) <= 19 and luhn if kind == 2 else 8 <= len(digits) <= 15)

    want = sorted((t, k, m.start(), m.end()) for t in made if t for k, p in enumerate(plain) for m in re.finditer(p, t) if right(k, m[0]))
    rows = personal._texts(frame)
    text = {r.row: r.text for r in rows.collect()}
    got = personal.personal_data(spark, rows).collect()
    assert sorted((text[r.row], r.kind, r.start, r.end) for r in got if r.known) == want
    clean = {r.doc_id: r.text for r in personal.redact(spark, frame).collect()}
    assert clean[0].startswith("mail <email>, <email>") and clean[0].endswith("<phone>!") and clean[2] is None and clean[3] == ""


def test_identifiers_are_found_in_context(spark, tmp_path):
    # made-up addresses and names
    made = [f"please write to user{c}@example.com today" for c in "abcdefghijklmnopqrstuvwxyz"]
    made += ["please write to jane[at]example today", "please write to jdoe, today", "please write to x77 today", "please write to me today"]
    made += ["tell me more", "give me that", "show me", "nothing of jdoe"]
    path = str(tmp_path / "d")
    spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").write.parquet(path)
    clean = {r.doc_id: r.text for r in personal.redact(spark, spark.read.parquet(path)).collect()}
    assert [clean[i] for i in range(26)] == ["please write to <email> today"] * 26
    assert [clean[i] for i in range(26, 29)] == ["please write to <email> today", "please write to <email>, today", "please write to <email> today"]
    assert [clean[i] for i in range(29, len(made))] == made[29:]


def test_near_vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))
    made = [c + rng.normal(scale=0.25, size=16) for c in centres for _ in range(12)]
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [(500, made[3].tolist()), (501, (2 * made[3]).tolist())]
    odd = [(600, None), (601, []), (602, [0.0] * 16), (603, [math.nan] * 16), (604, [None] + [1.0] * 15), (None, made[0].tolist()), (605, [1.0, 2.0])]
    got = {r.vec_id: r for r in embeddings.near_vectors(spark, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    vectors = {i: np.array(v) for i, v in rows}
    near = {(a, b) for a in vectors for b in vectors if a != b and vectors[a] @ vectors[b] / np.linalg.norm(vectors[a]) / np.linalg.norm(vectors[b]) >= 0.9}
    found = sum(got[i].n_links for i in vectors)
    assert 0.98 * len(near) <= found <= len(near)
    root = roots(sorted(vectors), lambda a, b: (a, b) in near)
    assert np.mean([got[i].component_id == root[i] for i in vectors]) > 0.95
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(600, 606))


def test_pieces_match_the_library(spark, docs, nothing):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.row: r for r in pieces.decode(pieces.encode(docs, path), path).collect()}
    plain = {r.row: r.text or "" for r in pieces.numbered(docs, "doc_id", "text").collect()}
    assert all(got[i].ids == library.encode(t) and got[i].text == t for i, t in plain.items())
    rng = random.Random(2)
    strange = ["".join(rng.choices("aabcdetin  \n.,é漢▁😀\x00", k=25)) for _ in range(300)]
    assert [np.frombuffer(x, "<i4").tolist() for x in pieces.PieceModel.load(path).encode(strange)] == library.encode(strange)
    assert pieces.encode(nothing, path).count() == 0


def test_licences():
    rules = licences.SentenceRules()
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including x, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all copies or\nsubstantial portions of the Software."
    assert rules.licences(mit)[0] == ["MIT"]
    assert rules.licences("Words\nReleased under the MIT License. Licensed under CC BY-NC 4.0.")[0] == ["MIT", "CC-BY-NC-4.0"]
    assert rules.licences("This work is licensed under the GNU General Public License, version 3.")[0] == ["GPL-3"]
    assert rules.licences("You need a driving licence.")[0] == []


APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
GPL_2 = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
CC0 = """To the extent possible under law, the author(s) have dedicated all copyright
and related and neighboring rights to this software to the public domain worldwide."""


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// ", "one line"])
@pytest.mark.parametrize(
    "notice,licences_",
    [
        (APACHE, ["Apache-2.0"]),
        (GPL_2, ["GPL-2-or-later"]),
        (GPL_2.replace("General", "Lesser General").replace("version 2", "version 2.1"), ["LGPL-2.1-or-later"]),
        (GPL_2.replace("software;", "software:").replace("Foundation;", "Foundation,").replace("version 2", "version 3"), ["GPL-3-or-later"]),
        (BSD, ["BSD-3-Clause"]),
        (BSD[: BSD.index("3. ")], ["BSD-2-Clause"]),
        (MPL, ["MPL-2.0"]),
        (ISC, ["ISC"]),
        (CC0, ["CC0-1.0"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("SPDX-License-Identifier: MIT OR Apache-2.0\nCopyright the authors", ["MIT", "Apache-2.0"]),
        ("This project is licensed under the MIT License - see the LICENSE file.", ["MIT"]),
        ("Licensed under the Apache License, Version 2.0 or the MIT license, at your option.", ["Apache-2.0", "MIT"]),
    ],
)
def test_notices_of_each_licence(notice, licences_, mark):
    text = " ".join(notice.split()) if mark == "one line" else "\n".join((mark + line).rstrip() for line in notice.split("\n"))
    assert licences.SentenceRules().licences(text)[0] == licences_


def test_quality_learns_from_few_labels(spark, docs, nothing):
    rng = random.Random(4)
    make = lambda good: " ".join(rng.choices(["river", "stone", "Green", "walk."], k=40)) if good else " ".join(rng.choices(["ri$$$", "st***", "wa%%%"], k=40))
    seen, new = [[make(i % 2) for i in range(n)] for n in (80, 60)]
    net = quality.train([t.encode() for t in seen], np.arange(80) % 2, batches=150)
    right = (net.score([t.encode() for t in new]) >= 0.5) == (np.arange(60) % 2 == 1)
    assert right.mean() > 0.9 and 0 <= net.score([b""])[0] <= 1
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.good_documents(docs, labels).count() == docs.count()
    assert quality.good_documents(nothing, labels).count() == 0


@pytest.mark.parametrize("length", [0, 1, 17, 256, 257, 1000, 5000])
def test_quality_blocks_cover_a_text(length):
    text = bytes(random.Random(length).choices(b"abcd", k=length))
    net = quality.ByteNetwork.untrained(1)

    def strongest(block, known):
        found, [(start, end)] = net.respond(*quality.lay_out([block]))
        return found[start + known : end].max(axis=0)

    parts = [strongest(*block) for block in quality.blocks(text, 256)]
    np.testing.assert_allclose(np.max(parts, axis=0), strongest(text, 0), atol=1e-5)


def test_scores(spark, docs, nothing):
    got = scoring.score_texts(spark, docs).collect()
    assert len(got) == docs.count() and all(-math.inf < r.score < 0 for r in got)
    learned = Counter()
    for r in docs.collect():
        if r.doc_id is not None and __import__("zlib").crc32(str(r.doc_id).encode()) % 5 != 1:
            learned.update([*(r.text or "").encode().lower().split(), b""])
    assert {r.train_tokens for r in got} == {sum(learned.values())}
    assert scoring.score_texts(spark, nothing).count() == 0
    texts_of = Counter((r.doc_id, r.text) for r in docs.collect())
    floor, expected = sum(learned.values()) + 0.5 * (len(learned) + 1), []
    for (doc_id, text), times in texts_of.items():
        words = [*(text or "").encode().lower().split(), b""]
        base = sum(math.log10((learned[w] + 0.5) / floor) for w in words)
        expected += [(-1 if doc_id is None else doc_id, len(words), sum(learned[w] > 0 for w in words), pytest.approx(base))] * times
    key = lambda row: row[:3]
    assert sorted([(-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in got], key=key) == sorted(expected, key=key)


def test_scores_follow_the_order_of_a_text(spark):
    """A text of known words is likelier in the order that learning met them in."""
    out = [i for i in range(100) if __import__("zlib").crc32(str(i).encode()) % 5 == 1][:2]
    rows = [(i, "the river runs past green hills") for i in range(100) if i not in out]
    rows += [(out[0], "the river runs past green hills"), (out[1], "hills past the green runs river")]
    got = {r.doc_id: r for r in scoring.score_texts(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    usual, mixed = got[out[0]], got[out[1]]
    assert usual.base_score == pytest.approx(mixed.base_score) and usual.score > mixed.score + 5


def test_contexts_reach_over_the_blocks_of_a_text(monkeypatch):
    monkeypatch.setattr(scoring, "BLOCK_BYTES", 7)
    texts_ = [b"", b"A", b"a longer text in many blocks", b"", "é漢字".encode()]
    expected = []
    for i, text in enumerate(texts_):
        whole = b"\xff" * scoring.ORDERS + text.lower() + b"\xff"
        for at in range(scoring.ORDERS, len(whole)):
            expected.append((int.from_bytes(whole[at - scoring.ORDERS : at][::-1] + whole[at : at + 1]), i))
    found = [pair for keys, owners in scoring.contexts_of(iter(texts_)) for pair in zip(keys.tolist(), owners.tolist())]
    assert found == expected


def _group(texts_, held=False):
    return pa.table({"text": pa.array(texts_, pa.string()), "held_out": [held] * len(texts_)})


def test_a_group_of_texts_is_counted_in_little_memory():
    """Counting may take a few times the size of the texts, not dozens of bytes for each one."""
    rng = random.Random(5)
    # Made-up words, most of them used once.
    texts_ = _group([" ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(400)) for _ in range(1000)])
    tracemalloc.start()
    try:
        scoring.Asked(texts_, 16)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 40 * texts_.nbytes


def test_contexts_are_counted_alike_in_any_number_of_steps(monkeypatch):
    texts_ = ["a b  A\tb " * 300, "", None, "é漢字 b", " a b"]
    expected = Counter(key for keys, _ in scoring.contexts_of((t or "").encode() for t in texts_) for key in keys.tolist())
    monkeypatch.setattr(scoring, "BLOCK_BYTES", 50)
    for together in (100, 1 << 20):
        monkeypatch.setattr(scoring, "COUNTED_TOGETHER", together)
        asked = scoring.Asked(_group(texts_), 5)
        rows = asked.rows().filter(pc.field("spelled"))
        keys = np.concatenate([scoring.unpacked(k, np.uint64) for k in rows["keys"].to_pylist()])
        counts = np.concatenate([scoring.unpacked(c, np.uint32) for c in rows["counts"].to_pylist()])
        assert len(keys) == len(expected) and dict(zip(scoring.gathered(keys).tolist(), counts.tolist())) == expected
        assert max(counts) > 255 and asked.lengths.tolist() == [len((t or "").split()) + 1 for t in texts_]


def test_long_runs_of_spaces_have_pieces_in_linear_time():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    texts = [" " * n + end for n in (1, 15, 16, 17, 33, 100_000) for end in ("", "word  x")]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = [np.frombuffer(ids, "<i4").tolist() for ids in pieces.PieceModel.load(path).encode(texts)]
    assert got == [library.encode(text) for text in texts]


def test_pieces_cut_each_text_once(monkeypatch):
    model = pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    cut, plain = [], pieces.PieceModel._words
    monkeypatch.setattr(pieces.PieceModel, "_words", lambda self, text: cut.append(text) or plain(self, text))
    monkeypatch.setattr(pieces, "_CACHED_WORDS", 3)
    texts = ["a word and a word", "", "漢 word", "other words"]
    together = model.encode(texts)
    assert cut == texts
    assert together == [model.encode([text])[0] for text in texts]

"""Training-data operators against brute force and hand-worked rows.  All texts are made up for the tests."""

from __future__ import annotations

import random
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from roadtoll.llm import boilerplate, components, importance, licences, mixture, personal, repeats, simhash, spots, tiling, toxicity
from roadtoll.llm.words import runs, slices, split_words

DOCS = "doc_id long, text string, lang string, source string, n_chars long, leaks string, copy string, spans string"
# Null id, null text, empty and blank texts, a repeated row, a very long text, and extra columns that clash with results.
ODD = [(None, "no id here", "en", "a", 1, "x", "y", "z"), (1, None, None, None, None, None, None, None), (2, "", "en", "a", 0, "", "", ""),
       (3, " \n\t", "en", "a", 3, "", "", ""), (4, "same row twice", "en", "b", 14, "", "", ""), (4, "same row twice", "en", "b", 14, "", "", ""),
       (5, "the " * 60_000, "en", "b", 240_000, "", "", ""), (6, "7" * 100_000 + "@", "en", "c", 1, "", "", "")]


def docs_of(spark, texts, source=lambda i: f"s{i}"):
    return spark.createDataFrame([(i, text, source(i)) for i, text in enumerate(texts)], "doc_id long, text string, source string")


def words(rng, n, known=400):
    return " ".join(f"w{rng.randrange(known)}" for _ in range(n))


# ------------------------------------------------------------------ words

def test_words_and_runs_equal_plain_splitting():
    texts = pa.array(["Hello, World  É", None, "", "hello", "a-b c", "x" * 9000 + " y"])
    found, _ = split_words(texts)
    assert Counter(found.doc.tolist()) == {0: 3, 3: 1, 4: 3, 5: 2}
    assert found.hash[0] == found.hash[3] != found.hash[1]
    assert [int(found.doc[k]) for k in runs(found, 2)[1]] == [0, 0, 4, 4, 5]
    assert sum(len(part) for part in slices(texts, 8)) == 6


def test_words_of_all_scripts():
    texts = ["你好，世界。", "「カ\u3099ス」です", "ที่นี่", "“Да”—нет…", "don’t", "नमस्ते दुनिया", "ab漢字cd", "𠀀𠀁😀x", "न", "字"]
    found, _ = split_words(pa.array(texts))
    data = "".join(texts).encode()
    got = defaultdict(list)
    for doc, start, end in zip(found.doc.tolist(), found.start.tolist(), found.end.tolist()):
        got[doc].append(data[start:end].decode())
    assert list(got.values()) == [["你", "好", "世", "界"], ["カ\u3099", "ス", "で", "す"], ["ที่", "นี่"], ["Да", "нет"], ["don", "t"], ["नमस्ते", "दुनिया"],
                                  ["ab", "漢", "字", "cd"], ["𠀀", "𠀁", "x"], ["न"], ["字"]]


def test_long_words_hash_whole():
    long = "x" * 300_000
    found, _ = split_words(pa.array([long + "a", long + "b", "y " + long + "a", "z" * 4096 + "a", "z" * 4096 + "b"]))
    a, b, _, again, c, d = found.hash.tolist()
    assert a == again and len({a, b, c, d}) == 4


# ---------------------------------------------------------------- quality

def test_resampling_keeps_good_forms_and_rejects_noise(spark):
    rng = random.Random(1)
    good = [f"{words(rng, 40).capitalize()}." for _ in range(150)]
    noise = [words(rng, 40).upper().replace(" ", "!! ") for _ in range(50)]
    docs = docs_of(spark, good + noise)
    model = importance.fit(docs, docs.where("doc_id < 60").select("doc_id"))
    _, cut, scores = importance.resample(docs, model)
    kept = {row.doc_id for row in scores.where(F.col("key") >= cut).collect()}
    assert len(kept & set(range(150))) >= 148 and not kept & set(range(150, 200))


def test_resampling_rejects_junk_in_ordinary_forms(spark):
    rng = random.Random(8)

    def prose(first):
        return f"{' '.join(f'w{first + rng.randrange(60)}' for _ in range(60)).capitalize()}."

    docs = docs_of(spark, [prose(100) for _ in range(150)] + [prose(500) for _ in range(50)])  # the last 50 stand for spam: other words, same forms
    model = importance.fit(docs, docs.where("doc_id < 100").select("doc_id"))
    _, cut, scores = importance.resample(docs, model)
    kept = {row.doc_id for row in scores.where(F.col("key") >= cut).collect()}
    assert len(kept & set(range(150))) >= 148 and not kept & set(range(150, 200))


def test_kth_largest_equals_sorting(spark):
    values = [1.0, 1.0, 5.5, -3.0, 1e9, 0.1 + 0.2, 0.3] * 3
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    for k in range(1, len(values) + 1):
        assert importance.kth_largest(frame, k, bins=4) == sorted(values, reverse=True)[k - 1]
    assert importance.kth_largest(frame, 99) == float("-inf")


# ----------------------------------------------------------------- tiling

def naive_tiles(a, b, least):
    """Greedy string tiling as first published: mark the longest unmarked matches until none is long enough."""
    marked_a, marked_b, total = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for j in range(len(b)):
            for i in range(len(a)):
                k = 0
                while i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k] and i + k not in marked_a and j + k not in marked_b:
                    k += 1
                best = max(best, (k, -j, -i))
        if best[0] < least:
            return total
        k, j, i = best[0], -best[1], -best[2]
        marked_a.update(range(i, i + k))
        marked_b.update(range(j, j + k))
        total += k


def test_tiles_cover_what_the_naive_algorithm_covers():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ([rng.choice("abc") for _ in range(rng.randrange(3, 16))] for _ in range(2))
        tiles = tiling.greedy_tiles(*(np.array([ord(word) for word in text], np.uint64) for text in (a, b)), 2)
        assert all(a[at : at + size] == b[to : to + size] for at, to, size in tiles)
        assert sum(tile[2] for tile in tiles) == naive_tiles(a, b, 2)


def test_a_word_repeated_by_both_texts_takes_no_longer(spark):
    long = "again " * 60_000
    found = tiling.find_leaks(docs_of(spark, [f"so {long}", "again " * 40_000]), spark.createDataFrame([(1, long)], "item_id long, text string"))
    start = time.monotonic()
    assert [(row.doc_id, row.coverage, row.tiles) for row in found.select("doc_id", F.inline("leaks")).collect()] == [(0, 1.0, [(1, 0, 60_000)])]
    assert time.monotonic() - start < 60


def test_short_passages_leak_as_a_whole(spark):
    docs = docs_of(spark, ["He said: forty two!", "forty and two", "forty", None, "one two three four five"])
    items = spark.createDataFrame([(1, "forty two"), (2, "forty"), (3, "..."), (4, "two three four five")], "item_id long, text string")

    def leaks(**options):
        found = tiling.find_leaks(docs, items, **options).select("doc_id", F.inline("leaks")).collect()
        return sorted((row.doc_id, row.item_id, row.coverage) for row in found)

    assert leaks() == [(0, 1, 1.0), (0, 2, 1.0), (1, 2, 1.0), (2, 2, 1.0), (4, 4, 1.0)] == leaks(block_chars=9)
    assert leaks(shortest=2) == [(0, 1, 1.0), (4, 4, 1.0)] and leaks(shortest=5) == []


def test_reordered_passages_leak_and_parts_do_not(spark):
    rng = random.Random(3)
    item = words(rng, 40).split()
    swapped = " ".join(item[20:] + item[:20])
    docs = docs_of(spark, [f"{words(rng, 900)} {' '.join(item)}", f"{swapped} {words(rng, 9)}", " ".join(item[:15]), None, words(rng, 500)])
    for block in (50_000_000, 60):
        found = tiling.find_leaks(docs, spark.createDataFrame([(7, " ".join(item)), (8, None), (9, words(rng, 30))], "item_id long, text string"), block_chars=block)
        leaks = {row.doc_id: (row.item_id, row.coverage) for row in found.select("doc_id", F.inline("leaks")).collect()}
        assert leaks == {0: (7, 1.0), 1: (7, 1.0)}


def test_passages_without_spaces_leak(spark):
    item = "道路交通事故的死亡人数在过去十年中逐年下降，但夜间事故仍然较多。"
    docs = docs_of(spark, [f"前言：{item}完", "夜间道路较暗，请小心驾驶。", item[:12]])
    found = tiling.find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [(row.doc_id, row.item_id, row.coverage) for row in found.select("doc_id", F.inline("leaks")).collect()] == [(0, 7, 1.0)]


# ---------------------------------------------------------------- repeats

def test_cut_repeats_equal_brute_force(spark):
    rng = random.Random(4)
    shared = [words(rng, 12), words(rng, 9), "é" * 40]
    texts = [" ".join([words(rng, rng.randrange(4)), rng.choice(shared), words(rng, 3), rng.choice(shared)]) for _ in range(30)] + ["", None, "x" * 200, "x" * 60]
    got = {row.doc_id: row for row in repeats.remove_repeats(docs_of(spark, texts)).collect()}
    first: dict[bytes, int] = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], i) < i:
                gone[at : at + 50] = True
        assert bytes(got[i].kept) == np.frombuffer(data, np.uint8)[~gone].tobytes() and got[i].n_removed == gone.sum()


def test_frequent_anchors_and_shared_ids_equal_brute_force(spark):
    rng = random.Random(5)
    passage = words(rng, 30)
    texts = [f"{words(rng, 6)} {passage} {words(rng, 6)}" for _ in range(40)] + ["the " * 500, "on the " + "the " * 300]
    docs = docs_of(spark, texts)
    usual, split = (sorted(repeats.remove_repeats(docs, frequent=frequent).collect()) for frequent in (2000, 3))
    assert usual == split
    assert all(row.n_removed >= len(passage) for row in usual if 0 < row.doc_id < 40)
    two = spark.createDataFrame([(1, passage), (2, "x" * 70), (2, "new " + passage)], "doc_id long, text string")
    assert sorted((row.doc_id, row.n_removed) for row in repeats.remove_repeats(two).collect()) == [(1, 0), (2, 0), (2, len(passage))]


def test_maximal_repeats_list_all_occurrences():
    texts = [b"xabcy", b"zabcw", b"qabcw", b"abcw"]  # looked at from the b on
    at = [text.index(b"b") for text in texts]
    before = np.array([[*text[:i][::-1].ljust(2, b"\0")] for text, i in zip(texts, at)], np.uint8)
    after = np.array([[*text[i:].ljust(4, b"\0")] for text, i in zip(texts, at)], np.uint8)
    found = repeats.maximal_repeats(before, after, 3)
    assert sorted((left, right, sorted(places.tolist())) for left, right, places in found) == [(1, 2, [0, 1, 2, 3]), (1, 3, [1, 2, 3])]


# --------------------------------------------------------------- personal

def test_personal_data_needs_checksums_or_context():
    text = "mail a.b@c-d.org, ip 1.2.3.4 not 1.2.3.999, card 4111 1111 1111 1111 not 4111 1111 1111 1112, +1 (969) 555-2344."
    assert [(personal.KINDS[s.kind], text[s.start : s.end]) for s in personal.find_spans(text)] == [
        ("email", "a.b@c-d.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (969) 555-2344")]
    assert [text[s.start : s.end] for text in ["IBAN GB82 WEST 1234 5698 7654 32 OK", "GB83WEST12345698765432"] for s in personal.find_spans(text)
            if s.kind == 4] == ["GB82 WEST 1234 5698 7654 32"]
    assert [len(personal.find_spans(text)) for text in ("SSN: 078-05-1120", "part 078-05-1120", "a@b", "x@y.z_q@r.s")] == [1, 0, 0, 2]


# ---------------------------------------------------------------- mixture

def test_poisson_steps_and_mixture_sizes(spark):
    steps = mixture.poisson_steps(2.0)
    assert steps[0] == pytest.approx(np.exp(-2)) and steps[-1] == pytest.approx(1) and mixture.poisson_steps(0.0) == [1.0]
    docs = docs_of(spark, ["some text"] * 4000, lambda i: "big" if i % 4 else "small")
    rates = mixture.source_rates(docs, spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double"))
    sizes = dict(mixture.mix(docs, rates).groupBy("source").count().collect())
    assert abs(sizes["big"] - 2000) < 200 and abs(sizes["small"] - 2000) < 200
    again = mixture.mix(docs.repartition(3), rates).select("doc_id", "copy")
    assert again.exceptAll(mixture.mix(docs, rates).select("doc_id", "copy")).count() == 0


# ------------------------------------------------------------ boilerplate

def test_widespread_lines_stay_in_one_document(spark):
    rows = [(i, f"Own {i}\nShared line \n\nTen sites", f"s{i % 11}") for i in range(22)] + [(90 + i, "Nine sites", f"s{i}") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {row.doc_id: row for row in boilerplate.remove_widespread_lines(docs).collect()}
    assert got[0].text == rows[0][1] and got[0].removed_lines == 0
    assert all(got[i].text == f"Own {i}\n" and got[i].removed_lines == 2 for i in range(1, 22))
    assert all(got[90 + i].text == "Nine sites" for i in range(9))


# ---------------------------------------------------------------- simhash

def plain_simhash(text, size=3):
    parts = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    grams = [" ".join(parts[i : i + size]) for i in range(max(1, len(parts) - size + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(gram.encode(), 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    base = [words(rng, 200) for _ in range(5)]
    texts = [text.replace(f"w{rng.randrange(400)}", "new", 1) for text in base * 12] + ["", None, "One two", "one  TWO"]
    prints = [plain_simhash(text) for text in texts]
    lowest = list(range(len(texts)))
    for _ in texts:
        lowest = [min(lowest[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    got = {row.doc_id: row for row in simhash.near_duplicates(docs_of(spark, texts)).collect()}
    assert [got[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == lowest


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(9)
    a, b, c, d = (words(rng, 80) for _ in range(4))
    rows = [(1, a, "s"), (2, a, "s"), (2, b, "s"), (3, c, "s"), (3, c, "s"), (3, c, "r"), (None, d, "s"), (None, d, "s"), (None, a, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = [tuple(row) for row in simhash.one_of_each_group(docs).collect()]
    assert Counter(got) == Counter([(1, a, "s"), (2, b, "s"), (3, c, "r"), (None, d, "s")])
    assert simhash.one_of_each_group(docs.limit(0)).collect() == []


def test_components_of_long_paths(spark):
    path = [(i, i + 1) for i in range(40)] + [(100, 60), (100, 61), (7, 7)]
    got = dict(components.connected_components(spark.createDataFrame(path, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, 100: 60, 60: 60, 61: 60}


# --------------------------------------------------------------- toxicity

def test_toxicity_on_held_out_texts_and_offsets():
    rng = random.Random(6)
    bad = ["grobble", "snarfle", "é-blarg"]

    def text(toxic):
        parts = words(rng, 30).split()
        return " ".join(parts[:9] + [rng.choice(bad)] * int(toxic) + parts[9:]) + "."

    labels = np.array([i % 3 == 0 for i in range(900)])
    texts = [text(label) for label in labels]
    model = toxicity.train(pa.array(texts[:600]), labels[:600])
    found = model.tag(pa.array(texts[600:]))
    assert np.mean((np.array([row["score"] for row in found]) >= 0.7) == labels[600:]) > 0.97
    row, of = next((row, of) for row, of in zip(found, texts[600:]) if "snarfle" in of)
    assert "snarfle" in [of[span["start"] : span["end"]] for span in row["spans"]]


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(7)
    odds, moves = rng.normal(size=5), rng.normal(size=(2, 2))
    model = toxicity.Tagger(np.zeros(0, np.uint64), np.zeros(0), moves=moves)
    paths = {tags: np.exp(sum(odds[k] * t for k, t in enumerate(tags)) + sum(moves[a, b] for a, b in zip(tags, tags[1:])))
             for tags in np.ndindex(*[2] * 5)}
    want = [sum(v for tags, v in paths.items() if tags[k]) / sum(paths.values()) for k in range(5)]
    got, pairs = model.marginals(odds, np.array([0]), np.array([5]))
    assert got == pytest.approx(want) and pairs.sum() == pytest.approx(4)


# ------------------------------------------------------------------ spots

def test_likeness_is_jaccard_of_signatures(spark):
    row = spark.createDataFrame([("The cat sat on the mat today", "THE CAT sat, on the mat today!", "of birds")], "a string, b string, c string").select(
        *(spots.signatures(F.col(c)).alias(c) for c in "abc")).select("a", spots.likeness(F.col("a"), F.col("b")), spots.likeness(F.col("a"), F.col("c"))).first()
    assert len(row[0]) == 4 and row[1] == 1.0 and row[2] == 0.0


def test_likeness_follows_from_the_fingerprints(spark):
    long = " ".join(f"w{k} x{k} y{k}" for k in range(900))
    sets = spark.createDataFrame([("", None), ("one", "one two"), (long, "w1 x1 y1 w2 x2"), (long, long + " end")], "a string, b string").select(
        *(spots.signatures(F.col(c)).alias(c) for c in "ab"))
    again = [spots.spots_of(spots.fingerprint(F.col(c))) for c in "ab"]
    rows = sets.select("a", "b", spots.likeness(F.col("a"), F.col("b")).alias("near"), spots.likeness(*again).alias("again")).collect()
    for a, b, near, follows in rows:
        assert near == follows == (len({*a} & {*b}) / len({*a} | {*b}) if a or b else 1.0)
    assert 0 < rows[2].near < 0.01 and rows[3].near > 0.99


def test_signatures_cover_texts_without_common_words(spark):
    cases = [("кошка спала дома весь день пока шёл дождь", "кошка спала возле печки всю ночь без снов"),
             ("道路交通事故的死亡人数逐年下降", "道路交通规则要求所有司机减速"), ("red green blue cyan", "red green pink grey")]
    found = spark.createDataFrame(cases, "a string, b string").select(
        F.size(spots.signatures(F.col("a"))), spots.likeness(spots.signatures(F.col("a")), spots.signatures(F.col("b")))).collect()
    assert all(size > 2 and like < 0.5 for size, like in found)


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_search_finds_the_same_near_copies_as_all_pairs(spark, least):
    rng = random.Random(5)
    words = [*spots.COMMON_WORDS[:12], *(f"word{k}" for k in range(40))]
    texts = ["", None, "...", "one", "of the", "one"]
    for length in (3, 12, 40, 150, 400):
        for _ in range(4):
            text = rng.choices(words, k=length)
            texts += [" ".join(text)] * 2
            for edits in (1, 1, 3, length // 12, length // 4):
                text = text[: rng.randrange(length // 2, length + 1)] if edits > 3 else [*text]
                for _ in range(edits):
                    text[rng.randrange(len(text))] = rng.choice(words)
                texts.append(" ".join(text))
    docs = spark.createDataFrame([(k if k % 10 else None, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, spots string")
    sets = [frozenset(row[0]) for row in docs.select(spots.signatures(F.col("text"))).collect()]

    def named(chosen):
        groups = {}
        for k in chosen:
            groups.setdefault(sets[k], []).append(k if k % 10 else None)
        return {key: (min((k for k in ids if k is not None), default=None), len(ids)) for key, ids in groups.items()}

    asked = [k for k in range(len(texts)) if k % 3 == 0]
    queries = docs.where(F.col("text").isin([texts[k] for k in asked if texts[k] is not None]))
    asked = [k for k, text in enumerate(texts) if text in {texts[k] for k in asked} - {None}]
    want = [(one[0], two[0], one[1], two[1], round(len(a & b) / len(a | b) if a or b else 1.0, 9))
            for a, one in named(asked).items() for b, two in named(range(len(texts))).items() if not a | b or len(a & b) / len(a | b) >= least]
    got = [(*row[:4], round(row[4], 9)) for row in spots.near_copies(queries, docs, least).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and len({row[:2] for row in want}) > 60
    assert spots.near_copies(queries.limit(0), docs, least).isEmpty() and spots.near_copies(queries, docs.limit(0), least).isEmpty()


# --------------------------------------------------------------- licences

def test_rules_need_their_sentences_in_order(spark):
    text = licences.SENTENCES
    bsd = [text["bsd-grant"], text["bsd-source"], text["bsd-binary"]]
    docs = docs_of(spark, ["\n".join(bsd), " ".join(bsd[::-1]), "Preface without stop\nReleased under the MIT License. More. All rights reserved.",
                           " ".join([*bsd, text["bsd-names"]]).upper(), "permission", None])
    got = defaultdict(set)
    for row in licences.find_licences(docs).collect():
        got[row.doc_id].add(row.licence)
    assert got == {0: {"BSD-2-Clause"}, 2: {"MIT", "proprietary"}, 3: {"BSD-3-Clause"}}


MIT_FILE = """MIT License

Copyright (c) 2020 Jane Roe

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
ISC_FILE = """ISC License

Copyright (c) 2020, Jane Roe
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""
BSD_FILE = """BSD 3-Clause License

Copyright (c) 2020, Roe Inc.{reserved}

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of Roe Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""


def stated(spark, texts):
    rows = licences.find_licences(docs_of(spark, texts)).collect()
    return [sorted(row.licence for row in rows if row.doc_id == i) for i in range(len(texts))]


def test_whole_licence_files_as_usually_wrapped(spark):
    """The copyright holders are made up for the test."""
    commented = "".join(f" * {line}".rstrip() + "\n" for line in MIT_FILE.splitlines())
    texts = [MIT_FILE, commented, MIT_FILE.replace("\n", "\r\n"), ISC_FILE, BSD_FILE.format(reserved=""), BSD_FILE.format(reserved="\nAll rights reserved.")]
    assert stated(spark, texts) == [["MIT"], ["MIT"], ["MIT"], ["ISC"], ["BSD-3-Clause"], ["BSD-3-Clause"]]


GNU_HEADER = """# This {what} is free software; you can redistribute it and/or
# modify it under the terms of the GNU {name} Public
# License as published by the Free Software Foundation; either
# version {version} of the License, or (at your option) any later version.
"""


def test_headers_titles_and_notices_of_common_licences(spark):
    cases = {
        GNU_HEADER.format(what="program", name="General", version="2"): "GPL-2.0-or-later",
        GNU_HEADER.format(what="library", name="Lesser General", version="2.1"): "LGPL-2.1-or-later",
        GNU_HEADER.format(what="program", name="Affero General", version="3"): "AGPL-3.0-or-later",
        "   GNU GENERAL PUBLIC LICENSE\n     Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc.\n": "GPL-3.0",
        "   Apache License\n   Version 2.0, January 2004\n   http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS": "Apache-2.0",
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not": "MPL-2.0",
        "Eclipse Public License - v 2.0\n\n    THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE\n    PUBLIC LICENSE (\"AGREEMENT\"). ANY": "EPL-2.0",
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nStatement of Purpose\n\nThe laws": "CC0-1.0",
        "This is free and unencumbered software released into the public domain.\n\nAnyone": "Unlicense",
        "// SPDX-License-Identifier: LGPL-3.0-only\nint main;": "LGPL-3.0",
        "This project is licensed under the GNU General Public License v2.": "GPL-2.0",
        "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
        "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
    }
    assert stated(spark, list(cases)) == [[licence] for licence in cases.values()]


# -------------------------------------------------------------- odd tables

OPERATORS = {
    "importance": lambda d: importance.resample(d, importance.fit(d, d.select("doc_id")))[2],
    "tiling": lambda d: tiling.find_leaks(d, d.where("doc_id IS NULL OR doc_id < 6").select(F.col("doc_id").alias("item_id"), "text")),
    "repeats": repeats.remove_repeats,
    "personal": personal.find_personal_data,
    "mixture": lambda d: mixture.mix(d, mixture.source_rates(d)),
    "boilerplate": boilerplate.remove_widespread_lines,
    "simhash": simhash.near_duplicates,
    "toxicity": lambda d: d.select(toxicity.toxicity(toxicity.fit(d, d.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))), F.col("text"))),
    "spots": lambda d: d.select(spots.fingerprint(spots.signatures(F.col("text")))),
    "licences": licences.find_licences,
}
ONE_ROW_EACH = {"importance", "tiling", "repeats", "personal", "boilerplate", "simhash", "toxicity", "spots"}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, name):
    odd = spark.createDataFrame(ODD, DOCS)
    rows = OPERATORS[name](odd).collect()
    assert name not in ONE_ROW_EACH or len(rows) == len(ODD)
    assert OPERATORS[name](odd.limit(0)).collect() == []

"""The manifest, nearest neighbours and spelling variants against brute force.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtoll.llm import hilbert, merkle, spelling


# ---------------------------------------------------------------- manifest

def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes, fanout):
    while len(nodes) > 1:
        nodes = [sha(*nodes[k : k + fanout]) for k in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_plain_trees_and_shows_changes(spark, monkeypatch, fanout):
    monkeypatch.setattr(merkle, "SUBTREE", 9)  # so that small groups already take several layers
    rows = [(k, lang, f"text {k}", "mine") for k, lang in enumerate(["en"] * 70 + [None] * 5 + ["de"] + ["é"] * 3)]
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "id long, lang string, text string, proof string")
    leaves = docs.withColumn("leaf", merkle.digest(F.col("id"), F.col("lang"), F.col("text")))
    found = merkle.manifest(leaves, "leaf", "lang", "id", fanout)
    assert found.columns == ["id", "lang", "text", "leaf", "subroot", "root", "proof"]
    folded = merkle.folded(F.when(F.col("id") % 7 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf")), F.col("proof"))
    found = found.withColumn("folded", folded).collect()

    def leaf(row):
        return sha(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:3]))

    roots = {lang: plain_root([leaf(row) for row in rows if row[1] == lang], fanout) for lang in (None, "de", "en", "é")}
    assert len(found) == len(rows) and {row.root for row in found} == {plain_root(list(roots.values()), fanout)}
    assert all(row.leaf == leaf(row) and row.subroot == roots[row.lang] for row in found)
    assert all((row.folded == row.root) == (row.id % 7 != 0) for row in found)


def test_manifest_of_odd_and_empty_tables(spark):
    rows = [(None, "x", "same"), (None, "x", "same"), (1, None, None), (2, "x", "same")]
    leaves = spark.createDataFrame(rows, "id long, lang string, leaf string")
    found = merkle.manifest(leaves, "leaf", "lang", "id").collect()
    assert len(found) == 3 and {(row.subroot, row.root) for row in found} == {(plain_root(["same"] * 3, 2),) * 2}
    assert merkle.manifest(leaves.limit(0), "leaf", "lang", "id").count() == 0


def test_moving_text_between_columns_changes_the_digest(spark):
    row = spark.range(1).select(merkle.digest(F.lit("ab"), F.lit("c")), merkle.digest(F.lit("a"), F.lit("bc")), merkle.digest(F.lit(None), F.lit("-"))).first()
    assert len(set(row)) == 3 and row[2] == sha("-", "1:-")


# ------------------------------------------------------ nearest neighbours

@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_by_single_steps(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes, indexing="ij"), -1).reshape(-1, axes)
    keys = hilbert.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def plain_neighbours(rows, queries, k):
    for own, vector in rows:
        if own in queries:
            others = sorted((float(np.sqrt(((np.array(vector) - np.array(other)) ** 2).sum())), id) for id, other in rows if id != own)
            yield from ((own, rank + 1, id, distance) for rank, (distance, id) in enumerate(others[:k]))


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(3)
    rows = [(k, [float(x) for x in rng.integers(0, 3, 4) + 1]) for k in range(150)] + [(1000 + k, [9.0, 9.0, 9.0, 9.0]) for k in range(60)]
    odd = [(None, [1.0] * 4), (200, None), (300, [0.0] * 4), (400, [1.0, None, 1.0, 1.0]), (500, [float("nan")] * 4), (600, [float("inf")] * 4),
           (700, []), (800, [1.0, 2.0]), rows[0]]
    table = spark.createDataFrame([(*row, "clash") for row in rows + odd], "id long, vector array<double>, score string")
    found = hilbert.nearest_neighbours(table, "id", "vector", F.col("id") % 10 == 0, k=5, curves=2)
    assert found.columns == ["query_id", "rank", "neighbour_id", "score"]
    got = sorted(tuple(row) for row in found.collect())
    expected = sorted(plain_neighbours(rows, {id for id, _ in rows if id % 10 == 0}, 5))
    assert [row[:3] for row in got] == [row[:3] for row in expected] and np.allclose([row[3] for row in got], [row[3] for row in expected])
    assert hilbert.nearest_neighbours(table.limit(0), "id", "vector", F.lit(True), curves=1).count() == 0


def test_curves_find_most_neighbours_in_small_windows(spark, monkeypatch):
    monkeypatch.setattr(hilbert, "BLOCK", 64)
    rng = np.random.default_rng(4)
    rows = [(k, [float(x) for x in rng.normal(size=3)]) for k in range(2000)]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = {tuple(row)[:1] + (row.neighbour_id,) for row in
             hilbert.nearest_neighbours(table, "id", "vector", F.col("id") % 40 == 0, k=10, curves=4, share=0.05).collect()}
    true = {(query, id) for query, _, id, _ in plain_neighbours(rows, set(range(0, 2000, 40)), 10)}
    assert len(found) == len(true) and len(found & true) >= 0.9 * len(true)


# ------------------------------------------------------- spelling variants

def one_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    return a != b and (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
                       or len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a))))


@pytest.mark.parametrize("longest_list", [3, 2000])
def test_similar_words_equal_all_pairs(spark, monkeypatch, longest_list):
    monkeypatch.setattr(spelling, "LIST", longest_list)
    monkeypatch.setattr(spelling, "SCAN", 100)
    rng = random.Random(5)
    words = {"".join(rng.choice("abé𠀀") for _ in range(rng.randrange(1, 8))) for _ in range(400)} | {"x" * 5000 + "a", "x" * 5000, "x" * 5001}
    counts = {word: rng.randrange(1, 200) for word in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    pairs = Counter((row.word, row.near) for row in spelling.similar_words(table).collect())
    assert pairs == Counter((a, b) for a in counts for b in counts if one_apart(a, b))
    for row in spelling.spelling_variants(table).collect():
        near = [b for b in counts if one_apart(row.word, b)]
        form = min(near, key=lambda word: (-counts[word], word), default=None)
        form = form if form and counts[form] >= 5 * row.n else None
        assert (row.n_near, row.form, row.form_n) == (len(near), form, counts.get(form))
        assert (row.root == row.word) == (form is None)


def test_forms_lead_to_the_last_one(spark):
    table = spark.createDataFrame([("a" * (k + 1), 5**k) for k in range(9)], "word string, n long")
    found = {row.word: row for row in spelling.spelling_variants(table).collect()}
    assert all(row.root == "a" * 9 for row in found.values()) and found["a"].form == "aa" and found["a" * 9].form is None
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_counted_words(spark):
    texts = spark.createDataFrame([("Straße straße, ÉCOLE École; ab",), (None,), ("",), ("straße " * 20_000,)], "text string")
    found = {row.word: row.n for row in spelling.count_words(texts, "text", least_length=3, least_count=1).collect()}
    assert found == {"straße": 20_002, "École": 2}  # other capitals than A-Z stay

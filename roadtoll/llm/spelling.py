"""Spelling variants: words of a corpus that differ by one character, and the form each most likely stands for.

The vocabulary is scanned in sorted order with the rows of an edit matrix.
Words that share their first characters share those rows, so a whole range of
words is followed at once and given up as soon as its common prefix is more
than one edit away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.storage import stored

# A longer sorted list of words with a common key is cut into shorter ones.
LIST = 2000
# Words that are scanned together.
SCAN = 50_000


def count_words(texts: DataFrame, text: str, pattern: str = r"[A-Za-zÀ-ÿ]+", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts; only A-Z are lower-cased.  Null texts have no words."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate(text, capitals, capitals.lower()), F.lit(pattern), F.lit(0))
    return (texts.select(F.explode(runs).alias("word")).where(F.length("word") >= least_length)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def _outside(low: Column, high: Column) -> Column:
    """Hash of what a word must share with another one: all before ``low`` and all from ``high`` on, in the longer word's count."""
    size = F.length("word")
    return F.xxhash64("longer", low, high, F.substring("word", F.lit(1), low), F.substring("word", high - F.col("longer") + size + 1, F.col("longer")))


def _lists(words: DataFrame) -> DataFrame:
    """Words in lists of which every two similar words share exactly one.

    ``longer`` is the length of the longer word of a pair.  Two words one edit
    apart agree in all characters outside some part of the longer one.  Lists
    start with the halves as such parts; while a list is too long, its part is
    halved again, down to a single character if need be.
    """
    lists = (words.select("*", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer"))
             .select("*", F.inline(F.array(F.struct(F.lit(0).alias("low"), F.expr("longer div 2").alias("high")),
                                           F.struct(F.expr("longer div 2").alias("low"), F.col("longer").alias("high")))))
             .withColumn("list", _outside(F.col("low"), F.col("high"))))
    done = []
    while True:
        lists = stored(lists)
        sizes = lists.groupBy("list").agg(F.count("*").alias("size"), F.max(F.col("high") - F.col("low")).alias("part")).where("size > 1")
        sizes = stored(sizes.withColumn("long", (F.col("size") > LIST) & (F.col("part") > 1)))
        done.append(lists.join(sizes.where("not long").select("list"), "list"))
        long = sizes.where("long").select("list")
        if long.isEmpty():
            break
        middle = F.expr("(low + high) div 2")
        lists = (lists.join(long, "list").drop("list").withColumn("middle", middle)
                 .select(*words.columns, "longer", F.inline(F.array(F.struct("low", F.col("middle").alias("high")), F.struct(F.col("middle").alias("low"), "high"))))
                 .withColumn("list", _outside(F.col("low"), F.col("high"))))
    every = done[0]
    for more in done[1:]:
        every = every.unionByName(more)
    return every


def _scan(lists: np.ndarray, parts: pa.Array, longer: np.ndarray, doubled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word, similar word of the same length or one less) in sorted lists, as row numbers.

    ``parts`` are the characters in which the words of a list may differ and
    ``longer`` marks the words to find partners for.  A state is such a word, a
    range of rows that agree in their first characters, and the two cells of
    the edit matrix that one edit can reach: as many characters of the word
    as of the range, or one more.  ``doubled`` marks words whose part ends in the
    character that follows it: another list has the pair if that one is deleted.
    """
    size = np.asarray(pa.compute.utf8_length(parts), np.int64)
    codes = np.frombuffer("".join(parts.to_pylist()).encode("utf-32-le", "surrogatepass"), np.int32)
    offset = np.cumsum(size) - size

    def character(rows: np.ndarray, at: int) -> np.ndarray:
        found = np.full(len(rows), -1, np.int32)
        has = size[rows] > at
        found[has] = codes[offset[rows[has]] + at]
        return found

    every = np.arange(len(lists))
    fresh = np.ones(len(lists), bool)  # rows that begin a range
    fresh[1:] = lists[1:] != lists[:-1]
    starts = np.append(np.flatnonzero(fresh), len(lists))
    word = np.flatnonzero(longer)
    own = np.searchsorted(starts, word, "right")
    low, high, equal, ahead = starts[own - 1], starts[own], np.zeros(len(word), np.int8), np.ones(len(word), np.int8)
    found = []
    at = 0
    while len(word):
        ended = size[low] == at
        hit = ended & np.where(size[word] == at, equal == 1, (size[word] == at + 1) & (ahead == 1) & ~((equal == 0) & doubled[word]))
        found.append((word[hit], low[hit]))
        low = low + ended
        column = character(every, at)
        fresh[1:] |= column[1:] != column[:-1]
        starts = np.append(np.flatnonzero(fresh), len(lists))
        first = np.searchsorted(starts, low)
        branches = np.maximum(np.searchsorted(starts, high) - first, 0)
        parent = np.repeat(np.arange(len(word)), branches)
        branch = first[parent] + np.arange(len(parent)) - (np.cumsum(branches) - branches)[parent]
        word, low, high = word[parent], starts[branch], starts[branch + 1]
        next_character = character(low, at)
        equal = equal[parent] + (character(word, at) != next_character)
        ahead = np.minimum(ahead[parent] + (character(word, at + 1) != next_character), equal + 1)
        near = np.minimum(equal, ahead) <= 1
        word, low, high, equal, ahead = word[near], low[near], high[near], equal[near], ahead[near]
        at += 1
    return tuple(np.concatenate(side) if found else np.zeros(0, np.int64) for side in (zip(*found) if found else ((), ())))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similar words, each as the other's partner, from rows sorted by list; only whole lists are scanned."""
    held = []

    def scanned(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        lists, longer, doubled = (rows[name].to_numpy() for name in ("list", "asks", "doubled"))
        left, right = _scan(lists, rows["part"].combine_chunks() if rows.num_rows else pa.array([], pa.string()), longer, doubled)
        back = ~longer[right]  # words as long find this one themselves
        one, other = np.concatenate([left, right[back]]), np.concatenate([right, left[back]])
        return pa.table({"word": rows["word"].take(one), "near": rows["word"].take(other), "near_n": rows["n"].take(other)})

    for batch in batches:
        held.append(batch)
        if sum(part.num_rows for part in held) >= SCAN:
            rows = pa.Table.from_batches(held)
            lists = rows["list"].to_numpy()
            whole = int(np.searchsorted(lists, lists[-1]))  # the last list may go on
            yield from scanned(rows.slice(0, whole)).to_batches()
            held = rows.slice(whole).to_batches()
    if held:
        yield from scanned(pa.Table.from_batches(held)).to_batches()


def similar_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two of ``words`` (word, n) that one inserted, deleted or replaced character tells apart."""
    end = F.col("high") - F.col("longer") + F.length("word")
    rows = _lists(words).select(
        "list", F.substring("word", F.col("low") + 1, end - F.col("low")).alias("part"), "word", "n", (F.length("word") == F.col("longer")).alias("asks"),
        ((F.col("high") < F.col("longer")) & (F.substring("word", F.col("high"), F.lit(1)) == F.substring("word", F.col("high") + 1, F.lit(1)))).alias("doubled"))
    pairs = rows.repartition("list").sortWithinPartitions("list", "part").mapInArrow(_pairs, "word string, near string, near_n bigint")
    # Lists are known by a hash, so two may be taken for one: the distance itself decides.
    return pairs.where(F.levenshtein("word", "near", 1) == 1)


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """``words`` (word, n) with the form each one most likely stands for.

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent of
    them (ties: the first in code-point order) if it occurs at least ``times`` as
    often as the word, else null; ``form_n`` is its frequency.  ``root`` is where
    the forms of forms end: the word itself if it has none.  Words are distinct;
    an empty table gives no rows.
    """
    words = stored(words.select("word", "n"))
    near = similar_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    often = -F.col("best.order") >= times * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, -F.col("best.order")).alias("form_n")))
    # Forms grow at least ``times`` as frequent with each step, so a few doublings reach the end of every chain.
    steps = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        steps = stored(steps)
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(further, "root", "left_semi").isEmpty():
            break
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

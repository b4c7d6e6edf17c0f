"""Benchmark decontamination by greedy string tiling.

A test passage leaks into a document when enough of its words are covered by
*tiles*: non-overlapping runs of words that both texts share, the longest
marked first.  Tiles may come in any order, so a passage whose sentences were
reordered is found like a verbatim one.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.words import Words, mixed, runs, slices, split_words
from roadtoll.storage import stored

_ODD = np.uint64(0x9E3779B97F4A7C15)

LEAKS = "array<struct<item_id: bigint, coverage: double, tiles: array<struct<doc_word: bigint, item_word: bigint, words: bigint>>>>"
_LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.list_(
    pa.struct([("doc_word", pa.int64()), ("item_word", pa.int64()), ("words", pa.int64())])))]))


def _windows(words: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` free words and where they start, by doubling shorter runs."""
    hashes, size = words, 1
    parts = []  # runs of 1, 2, 4, ... words, of which the binary digits of the length name those to join
    while True:
        if length & size:
            parts.append((size, hashes))
        if 2 * size > length:
            break
        hashes, size = mixed(hashes[:-size] * _ODD + hashes[size:]), 2 * size
    count, total, at = len(words) - length + 1, None, 0
    for size, hashes in parts:
        piece = hashes[at : at + count]
        total, at = piece if total is None else mixed(total * _ODD + piece), at + size
    gaps = np.append(0, np.cumsum(~free))
    start = np.flatnonzero(gaps[length:] == gaps[:-length])
    return total[start], start


def greedy_tiles(a: np.ndarray, b: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Tiles ``(first word in a, first word in b, length)`` of two texts, given as the hashes of their words.

    The longest run of at least ``least`` unmarked words that both texts have
    becomes a tile and marks them, until there is none.  Its length is found by
    halving, with the hashes of all runs of one length compared at once
    (Karp-Rabin), so a word that both texts repeat thousands of times takes no
    longer than any other.  Ties go to the earlier words of b, then of a.
    """
    free_a, free_b, tiles, high = np.ones(len(a), bool), np.ones(len(b), bool), [], min(len(a), len(b))
    while high >= least:
        low = least - 1
        while low < high:
            middle = (low + high + 1) // 2
            if np.isin(_windows(b, free_b, middle)[0], _windows(a, free_a, middle)[0]).any():
                low = middle
            else:
                high = middle - 1
        if high < least:
            break
        runs_a, runs_b = _windows(a, free_a, high), _windows(b, free_b, high)
        in_a, in_b = np.isin(runs_a[0], runs_b[0]), np.isin(runs_b[0], runs_a[0])
        places = defaultdict(deque)
        for run, at in zip(runs_a[0][in_a].tolist(), runs_a[1][in_a].tolist()):
            places[run].append(at)
        for run, to in zip(runs_b[0][in_b].tolist(), runs_b[1][in_b].tolist()):
            # Runs were free when this length began, so only tiles as long can overlap them: at one of their ends.
            if not (free_b[to] and free_b[to + high - 1]):
                continue
            mine = places[run]
            while mine and not (free_a[mine[0]] and free_a[mine[0] + high - 1]):
                mine.popleft()
            if mine:
                at = mine.popleft()
                tiles.append((at, to, high))
                free_a[at : at + high] = free_b[to : to + high] = False
        high -= 1
    return tiles


class PassageIndex:
    """The runs of ``least`` words in some test passages, sorted by hash; shorter passages are a run of their own."""

    def __init__(self, items: list[tuple[int, str]], least: int, shortest: int):
        words, _ = split_words(pa.array([text for _, text in items], pa.string()))
        self.first = np.searchsorted(words.doc, np.arange(len(items) + 1))
        self.least, self.ids, self.sizes, self.words = least, [i for i, _ in items], np.diff(self.first), words.hash
        self.runs = {}
        for length in {least} | {int(size) for size in self.sizes if max(shortest, 1) <= size < least}:
            hashes, at = runs(words, length)
            mine = np.ones(len(at), bool) if length == least else self.sizes[words.doc[at]] == length
            order = np.argsort(hashes[mine], kind="stable")
            hashes, at = hashes[mine][order], at[mine][order]
            # Most words of a corpus are in no passage: one look at this table of hash tops turns them away.
            tops = np.zeros(1 << 20, bool)
            tops[hashes >> np.uint64(44)] = True
            self.runs[length] = hashes, at, words.doc[at], tops

    def _candidates(self, words: Words, length: int, coverage: float) -> Iterator[tuple[int, int, np.ndarray]]:
        """Documents and passages of which shared runs could cover enough, with the document's words in such runs."""
        hashes, at, item, tops = self.runs[length]
        found, where = runs(words, length)
        hit = tops[found >> np.uint64(44)]
        found, where = found[hit], where[hit]
        hit = hashes[np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)] == found if len(hashes) else np.zeros(len(found), bool)
        found, where = found[hit], where[hit]
        docs = words.doc[where]
        edges = np.append(np.flatnonzero(np.append(True, docs[1:] != docs[:-1])[: len(docs)]), len(docs))
        for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
            mine = np.unique(found[low:high])
            first, counts = np.searchsorted(hashes, mine), np.searchsorted(hashes, mine, "right") - np.searchsorted(hashes, mine)
            row = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())  # each run of the passages once
            order = np.lexsort((at[row], item[row]))
            row = row[order]
            starts = np.flatnonzero(np.append(True, item[row][1:] != item[row][:-1]))
            reach = np.minimum(np.diff(np.append(at[row], at[row][-1] + length)), length)
            reach[np.append(starts[1:], len(row)) - 1] = length
            enough = np.add.reduceat(reach, starts) >= coverage * self.sizes[item[row][starts]]
            for k in np.flatnonzero(enough).tolist():
                own = hashes[row[starts[k] : starts[k + 1] if k + 1 < len(starts) else len(row)]]
                shared = where[low:high][np.isin(found[low:high], own)]
                yield int(docs[low]), int(item[row[starts[k]]]), np.unique(shared[:, None] + np.arange(length))

    def leaks(self, texts: pa.Array, coverage: float) -> list[list[dict]]:
        """For each text the passages of which tiles cover at least the share ``coverage``."""
        words, _ = split_words(texts)
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        begin = np.searchsorted(words.doc, np.arange(len(texts)))
        for length in sorted(self.runs):
            for doc, item, at in self._candidates(words, length, coverage):
                # Where words between are left out, one stands in for them that no passage has.
                gap = np.flatnonzero(np.diff(at) > 1) + 1
                own, at = np.insert(words.hash[at], gap, 0), np.insert(at, gap, -1)
                tiles = greedy_tiles(own, self.words[self.first[item] : self.first[item + 1]], length)
                share = sum(length for *_, length in tiles) / int(self.sizes[item])
                if share >= coverage:
                    out[doc].append({"item_id": self.ids[item], "coverage": share, "tiles": sorted(
                        ({"doc_word": int(at[a] - begin[doc]), "item_word": b, "words": size} for a, b, size in tiles), key=lambda tile: tile["doc_word"])})
        return out


def _search(index: Broadcast, coverage: float):
    @F.arrow_udf(LEAKS)
    def leaks(texts: pa.Array) -> pa.Array:
        return pa.array([row for part in slices(texts) for row in index.value.leaks(part, coverage)], _LEAKS)

    return leaks


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, least: int = 5, coverage: float = 0.8, shortest: int = 1,
               block_chars: int = 50_000_000) -> DataFrame:
    """Add column ``leaks`` to ``docs``: the passages of ``benchmark`` (item_id, text) that each text holds.

    Every whole text is searched for every passage, where each character of a
    script without spaces is a word; a null text holds none.  Tiles have at
    least ``least`` words.  A passage with fewer words than that leaks where all of
    them stand in a row; such phrases are often mere chance, so passages under
    ``shortest`` words can be left out.  An existing column ``leaks`` is replaced.

    Only an index of the passages travels to the tasks, in blocks of
    ``block_chars`` characters.  Documents are neither shuffled nor joined, but
    stored after each block except the last, whose index then leaves the
    memory, so a benchmark of any size takes no more than one block.
    """
    passages = benchmark.where("text IS NOT NULL").select("item_id", "text", F.length("text").alias("n"))
    blocks = int((passages.agg(F.sum("n")).first()[0] or 0) // block_chars) + 1
    docs = docs.withColumn("leaks", F.array().cast(LEAKS))
    for block in range(blocks):
        # A block may be a little larger than block_chars: passages fall into blocks by hash.
        mine = passages.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = [(row.item_id, row.text) for row in mine.orderBy("item_id", "text").collect()]
        if not items:
            continue
        index = docs.sparkSession.sparkContext.broadcast(PassageIndex(items, least, shortest))
        docs = docs.withColumn("leaks", F.concat("leaks", _search(index, coverage)(F.col("text"))))
        if block < blocks - 1:
            docs = stored(docs)
            index.destroy()
    return docs

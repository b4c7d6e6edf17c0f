"""Removal of passages that an earlier document already holds, exact to the byte.

A suffix array with common-prefix lengths, scanned with a stack, gives the
tree of its prefix intervals: for each, all suffixes that begin alike.  Where
these follow different bytes, the common text cannot be extended to the left:
it is a maximal repeat, with all of its occurrences.

No suffix array of the whole corpus is built.  Every window of ``least`` bytes
is represented by the *anchor* in it, its 16 bytes with the smallest hash.
Equal windows have equal anchors at equal places, so the array needs just the
suffixes that start with an anchor, and only the surroundings of anchors that
two documents share are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.llm.words import PIECE, mixed, slices, text_bytes
from roadtoll.storage import stored

GRAM = 16
# Parts of the anchors that are compared one after another, so that the bytes around only one of them lie on disk.
PARTS = 2
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _extreme(values: np.ndarray, width: int, pick) -> np.ndarray:
    """Sliding minimum or maximum of ``width`` values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = pick(values[:-step], values[step:])
        reach += step
    return values


def anchors(texts: pa.Array, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, byte offset in the whole batch, and text number of each anchor in ``texts``."""
    found, offsets, at = [], text_bytes(texts)[1], 0
    for part in slices(texts, PIECE):  # so that the arrays of a step stay in the processor's cache
        values, where, doc = _anchors(part, least)
        found.append((values, where + offsets[at], doc + at))
        at += len(part)
    return tuple(map(np.concatenate, zip(*found))) if found else _anchors(texts, least)


def _anchors(texts: pa.Array, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    none = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(data) < least:
        return none
    grams, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < GRAM:
        grams = grams[:-size] * np.uint64(pow(int(_ODD), size, 1 << 64)) + grams[size:]
        size *= 2
    grams = mixed(grams) | np.uint64(1)
    width = least - GRAM + 1
    lowest = _extreme(grams, width, np.minimum)
    doc = np.repeat(np.arange(len(texts)), np.diff(offsets))
    lowest[doc[: len(lowest)] != doc[least - 1 :]] = 0  # windows that span two texts
    around = np.concatenate([np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero(_extreme(around, width, np.maximum) == grams)
    return grams[at], at, doc[at]


def prefix_intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """All intervals ``(length, first, end)`` of sorted strings that share a prefix, inner ones first.

    ``common`` holds the common-prefix length of each string and the next.
    """
    stack: list[tuple[int, int]] = []
    for at, length in enumerate([*common, 0]):
        first = at
        while stack and stack[-1][0] > length:
            deep, first = stack.pop()
            yield deep, first, at + 1
        if length and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def _order(rows: np.ndarray) -> np.ndarray:
    rows = np.ascontiguousarray(rows)
    return np.argsort(rows.view(f"S{rows.shape[1]}").ravel(), kind="stable")


def _common(rows: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row and the next; a row ends at its first 0."""
    differ = rows[1:] != rows[:-1]
    sizes = np.count_nonzero(rows, axis=1)
    return np.minimum(np.where(differ.any(1), differ.argmax(1), rows.shape[1]), np.minimum(sizes[1:], sizes[:-1]))


def maximal_repeats(before: np.ndarray, after: np.ndarray, least: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Maximal repeats of ``least`` bytes or more around some places: ``(bytes before, bytes after, places)``.

    Row i of ``after`` holds the bytes from place i on, row i of ``before``
    those before it, nearest first; 0 stands for the edge of the text.  The
    places of a repeat are all that have it.
    """
    order = _order(after)
    before, after = before[order], after[order]
    common, beside = _common(after), _common(before)
    common[common < least - before.shape[1]] = 0
    for right, low, high in prefix_intervals(common.tolist()):
        if high - low == 2:
            if beside[low] + right >= least:
                yield int(beside[low]), right, order[low:high]
            continue
        inside = low + _order(before[low:high])
        shared = _common(before[inside])
        # One more than the length, as nothing at all may be enough on this side.
        for left, first, end in prefix_intervals(np.where(shared + right >= least, shared + 1, 0).tolist()):
            places = inside[first:end]
            if common[places.min() : places.max()].min() == right:  # else all of them share more to the right
                yield left - 1, right, order[places]


def _digest(rows: np.ndarray) -> np.ndarray:
    """A hash of each row of bytes."""
    words = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    words[:, : rows.shape[1]] = rows
    words = words.view(np.uint64)
    return mixed(mixed(words + np.arange(1, words.shape[1] + 1, dtype=np.uint64) * _ODD).sum(axis=1))


def _around(data: np.ndarray, first: np.ndarray, end: np.ndarray, where: np.ndarray, before: int, after: int) -> np.ndarray:
    """The bytes from ``before`` ahead of each place to ``after`` behind it; 0 beyond its text, which runs from first to end."""
    # UTF-8 has no byte 255, so adding 1 leaves 0 free for the edge.
    padded = np.concatenate([np.zeros(before, np.uint8), data + np.uint8(1), np.zeros(after, np.uint8)])
    around = np.lib.stride_tricks.sliding_window_view(padded, before + after)[where]
    edge = np.flatnonzero((where - first < before) | (end - where < after))
    reach = where[edge, None] + np.arange(-before, after)
    around[edge] *= (reach >= first[edge, None]) & (reach < end[edge, None])
    return around


def _asked(least: int):
    """Anchors of each document, with the number of their places.  ``key`` brings those of different tasks together.

    A task sends one document for each anchor under the anchor itself, without naming it twice.  That the others
    share it is known already; they go under keys of their own, so a passage found everywhere makes no large group.
    """

    def run(batches):
        for batch in batches:
            ids, at = batch.column("doc_id").to_numpy(), 0
            for part in slices(batch.column("text")):
                found, _, doc = anchors(part, least)
                doc_id = ids[at : at + len(part)][doc]
                at += len(part)
                order = np.lexsort((doc_id, found))
                found, doc_id = found[order], doc_id[order]
                again = found[1:] == found[:-1]
                once = np.append(True, ~(again & (doc_id[1:] == doc_id[:-1])))[: len(found)]
                places = np.diff(np.append(np.flatnonzero(once), len(found)))
                found, doc_id = found[once], doc_id[once]
                first = np.append(True, found[1:] != found[:-1])[: len(found)]
                shared = ~first
                shared[:-1] |= ~first[1:]
                key = np.where(first, found, mixed(found ^ (doc_id.astype(np.uint64) * _ODD)))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(found.view(np.int64), mask=first), pa.array(doc_id),
                                                  pa.array(places), pa.array(shared)], ["key", "anchor", "doc_id", "places", "shared"])

    return run


_PLACES = "key long, doc_id long, text_id long, starts array<long>, size long, around binary"
_RANGES = "doc_id long, text_id long, start long, size long"


def _joined(doc_id: np.ndarray, text_id: np.ndarray, start: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
    """The same ranges of bytes, with those of one text that overlap or touch made one."""
    order = np.lexsort((start, text_id, doc_id))
    doc_id, text_id, start, size = doc_id[order], text_id[order], start[order], size[order]
    if not len(order):
        return [doc_id, text_id, start, size]
    text = np.cumsum(np.append(False, (doc_id[1:] != doc_id[:-1]) | (text_id[1:] != text_id[:-1]))) << 40  # no text has 2^40 bytes
    reach = np.maximum.accumulate(text + start + size)
    first = np.flatnonzero(np.append(True, (text + start)[1:] > reach[:-1]))
    return [doc_id[first], text_id[first], start[first], reach[np.append(first[1:], len(order)) - 1] - text[first] - start[first]]


def _sent(key: np.ndarray, doc_id: np.ndarray, text_id: np.ndarray, start: np.ndarray, around: np.ndarray, before: int) -> pa.RecordBatch:
    """Rows for the places ``start`` of some anchors.

    The bytes around them are sent once, for the first document that has them.  All
    its later holders repeat them for certain, which needs no more than the range.
    """
    order = np.lexsort((start, text_id, doc_id, key ^ _digest(around)))
    key, doc_id, text_id, start, around = key[order], doc_id[order], text_id[order], start[order], around[order]
    new = np.append(True, (key[1:] != key[:-1]) | (around[1:] != around[:-1]).any(1))[: len(order)]
    lead = doc_id[np.flatnonzero(new)][np.cumsum(new) - 1]
    late = doc_id > lead
    left, size = np.count_nonzero(around[late, :before], axis=1), np.count_nonzero(around[late], axis=1)
    ranges = _joined(doc_id[late], text_id[late], start[late] - left, size)
    new[1:] |= text_id[1:] != text_id[:-1]
    first = np.flatnonzero(new[~late])
    key, doc_id, text_id, start, around = (values[~late] for values in (key, doc_id, text_id, start, around))
    alone, some = len(ranges[0]), len(first)
    lists = np.concatenate([np.arange(alone), alone + first, [alone + len(start)]]).astype(np.int32)
    spread = mixed(ranges[0].astype(np.uint64) * _ODD + ranges[2].astype(np.uint64))
    rows = np.ascontiguousarray(around[first])
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([spread, key[first]]).view(np.int64)), pa.array(np.concatenate([ranges[0], doc_id[first]])),
        pa.array(np.concatenate([ranges[1], text_id[first]])), pa.ListArray.from_arrays(pa.array(lists), pa.array(np.concatenate([ranges[2], start]))),
        pa.array(np.concatenate([ranges[3], np.zeros(some, np.int64)])),
        pa.array([None] * alone + rows.view(f"V{rows.shape[1]}").ravel().tolist(), pa.binary())],
        ["key", "doc_id", "text_id", "starts", "size", "around"])


def _surroundings(least: int):
    """The places of each document's shared anchors, and the bytes that a window with the anchor can reach."""
    before = least - GRAM

    def run(batches):
        for batch in batches:
            ids, texts, lists, at = batch.column("doc_id").to_numpy(), batch.column("text_id").to_numpy(), batch.column("anchors"), 0
            for part in slices(batch.column("text")):
                mine = lists.slice(at, len(part))
                wanted = np.repeat(np.arange(len(part)), mine.value_lengths().to_numpy()).astype(np.uint64) * _ODD
                wanted = wanted ^ mine.flatten().to_numpy().view(np.uint64)
                found, where, doc = anchors(part, least)
                hit = np.isin((doc.astype(np.uint64) * _ODD) ^ found, wanted)
                found, where, doc = found[hit], where[hit], doc[hit]
                data, offsets = text_bytes(part)
                for low in range(0, len(found), 1 << 16):
                    some = slice(low, low + (1 << 16))
                    first, end = offsets[doc[some]], offsets[doc[some] + 1]
                    around = _around(data, first, end, where[some], before, least)
                    yield _sent(found[some], ids[at + doc[some]], texts[at + doc[some]], where[some] - first, around, before)
                at += len(part)

    return run


def _bytes(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _windows(least: int):
    """Split the surroundings of anchors marked ``frequent`` into their single windows, each under a key of its own.

    Windows that many documents share are then alike, and each batch sends them once.
    """
    before = least - GRAM

    def run(batches):
        for batch in batches:
            frequent = batch["frequent"].is_valid().to_numpy(False) & batch["around"].is_valid().to_numpy(False)
            batch = batch.drop_columns("frequent")
            yield batch.filter(pa.array(~frequent))
            batch = batch.filter(pa.array(frequent))
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                around, places = _bytes(part["around"], before + least), part["starts"].value_lengths().to_numpy()
                columns = [part[name].to_numpy() for name in ("key", "doc_id", "text_id")]
                rows = np.repeat(np.arange(len(part)), places)
                start = part["starts"].flatten().to_numpy()
                found = []
                for left in range(before + 1):
                    window = np.zeros_like(around)
                    window[:, before - left : before - left + least] = around[:, before - left : before - left + least]
                    whole = (np.count_nonzero(window, axis=1) == least)[rows]
                    key = mixed(columns[0].view(np.uint64) ^ _digest(window))
                    found.append([values[rows[whole]] for values in (key, columns[1], columns[2])] + [start[whole], window[rows[whole]]])
                yield _sent(*map(np.concatenate, zip(*found)), before)

    return run


def _reach(doc_id: np.ndarray, around: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes before and after each anchor an earlier document repeats; 0 and 0 for none."""
    before = least - GRAM
    order = _order(around)
    new = np.append(True, (around[order[1:]] != around[order[:-1]]).any(1))
    of = np.empty(len(order), np.int64)
    of[order] = np.cumsum(new) - 1
    lead, rows = np.minimum.reduceat(doc_id[order], np.flatnonzero(new)), around[order[new]]
    left, right = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    for reach_left, reach_right, places in maximal_repeats(rows[:, :before][:, ::-1], rows[:, before:], least):
        late = places[lead[places] > lead[places].min()]
        # All repeats around an anchor overlap there, so together they are one range.
        left[late], right[late] = np.maximum(left[late], reach_left), np.maximum(right[late], reach_right)
    again = doc_id > lead[of]
    return (np.where(again, np.count_nonzero(around[:, :before], axis=1), left[of]),
            np.where(again, np.count_nonzero(around[:, before:], axis=1), right[of]))


def _repeated(least: int, group: int = 20_000):
    """Ranges of bytes that an earlier document has, from rows sorted by key; groups of one key stay whole."""

    def ranges(table: pa.Table) -> pa.RecordBatch:
        alone, asked = table.filter(table["around"].is_null()), table.filter(table["around"].is_valid()).combine_chunks()
        found = [alone[name].to_numpy() for name in ("doc_id", "text_id")] + [alone["starts"].combine_chunks().flatten().to_numpy(), alone["size"].to_numpy()]
        if len(asked):
            doc_id, starts = asked["doc_id"].to_numpy(), asked["starts"].combine_chunks()
            left, right = _reach(doc_id, _bytes(asked["around"], 2 * least - GRAM), least)
            row = np.repeat(np.arange(len(asked)), starts.value_lengths().to_numpy())
            hit = right[row] > 0
            row, start = row[hit], starts.flatten().to_numpy()[hit]
            more = doc_id[row], asked["text_id"].to_numpy()[row], start - left[row], (left + right)[row]
            found = [np.concatenate(pair) for pair in zip(found, more)]
        return pa.RecordBatch.from_arrays([pa.array(values, pa.int64()) for values in _joined(*found)], ["doc_id", "text_id", "start", "size"])

    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= group:
                rows = pa.Table.from_batches(held)
                keys = rows["key"].to_numpy()
                to = int(np.searchsorted(keys, keys[-1], "left"))  # the last key may go on in the next batch
                if to:
                    yield ranges(rows.slice(0, to))
                held = rows.slice(to).to_batches()
        if held:
            yield ranges(pa.Table.from_batches(held))

    return run


def _cut(texts: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
    out = []
    for text, begins, lengths in zip(texts.cast(pa.binary()), starts, sizes):
        data = np.frombuffer(text.as_py() or b"", np.uint8)
        edge = np.zeros(len(data) + 1, np.int64)
        if begins.is_valid:
            begin = np.array(begins.as_py(), np.int64)
            np.add.at(edge, begin, 1)
            np.add.at(edge, begin + np.array(lengths.as_py(), np.int64), -1)
        gone = np.cumsum(edge[:-1]) > 0
        runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
        kept = data[~gone].tobytes()
        out.append({"n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": runs, "kept": kept})
    return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def remove_repeats(docs: DataFrame, *, least: int = 50, frequent: int = 100_000) -> DataFrame:
    """Cut each byte of ``docs`` (doc_id, text) in a run of ``least`` bytes that a document with a smaller doc_id also has.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept (the remaining bytes, which may end within a character).  Repeats are
    judged on the input.  A null text counts as empty.  A row without doc_id
    comes neither before nor after any other, so nothing is cut from it or for
    it; nor do rows with the same doc_id cut each other.  Anchors with more than
    ``frequent`` places are split up, which changes the work but not the result: it bounds the rows that a task
    compares at once, but each of them becomes up to ``least`` rows.
    """
    if least < GRAM:
        raise ValueError(f"least must be {GRAM} or more")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))
    named = texts.where("doc_id IS NOT NULL")
    group = Window.partitionBy("key")
    shared = stored(
        named.select("doc_id", "text").mapInArrow(_asked(least), "key long, anchor long, doc_id long, places long, shared boolean")
             .withColumn("shared", F.col("shared") | (F.min("doc_id").over(group) < F.max("doc_id").over(group))).where("shared")
             .groupBy("doc_id").agg(F.collect_set(F.struct(F.coalesce("anchor", "key").alias("key"), "places")).alias("anchors")))
    many = stored(shared.select(F.inline("anchors")).groupBy("key").agg(F.sum("places").alias("places"))
                        .where(F.col("places") > frequent).select("key", F.lit(True).alias("frequent")))
    found = []
    for part in range(PARTS):
        # Anchors are hashes, whose lowest bit is always 1.
        anchors_here = F.filter("anchors.key", lambda key: F.pmod(F.shiftright(key, 8), F.lit(PARTS)) == part)
        places = (named.join(shared.select("doc_id", anchors_here.alias("anchors")).where(F.size("anchors") > 0).hint("merge"), "doc_id")
                       .select("doc_id", "text_id", "text", "anchors").mapInArrow(_surroundings(least), _PLACES))
        found.append(stored(places.join(many, "key", "left").mapInArrow(_windows(least), _PLACES)
                            .repartition("key").sortWithinPartitions("key").mapInArrow(_repeated(least), _RANGES)))
    ranges = reduce(DataFrame.union, found).groupBy("doc_id", "text_id").agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes"))
    cut = F.arrow_udf(_cut, "struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept: binary>")
    found = texts.join(stored(ranges).hint("merge"), ["doc_id", "text_id"], "left").select("doc_id", cut("text", "starts", "sizes").alias("cut"))
    return found.select("doc_id", "cut.*")

"""Nearest neighbours of vectors along shifted space-filling curves.

Each curve projects the vectors onto a few random directions, shifts them by a
random amount and numbers the cells of that space along a Hilbert curve, so
that rows close in space mostly get places close on the curve.  A query is
compared with the rows around its own place; what one curve separates, another
one brings together.  The best rows of all curves are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.operators.positions import positioned
from roadtoll.storage import stored

# Directions of a projected space, and bits for the place along each; together a key of 63 bits.
DIRECTIONS, BITS = 9, 7
# Vectors from which the extent of the projected spaces is taken.
SAMPLE = 4000
# Successive rows of a curve that are held in memory together, and queries compared with them at once.
BLOCK, QUERIES = 8192, 128


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (a row of whole coordinates below 2**bits) along the Hilbert curve, by Skilling's transform (2004)."""
    axes = cells.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        lower = np.uint64((1 << bit) - 1)
        for axis in axes:
            high = (axis >> np.uint64(bit) & one).astype(bool)
            swapped = np.where(high, np.uint64(0), (axes[0] ^ axis) & lower)
            axes[0] ^= np.where(high, lower, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros(axes.shape[1], np.uint64)
    for bit in range(1, bits):
        flips ^= np.where(axes[-1] >> np.uint64(bit) & one, np.uint64((1 << bit) - 1), np.uint64(0))
    axes ^= flips
    keys = np.zeros(axes.shape[1], np.uint64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << one | axis >> np.uint64(bit) & one
    return keys.astype(np.int64)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)


def _curve_keys(sample: np.ndarray, curves: range, seed: int) -> Callable:
    """Function of a vector column that returns its key on each of ``curves``."""
    planes = []
    for curve in curves:
        random = np.random.default_rng((seed, curve))
        directions = np.linalg.qr(random.normal(size=(sample.shape[1], min(DIRECTIONS, sample.shape[1]))))[0]
        low, high = np.quantile(sample @ directions, (0.001, 0.999), axis=0)
        side = 2 * max((high - low).max(), np.finfo(np.float64).tiny)
        planes.append((directions / side, random.random(len(low)) / 2 - low / side))

    @F.arrow_udf("array<bigint>")
    def keys(vectors: pa.Array) -> pa.Array:
        rows = _matrix(vectors)
        places = [np.clip((rows @ directions + shift) * (1 << BITS), 0, (1 << BITS) - 1) for directions, shift in planes]
        found = np.stack([hilbert_keys(place, BITS) for place in places], axis=1)
        return pa.ListArray.from_arrays(np.arange(0, found.size + 1, len(planes), dtype=np.int32), found.ravel())

    return keys


def _closest(queries: np.ndarray, rows: np.ndarray, names: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the numbers and distances of its ``k`` nearest rows, ties by ``names``."""
    squares = (rows * rows).sum(1)
    for query in (queries[low : low + QUERIES] for low in range(0, len(queries), QUERIES)):
        own = (query * query).sum(1)
        rough = own[:, None] + squares - 2 * query @ rows.T
        # Products lose a few last digits, so rows that close to the limit are measured exactly as well.
        limit = np.partition(rough, min(k, len(rows)) - 1, axis=1)[:, min(k, len(rows)) - 1] + 1e-12 * (own + squares.max())
        for vector, near in zip(query, rough <= limit[:, None]):
            near = np.flatnonzero(near)
            distance = np.sqrt(((rows[near] - vector) ** 2).sum(1))
            best = np.lexsort((names[near], distance))[:k]
            yield near[best], distance[best]


def _compare(k: int) -> Callable:
    """Compare the queries of each block with its rows; a block's rows come first, its queries stream past them."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows = None, []
        for batch in batches:
            marks = np.stack([np.asarray(batch[name]) for name in ("curve", "block", "asks")])
            ends = [*(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(0)) + 1), batch.num_rows]
            start = 0
            for end in ends if batch.num_rows else ():
                part, (*place, asks) = batch.slice(start, end - start), marks[:, start]
                start = end
                if place != block:
                    block, rows = place, []
                vectors, points, names = _matrix(part["vector"]), np.asarray(part["point"]), np.asarray(part["name"])
                if not asks:
                    rows.append((vectors, points, names))
                    continue
                rows = [tuple(np.concatenate(columns) for columns in zip(*rows))]
                (held, held_points, held_names), = rows
                found = list(_closest(vectors, held, held_names, k))
                near = np.concatenate([near for near, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [np.repeat(points, [len(near) for near, _ in found]), held_points[near], held_names[near],
                     np.concatenate([distance for _, distance in found])], ["query", "point", "name", "score"])

    return compare


def _points(rows: DataFrame, k: int) -> DataFrame:
    """One row for each distinct vector: its ``k`` smallest ids, and whether a query has it.  Copies thus cost nothing later."""
    first = Window.partitionBy("vector", "asks").orderBy("id")
    few = rows.groupBy("vector", "id").agg(F.max("asks").alias("asks")).withColumn("place", F.row_number().over(first)).where(F.col("place") <= k)
    return stored(few.groupBy("vector").agg(F.slice(F.sort_array(F.collect_list("id")), 1, k).alias("ids"), F.max("asks").alias("asks"))
                  .select(F.monotonically_increasing_id().alias("point"), F.col("ids")[0].alias("name"), "*"))


def nearest_neighbours(rows: DataFrame, id: str, vector: str, asks: Column, k: int = 10, curves: int = 12, share: float = 0.1,
                       at_once: int = 3, seed: int = 11) -> DataFrame:
    """The ``k`` nearest rows found for each row where ``asks`` is true: query_id, rank (from 1), neighbour_id, score.

    ``score`` is the Euclidean distance; nearest rows come first, ties by
    smaller id.  On each curve a query meets at least the ``share`` of all
    vectors that lie around it, so recall does not fall as a table grows; a
    table of up to 8192 distinct vectors is searched in full.  Vectors with
    clear clusters do with fewer curves and a smaller share.  ``at_once`` curves
    are worked on together, which bounds the disk that copies of the vectors take.

    Rows take no part if their id or vector is null, if the vector is zero or
    holds a null, NaN or infinite component, or if its length differs from the
    most frequent one.  Rows that repeat an id and vector count once; a row
    never finds one with its own id.  No valid rows give no result.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    valid = (rows.select(F.col(id).alias("id"), F.col(vector).alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
             .where(F.col("id").isNotNull() & usable))
    length = valid.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    valid = valid.where(F.size("vector") == (length["length"] if length else 0))
    points = _points(valid, k + 1)
    sample = [row["vector"] for row in points.orderBy(F.xxhash64("vector"), "point").select("vector").limit(SAMPLE).collect()]
    sample = np.array(sample or [[0]], np.float64)
    rounds = []
    for few in batched(range(curves), at_once):
        keys = _curve_keys(sample, few, seed)
        placed = positioned(points.select("point", "name", "vector", "asks", F.posexplode(keys("vector")).alias("curve", "key")), ["curve"], ["key", "name"])
        reach = F.ceil(F.col("size") * share / 2)
        around = F.sequence(F.floor(F.greatest(F.col("position") - reach, F.lit(0)) / BLOCK),
                            F.floor(F.least(F.col("position") + reach, F.col("size") - 1) / BLOCK))
        common = ("curve", "point", "name", "vector")
        blocks = placed.select(*common, F.floor(F.col("position") / BLOCK).alias("block"), F.lit(False).alias("asks")).union(
            placed.where("asks").select(*common, F.explode(around).alias("block"), F.lit(True).alias("asks")))
        rounds.append(stored(blocks.repartition("curve", "block").sortWithinPartitions("curve", "block", "asks")
                             .mapInArrow(_compare(k + 1), "query bigint, point bigint, name bigint, score double")))
    best = Window.partitionBy("query").orderBy("score", "name")
    near = (reduce(DataFrame.union, rounds).groupBy("query", "point", "name").agg(F.min("score").alias("score"))
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
            .join(points.select("point", "ids"), "point")
            .groupBy("query").agg(F.sort_array(F.flatten(F.collect_list(
                F.transform("ids", lambda one: F.struct("score", one.alias("id")))))).alias("near")))
    asked = (valid.where("asks").select("id", "vector").distinct()
             .join(points.where("asks").select("vector", F.col("point").alias("query")), "vector").select("id", "query"))
    others = F.slice(F.filter("near", lambda one: one["id"] != F.col("id")), 1, k)
    return (asked.join(near, "query").select(F.col("id").alias("query_id"), F.posexplode(others).alias("before", "one"))
            .select("query_id", (F.col("before") + 1).alias("rank"), F.col("one.id").alias("neighbour_id"), F.col("one.score").alias("score")))

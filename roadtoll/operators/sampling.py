"""Exact, reproducible sampling, splitting and fold assignment.

Random order comes from ``uniform(seed, tag, key)``, a hash of the row key,
so results do not depend on partitioning.  Exact sizes need a row's rank
within its class.  A window partitioned only by a class label would put a
whole class into one task, so ranks are computed in buckets instead: rows
are bucketed by ``floor(u * B)``, a small table of counts per (class,
bucket) gives each bucket's starting offset, and ``row_number`` runs inside
each (class, bucket).  Because u is uniform, buckets are even, and B grows
with the largest class so that no task ranks more than about
``rows_per_bucket`` rows.  Only class counts reach the Spark driver.

Balanced samples need no ranks for most rows: see ``smallest_draws``.  Their
input is stored once in the shared folder; counts, draws and the result
read from there only the columns and classes they need.  Splits and folds
rank all rows: their input is persisted for the class counts, the result is
checkpointed (reliably, so a lost executor costs a re-read, not a
recomputation) and the cached input is released.  Pass ``materialize=False``
to keep everything lazy instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.functions import columns as C
from roadtoll.operators.joins import BROADCAST_MAX_ROWS
from roadtoll.session import shared_dir
from roadtoll.storage import stored

RANK = "stratum_rank"
ROWS_PER_BUCKET = 1_000_000


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class; the only values that reach the Spark driver."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def _counted(df: DataFrame, label: str, materialize: bool) -> tuple[DataFrame, dict]:
    source = df.persist(StorageLevel.MEMORY_AND_DISK) if materialize else df
    return source, class_counts(source, label)


def _finish(result: DataFrame, source: DataFrame, materialize: bool) -> DataFrame:
    if not materialize:
        return result
    shared_dir(result.sparkSession)
    out = result.checkpoint(eager=True)
    source.unpersist()
    return out


def stratum_rank(df: DataFrame, label: str, u: Column, keys: Sequence[str],
                 counts: dict | None = None, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``stratum_rank``: 1-based rank of each row by (u, keys) within its class.

    Equal to ``row_number() over (partition by label order by u, keys)``
    but computed in balanced buckets (see module notes).  ``keys`` must make
    the order total, or tied rows must be interchangeable.
    """
    counts = counts if counts is not None else class_counts(df, label)
    largest = max(counts.values()) if counts else 0
    buckets = max(1, math.ceil(largest / rows_per_bucket))
    with_u = df.withColumn("__u", u).withColumn(
        "__bucket", F.least(F.floor(F.col("__u") * F.lit(buckets)), F.lit(buckets - 1)).cast("int"))
    sizes = with_u.groupBy(label, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__offset",
        F.sum("__n").over(Window.partitionBy(label).orderBy("__bucket")
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("__n"),
    ).drop("__n")
    order = [F.col("__u")] + [F.col(k).asc_nulls_first() for k in keys]
    within = F.row_number().over(Window.partitionBy(label, "__bucket").orderBy(*order))
    # The offsets table has one row per (class, bucket): its size is known
    # from the class counts, so it is broadcast without a further check.
    small = len(counts) * buckets <= BROADCAST_MAX_ROWS
    ranked = with_u.join(F.broadcast(offsets) if small else offsets, [label, "__bucket"], "left") \
        .withColumn(RANK, F.col("__offset") + within)
    return ranked.drop("__u", "__bucket", "__offset")


def _by_class(label: str, values: dict, default=None) -> Column:
    return C.lookup(label, values, default=F.lit(default) if default is not None else None)


def smallest_draws(df: DataFrame, u: Column, keys: Sequence[str], n: int, ranges: int = 10_000) -> DataFrame:
    """The ``n`` rows with the smallest (u, keys), without sorting or caching the rest.

    Rows are counted per range of ``u`` first, which reads only the columns
    of ``u``.  Ranges below the one that holds the n-th row are kept as they
    are; only the rows of that one range are ranked.
    """
    in_range = F.least(F.floor(u * ranges), F.lit(ranges - 1)).cast("int")
    below = 0
    for last, size in sorted((r[0], r[1]) for r in df.groupBy(in_range).count().collect()):
        if below + size >= n:
            break
        below += size
    else:
        return df
    order = Window.partitionBy("__range").orderBy("__u", *[F.col(k).asc_nulls_first() for k in keys])
    cut = (df.withColumn("__range", in_range).withColumn("__u", u).where(F.col("__range") == last)
           .withColumn(RANK, F.row_number().over(order)).where(F.col(RANK) <= n - below).drop("__range", "__u", RANK))
    return df.where(in_range < last).unionByName(cut)


def downsample_negatives(df: DataFrame, label: str, keys: Sequence[str], seed: int, tag: str = "balance",
                         positive=1, materialize: bool = True) -> DataFrame:
    """All positive rows plus exactly as many negative rows, without replacement.

    Negatives are the ones with the smallest (u(seed, tag, keys), keys).
    Raises if there are fewer negatives than positives.
    """
    df = stored(df) if materialize else df
    counts = class_counts(df, label)
    n_pos = counts.get(positive, 0)
    n_neg = sum(v for k, v in counts.items() if k != positive and k is not None)
    if n_neg < n_pos:
        raise ValueError(f"cannot balance: {n_pos} positive rows but only {n_neg} others")
    negatives = df.where(F.col(label) != F.lit(positive))
    kept = smallest_draws(negatives, C.uniform(seed, tag, *keys), keys, n_pos)
    return df.where(F.col(label) == F.lit(positive)).unionByName(kept)


def balance_groups(df: DataFrame, label: str, keys: Sequence[str], seed: int, tag: str = "balance",
                   classes: Sequence | None = None, materialize: bool = True) -> DataFrame:
    """Every class of ``label`` (nulls dropped) sampled down to the smallest class's size.

    With ``classes`` given, one of them that has no row makes the sample empty.
    """
    df = stored(df) if materialize else df
    counts = class_counts(df.where(F.col(label).isNotNull()), label)
    m = min((counts.get(c, 0) for c in classes or counts), default=0)
    kept = df.limit(0)
    for value in sorted(counts) if m else []:
        kept = kept.unionByName(smallest_draws(df.where(F.col(label) == F.lit(value)), C.uniform(seed, tag, *keys), keys, m))
    return kept


def stratified_split(df: DataFrame, label: str, keys: Sequence[str], seed: int, tag: str = "split",
                     fraction: float = 0.2, held_out: str = "test", kept: str = "train",
                     split_col: str = "split", materialize: bool = True) -> DataFrame:
    """Label ``ceil(fraction * n_c)`` rows of each class ``held_out``, the rest ``kept``.

    The held-out rows are the first by (u(seed, tag, keys), keys) in their class.
    """
    df, counts = _counted(df, label, materialize)
    sizes = {k: math.ceil(fraction * v) for k, v in counts.items() if k is not None}
    ranked = stratum_rank(df, label, C.uniform(seed, tag, *keys), keys, counts=counts)
    limit = _by_class(label, sizes, default=0)
    out = ranked.withColumn(split_col, F.when(F.col(RANK) <= limit, F.lit(held_out)).otherwise(F.lit(kept))).drop(RANK)
    return _finish(out, df, materialize)


def stratified_folds(df: DataFrame, label: str, keys: Sequence[str], seed: int, tag: str = "fold",
                     k: int = 4, fold_col: str = "fold", materialize: bool = True) -> DataFrame:
    """Fold = (rank - 1) mod k, ranking each class by (u(seed, tag, keys), keys)."""
    df, counts = _counted(df, label, materialize)
    ranked = stratum_rank(df, label, C.uniform(seed, tag, *keys), keys, counts=counts)
    out = ranked.withColumn(fold_col, F.pmod(F.col(RANK) - 1, F.lit(k)).cast("int")).drop(RANK)
    return _finish(out, df, materialize)

"""Mixing sources to target weights by Poisson replication.

Each document is repeated a random number of times, Poisson distributed with
the repetition rate that its source needs to reach its target share of the
mixture's text.  The draw inverts the distribution at a number in (0, 1) that
a hash of the document fixes, so no document waits for another and a task
that runs again draws the same.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.storage import stored


def poisson_steps(rate: float | None) -> list[float]:
    """P(count <= n) for n = 0, 1, ... until it is 1 to within double precision."""
    if not rate:
        return [1.0]
    steps, total, n = [], 0.0, 0
    while n <= rate or 1 - total > 1e-15:
        term = math.exp(n * math.log(rate) - rate - math.lgamma(n + 1))
        if n > rate and term < 1e-18:
            break
        total += term
        steps.append(total)
        n += 1
    return steps


def source_rates(docs: DataFrame, weights: DataFrame | None = None, *, flatten: float = 0.5, size: float = 1.0) -> DataFrame:
    """Repetition rate of each source: source, chars, share (target), rate.

    ``weights`` (source, weight) gives the target weights; sources it leaves
    out get none.  Without it a source's weight is its own size to the power
    ``flatten``: 1 keeps the present shares, 0 makes all sources equal.  The
    mixture's expected length is ``size`` times that of ``docs``.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("chars"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("chars", F.lit(flatten)))
    else:
        given = weights.select(F.col("source").alias("to"), F.col("weight").cast("double").alias("weight"))
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("to")), "left").drop("to").fillna(0.0, ["weight"])
    sizes = stored(sizes)
    total = sizes.agg(F.sum("chars").alias("all_chars"), F.sum(F.when(F.col("chars") > 0, F.col("weight"))).alias("all_weight"))
    share = F.coalesce(F.try_divide("weight", "all_weight"), F.lit(0.0))
    return (sizes.join(F.broadcast(total))  # one row
            .select("source", "chars", F.when(F.col("chars") > 0, share).otherwise(0.0).alias("share"),
                    F.coalesce(F.try_divide(F.lit(size) * F.col("all_chars"), "chars"), F.lit(0.0)).alias("full"))
            .select("source", "chars", "share", (F.col("share") * F.col("full")).alias("rate")))


def mix(docs: DataFrame, rates: DataFrame, *, seed: int = 11) -> DataFrame:
    """The shuffled mixture: rows of ``docs``, each as often as drawn, with ``copy`` = 1, 2, ...

    ``rates`` (source, rate) is stored first, so Spark broadcasts it if it is
    small and otherwise splits the hot sources of the join.  A null source is a
    source like any other; sources without a rate, and without text, are left
    out.  Rows that are alike in doc_id and text are repeated equally often.
    Every copy goes to a random place of the whole mixture.
    """
    steps = stored(rates.select(F.col("source").alias("_source"), F.udf(poisson_steps, "array<double>")("rate").alias("_steps")))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11).cast("double") + 0.5) / float(1 << 53)
    drawn = (docs.withColumn("_draw", draw).join(steps, F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("_count", F.size(F.filter("_steps", lambda step: step < F.col("_draw"))))
             .where("_count > 0").drop("_source", "_steps", "_draw"))
    copies = drawn.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_count")))).drop("_count")
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "copy", "text")
    return copies.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")

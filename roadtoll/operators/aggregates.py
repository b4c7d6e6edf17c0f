"""Aggregation operators.

All of them reduce with ``groupBy`` (partial aggregation on the map side,
then one shuffle of the partial results), so a hot key is pre-reduced
before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def long_values(df: DataFrame, cols: Sequence[str], cast: str = "string",
                name: str = "column_name", value: str = "value", ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` into (ids..., column_name, value), values cast to one type."""
    wide = df.select(*ids, *[F.col(c).cast(cast).alias(c) for c in cols])
    return wide.unpivot(list(ids), list(cols), name, value)


def value_counts(df: DataFrame, cols: Sequence[str], cast: str = "string") -> DataFrame:
    """Per column and non-null value: rows and share of the column's non-null rows."""
    counts = (long_values(df, cols, cast).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    total = F.sum("rows").over(Window.partitionBy("column_name"))
    return counts.withColumn("share", F.col("rows") / total)


def inverse_frequency(df: DataFrame, keys: Mapping[str, str], scale: float = 10000.0) -> DataFrame:
    """``scale / rows`` for each non-null value of each key column.

    ``keys`` maps a kind label to a column; output is (kind, value, rows, weight).
    """
    parts = []
    for kind, column in keys.items():
        parts.append(df.where(F.col(column).isNotNull())
                     .groupBy(F.col(column).cast("int").alias("value"))
                     .agg(F.count(F.lit(1)).alias("accidents"))
                     .select(F.lit(kind).alias("kind"), "value", "accidents"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("weight", F.lit(float(scale)) / F.col("accidents"))


def contingency(df: DataFrame, features: Sequence[str], target: str, cast: str = "int") -> DataFrame:
    """Observed (feature value, target value) counts for several features in one pass."""
    pairs = long_values(df, features, cast, name="feature", value="x", ids=[target])
    return (pairs.where(F.col("x").isNotNull() & F.col(target).isNotNull())
            .groupBy("feature", "x", F.col(target).cast(cast).alias("y"))
            .agg(F.count(F.lit(1)).alias("rows")))


def cluster_profile(df: DataFrame, group: str, cols: Sequence[str], exact_median: bool = True) -> DataFrame:
    """Per group and column: mean, median, sample std, min, max and count of non-null values.

    The exact median keeps a count per distinct value of each group, which
    suits codes and counts; pass ``exact_median=False`` for continuous
    measures with many distinct values (``percentile_approx``).
    """
    values = long_values(df, cols, "double", name="column_name", value="v", ids=[group])
    median = F.median("v") if exact_median else F.percentile_approx("v", 0.5, 10000).cast("double")
    return values.groupBy(group, "column_name").agg(
        F.avg("v").alias("mean"),
        median.alias("median"),
        F.stddev_samp("v").alias("std_dev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.count("v").alias("count"),
    )


def compare_distributions(df: DataFrame, cols: Sequence[str], subset) -> DataFrame:
    """Count and percent of each value in the whole table and in a subset.

    ``subset`` is a boolean Column; each percentage is over the non-null rows
    of its own population.  Values absent from the subset get 0.
    """
    values = long_values(df.withColumn("__in", F.coalesce(subset, F.lit(False))), cols, "string", ids=["__in"])
    counts = (values.where(F.col("value").isNotNull()).groupBy("column_name", "value")
              .agg(F.count(F.lit(1)).alias("all_rows"), F.count_if(F.col("__in")).alias("fatal_rows")))
    w = Window.partitionBy("column_name")
    return counts.select(
        "column_name", "value", "all_rows",
        (F.lit(100.0) * F.col("all_rows") / F.sum("all_rows").over(w)).alias("all_pct"),
        "fatal_rows",
        F.coalesce(F.lit(100.0) * F.col("fatal_rows") / F.nullif(F.sum("fatal_rows").over(w), F.lit(0)),
                   F.lit(0.0)).alias("fatal_pct"),
    )

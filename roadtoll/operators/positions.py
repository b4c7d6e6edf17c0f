"""Places of rows in a sorted order, counted without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.storage import stored


def attach(rows: DataFrame, more: DataFrame, keys: dict[str, str]) -> DataFrame:
    """``rows`` with the other columns of ``more`` where the columns named in ``keys`` (of rows: of more) agree, nulls being equal."""
    renamed = more.withColumnsRenamed({key: f"{key}_of_more" for key in keys.values()})
    matches = [F.col(own).eqNullSafe(F.col(f"{key}_of_more")) for own, key in keys.items()]
    return rows.join(renamed, matches).drop(*(f"{key}_of_more" for key in keys.values()))


def positioned(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``position``, from 0 within their ``group`` by ascending ``order``, and ``size``, the rows of the group.

    The whole table is sorted by ranges, so a group of any size spreads over
    many tasks.  Each range is counted once; the counts of earlier ranges then
    say where a range begins.  Nulls come first and form a group of their own.
    The columns ``range`` and ``row`` are used inside and must not be in ``rows``.
    The order of rows equal in all of ``order`` is arbitrary, but fixed once stored.
    """
    keys = [*group, *order]
    laid = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
                  .withColumn("range", F.shiftright("row", 33)))
    earlier = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (laid.groupBy("range", *group).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
              .withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
              .withColumn("size", F.sum("rows").over(Window.partitionBy(*group))))
    return (attach(laid, ranges, {name: name for name in ["range", *group]})
            .select(*rows.columns, (F.col("before") + F.col("row") - F.col("first")).alias("position"), "size"))


def running_total(rows: DataFrame, group: list[str], order: list[str], amount: str) -> DataFrame:
    """``rows`` with ``total``: the sum of ``amount`` over the rows of their ``group`` up to each, by ascending ``order``.

    As in ``positioned``, a group of any size spreads over many tasks, and the
    columns ``range`` and ``row`` must not be in ``rows``.
    """
    keys = [*group, *order]
    laid = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
                  .withColumn("range", F.shiftright("row", 33)))
    earlier = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = laid.groupBy("range", *group).agg(F.sum(amount).alias("sum")).select("range", *group, F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    within = F.sum(amount).over(Window.partitionBy("range", *group).orderBy("row").rowsBetween(Window.unboundedPreceding, 0))
    return (attach(laid.withColumn("within", within), ranges, {name: name for name in ["range", *group]})
            .select(*rows.columns, (F.col("before") + F.col("within")).alias("total")))

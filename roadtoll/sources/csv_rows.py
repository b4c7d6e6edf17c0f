"""Rows of CSV files whose quoted cells may hold line breaks, read by many tasks per file.

A file is read as lines, from any number of places at once.  A quoted cell
that goes on in the next line leaves its line with an odd number of quotes,
and so does the line in which it ends.  Hence the number of such lines up to a
line tells whether it lies within a broken row, and in which one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtoll.storage import stored


def _lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path)


def _odd_quotes() -> Column:
    return (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1


def one_line_each(spark: SparkSession, path: str | list[str]) -> bool:
    """Whether every row is one line that ends in LF, so that Spark's CSV reader may start at any line."""
    blank = (F.col("value") != "") & (F.trim("value") == "")
    return _lines(spark, path).where(_odd_quotes() | F.contains("value", F.lit("\r")) | blank).isEmpty()


def joined_rows(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The text of each row (``value``), and whether it is the ``header`` of its file.

    Lines end in LF, or all in CR LF, as the header does; the latter read as LF,
    also within cells.  Only broken rows are grouped; the lines before
    a line are counted within its part of the file, which is as long as Spark's file splits.
    """
    lines = stored(_lines(spark, path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
                                              F.monotonically_increasing_id().alias("line"), _odd_quotes().cast("int").alias("odd")))
    earlier = Window.partitionBy("file").orderBy("part")
    parts = lines.groupBy("file", "part").agg(F.sum("odd").alias("n"), F.min("line").alias("top"), F.min_by("value", "line").endswith("\r").alias("cr"))
    parts = parts.select("file", "part", (F.sum("n").over(earlier) - F.col("n")).alias("before"), F.first("cr").over(earlier).alias("cr"),
                         F.when(F.row_number().over(earlier) == 1, F.col("top")).alias("top"))
    seen = F.col("before") + F.sum("odd").over(Window.partitionBy("file", "part").orderBy("line"))
    lines = lines.join(F.broadcast(parts), ["file", "part"]).select(
        "file", "part", "line", "odd", seen.alias("seen"), F.coalesce(F.col("line") == F.col("top"), F.lit(False)).alias("header"),
        F.when(F.col("cr"), F.regexp_replace("value", r"\r\z", "")).otherwise(F.col("value")).alias("value"))
    broken = (F.col("odd") == 1) | (F.col("seen") % 2 == 1)
    pieces = F.array_sort(F.collect_list(F.struct("part", "line", "value")))
    joined = (lines.where(broken).groupBy("file", F.ceil(F.col("seen") / 2).alias("row"))
              .agg(F.array_join(pieces["value"], "\n").alias("value"), F.max("header").alias("header")))
    return stored(lines.where(~broken & (F.col("value") != "")).select("value", "header").union(joined.select("value", "header")))


def has_loose_quotes(rows: DataFrame) -> bool:
    """Whether a row of several lines has quotes that don't enclose a whole cell, so that its lines may be rows of their own."""
    rest = F.regexp_replace(F.replace("value", F.lit('""'), F.lit("")), r'(^|,)"[^"]*"(?=,|\z)', "$1")
    return not rows.where(F.contains("value", F.lit("\n")) & F.contains(rest, F.lit('"'))).isEmpty()

"""Loading the published CSV extracts, from which every other job starts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.plans.io import output_dir
from roadtoll.plans.quality import CRASH_TABLES
from roadtoll.sources import sinks, tables


def load_extracts(spark: SparkSession, csv_dir: str, out_dir: str) -> str:
    """Load the extracts ``<csv_dir>/<name>.csv`` (files or folders of files) into typed tables; return their folder.

    The folder is a new version below ``out_dir``.  It holds ``<name>.parquet`` for
    each table, so every job takes it as its data folder, and the table
    ``unreadable_cells``: which cells didn't read as their column's type, and
    in how many rows.  A version counts once all of it is written; a run that
    stops half-way leaves the one before it in force.
    """
    folder = sinks.new_version_dir(out_dir)
    reports = []
    for name in CRASH_TABLES:
        source = f"{csv_dir.rstrip('/')}/{name}.csv"
        tables.read_csv_table(spark, source, tables.SCHEMAS[name]).write.parquet(tables.table_path(folder, name))
        reports.append(tables.unreadable_cells(spark, source, tables.SCHEMAS[name]).select(F.lit(name).alias("table_name"), "*"))
    reduce(DataFrame.union, reports).write.parquet(f"{folder}/unreadable_cells")
    sinks.mark_committed(spark, folder)
    return folder


def loaded_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls and distinct non-null values of each column of the crash tables, also of empty ones.

    Values are counted first and columns after, so a frequent value or a
    column with few values is reduced before the shuffle.
    """
    parts = []
    for name in CRASH_TABLES:
        table = tables.read_table(spark, data_dir, name)
        texts = table.select(*((F.col(column) + 0.0 if kind == "double" else F.col(column)).cast("string").alias(column) for column, kind in table.dtypes))
        values = texts.unpivot([], table.columns, "column_name", "value").groupBy("column_name", "value").agg(F.count("*").alias("rows"))
        columns = spark.createDataFrame([(column, None, 0) for column in table.columns], "column_name string, value string, rows bigint")
        parts.append(values.union(columns).groupBy("column_name").agg(
            F.sum("rows").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("nulls"),
            F.count("value").alias("distinct_values")).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, parts)


def load_csv_extracts(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load the CSV extracts in ``csv_dir`` into typed tables; per column: rows, nulls and distinct values of what was loaded."""
    return loaded_columns(spark, load_extracts(spark, csv_dir, output_dir(spark, csv_dir, "extracts")))

"""Running daily fatality counts over the accident table read as a stream.

The few columns that are counted are added to a table as accident files
arrive (see ``inputs``), and counted per date from there.  Rows for old dates
that arrive late therefore still add to their date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.functions import columns as C
from roadtoll.plans.io import output_dir
from roadtoll.sources.tables import ACCIDENT_SCHEMA, table_path
from roadtoll.streaming import inputs


def daily_counts(accidents: DataFrame) -> DataFrame:
    """Accidents, fatal accidents and deaths per readable accident date."""
    date = C.parse_date("accident_date", "yyyy-MM-dd").alias("accident_date")
    return accidents.groupBy(date).agg(
        F.count(F.lit(1)).alias("accidents"),
        F.count_if(F.col("severity") == 1).alias("fatal_accidents"),
        F.coalesce(F.sum("no_persons_killed"), F.lit(0)).alias("persons_killed")).where("accident_date IS NOT NULL")


def running_daily_counts(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Daily counts over all accident files of ``source``, a file or a folder of them, that have arrived so far."""
    return daily_counts(inputs.arrived(spark, source, ACCIDENT_SCHEMA, work_dir, ["accident_date", "severity", "no_persons_killed"]))


def daily_fatality_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily counts of accidents, fatal accidents and deaths."""
    return running_daily_counts(spark, table_path(data_dir, "accident"), output_dir(spark, data_dir, "daily_fatality_stream"))

"""Trend and summary jobs: monthly fatalities, holiday rates and approximate summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtoll.functions import codebooks as cb
from roadtoll.functions import columns as C
from roadtoll.operators.joins import with_scalars
from roadtoll.plans import crash
from roadtoll.plans.io import read


def _dated(accidents: DataFrame) -> DataFrame:
    return accidents.withColumn("date", C.parse_date("accident_date", "yyyy-MM-dd")).where(F.col("date").isNotNull())


def fatality_counts(df: DataFrame, by: list) -> DataFrame:
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("accidents"),
        F.count_if(F.col("severity") == 1).alias("fatal_accidents"),
        F.coalesce(F.sum("no_persons_killed"), F.lit(0)).cast("long").alias("persons_killed"),
    )


def monthly_fatality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents, fatal accidents, deaths and fatal share per calendar month."""
    acc = _dated(read(spark, data_dir, "accident")).withColumn("month", F.trunc("date", "month"))
    return fatality_counts(acc, ["month"]).withColumn(
        "fatal_share", F.col("fatal_accidents") / F.col("accidents"))


def holiday_fatality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatal share and deaths per accident on public holidays against other days."""
    acc = crash.flag_holidays(read(spark, data_dir, "accident"),
                              crash.holiday_dates(read(spark, data_dir, "holiday_calendar")))
    out = fatality_counts(acc, [F.col("public_holiday").cast("int").alias("public_holiday")])
    return out.select("public_holiday", "accidents", "fatal_accidents",
                      (F.col("fatal_accidents") / F.col("accidents")).alias("fatal_share"), "persons_killed",
                      (F.col("persons_killed") / F.col("accidents")).alias("killed_per_accident"))


def approx_distinct_nodes(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Accidents and an estimate (HyperLogLog++) of distinct road nodes per year.

    The sketch is a fixed-size register array per year, merged across
    tasks, so memory does not grow with the number of nodes.  ``rsd`` is
    the target relative standard deviation.
    """
    acc = _dated(read(spark, data_dir, "accident"))
    return acc.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("accidents"),
        F.approx_count_distinct("node_id", rsd).cast("double").alias("distinct_nodes"))


def approx_speed_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of speed zone per severity.

    ``percentile_approx`` keeps a bounded summary per group (rank error
    about 1/accuracy of the group size) and returns values of the group.
    """
    acc = read(spark, data_dir, "accident").where(
        F.col("severity").isNotNull() & F.col("speed_zone").isNotNull() & ~F.col("speed_zone").isin(cb.SPEED_SENTINELS))
    q = F.percentile_approx("speed_zone", [0.25, 0.5, 0.75, 0.9], accuracy)
    return acc.groupBy("severity").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "severity", "n", *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(["q25", "q50", "q75", "q90"])])


def approx_top_vehicle_makes(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Makes involved in at least ``support`` of fatal-crash vehicles, with their counts.

    Vehicle rows are counted per make with partial aggregation, so each task
    sends at most one count per make it saw and a hot make is pre-reduced
    before the shuffle; the fatal accident keys are broadcast after a size
    check.  The counts are exact, which is within any error bound asked of
    an approximate count.
    """
    fatal = read(spark, data_dir, "accident").where(F.col("severity") == 1).select("accident_no").distinct()
    veh = read(spark, data_dir, "vehicle").where(F.col("vehicle_make").isNotNull()).select("accident_no", "vehicle_make")
    involved = veh.join(fatal, "accident_no", "left_semi")
    counts = involved.groupBy("vehicle_make").agg(F.count(F.lit(1)).alias("vehicles"))
    total = counts.agg(F.sum("vehicles").alias("n"))
    return with_scalars(counts, total).where(F.col("vehicles") >= F.lit(support) * F.col("n")) \
        .select("vehicle_make", F.col("vehicles").cast("long"))


BLACK_SPOT_DAYS = 1826
BLACK_SPOT_CRASHES = 3


def crash_black_spots(spark: SparkSession, data_dir: str, days: int = BLACK_SPOT_DAYS,
                      least: int = BLACK_SPOT_CRASHES) -> DataFrame:
    """Road nodes with ``least`` or more injury crashes within some ``days`` successive days, and their harm.

    Crashes are summed per node and day first, so the moving count handles at
    most one row for each day of a node, however busy it is.
    """
    injury = (read(spark, data_dir, "accident").where(F.col("severity").between(1, 3) & F.col("node_id").isNotNull())
              .withColumn("day", C.parse_date("accident_date", "yyyy-MM-dd")).where(F.col("day").isNotNull()))

    def total(column: str) -> Column:
        return F.sum(F.coalesce(F.col(column), F.lit(0)))

    daily = injury.groupBy("node_id", "day").agg(
        F.count("*").alias("crashes"), total("no_persons_killed").alias("persons_killed"),
        (3 * total("no_persons_killed") + 2 * total("no_persons_inj_2") + total("no_persons_inj_3")).alias("harm"))
    period = Window.partitionBy("node_id").orderBy(F.unix_date("day")).rangeBetween(0, days - 1)
    spots = daily.withColumn("in_period", F.sum("crashes").over(period)).groupBy("node_id").agg(
        F.sum("crashes").alias("crashes"), F.sum("persons_killed").alias("persons_killed"), F.sum("harm").alias("harm"),
        F.max("in_period").alias("peak_crashes"), F.max_by("day", F.struct("in_period", -F.unix_date("day"))).alias("peak_start"))
    return spots.where(F.col("peak_crashes") >= least)

"""How well belts, helmets and vehicle makes protect people, and how soon deaths are known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtoll.functions import columns as C
from roadtoll.plans import crash
from roadtoll.plans.io import read
from roadtoll.plans.revisions import accident_state_history

Z = 1.959964
# Stands for reports that could not be matched to a crash, so its people were not in one.
UNMATCHED = "T20190000000"
# Ages of a crash at which its known deaths are counted, in days.
AGES = range(0, 721, 30)


def protection_effect_within_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of death, and of death or serious injury, without a belt or helmet relative to others in the same vehicle.

    People of one vehicle share the crash, so its violence cancels out.  The
    ratio is that of Mantel and Haenszel, with each vehicle as a stratum.
    """
    persons = (read(spark, data_dir, "person").distinct().withColumn("unprotected", crash.protection())
               .where(F.col("vehicle_id").isNotNull() & F.col("inj_level").isNotNull() & F.col("unprotected").isNotNull())
               .where(F.col("accident_no") != UNMATCHED))
    bare = F.col("unprotected") == 1
    vehicles = persons.groupBy("accident_no", "vehicle_id").agg(
        F.count_if(~bare).cast("double").alias("p"), F.count_if(bare).cast("double").alias("q"),
        *(F.count_if((bare if name == "y" else ~bare) & F.col("inj_level").between(1, worst)).cast("double").alias(f"{name}{worst}")
          for name in "xy" for worst in (1, 2))).where("p > 0 AND q > 0")
    strata = vehicles.select("p", "q", (F.col("p") + F.col("q")).alias("n"), F.inline(F.array(
        F.struct(F.lit("killed").alias("outcome"), F.col("x1").alias("x"), F.col("y1").alias("y")),
        F.struct(F.lit("killed_or_serious").alias("outcome"), F.col("x2").alias("x"), F.col("y2").alias("y")))))
    none = spark.createDataFrame([("killed",), ("killed_or_serious",)], "outcome string")
    sums = none.join(strata.groupBy("outcome").agg(
        F.count("*").alias("vehicles"), F.sum("n").cast("bigint").alias("persons"), F.sum(F.expr("y * p / n")).alias("r"), F.sum(F.expr("x * q / n")).alias("s"),
        F.sum(F.expr("(p * q * (x + y) - x * y * n) / (n * n)")).alias("v")), "outcome", "left")
    known = (F.col("r") > 0) & (F.col("s") > 0)
    ratio, width = F.col("r") / F.col("s"), Z * F.sqrt(F.col("v") / (F.col("r") * F.col("s")))
    return sums.select("outcome", F.coalesce("vehicles", F.lit(0)).alias("vehicles"), F.coalesce("persons", F.lit(0)).alias("persons"),
                       F.when(known, ratio).alias("risk_ratio"), F.when(known, ratio * F.exp(-width)).alias("ci_low"),
                       F.when(known, ratio * F.exp(width)).alias("ci_high"))


def vehicle_make_safety_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers killed or seriously hurt per vehicle make, relative to all drivers of the same age band in the same speed zone.

    A ratio below 1 means fewer than expected; the interval is that of a Poisson count, by Byar's approximation.
    """
    drivers = read(spark, data_dir, "person").distinct().where("road_user_type = 2 AND inj_level IS NOT NULL AND age_group <> 'Unknown'")
    zones = read(spark, data_dir, "accident").where(~F.col("speed_zone").isin(777, 999)).select("accident_no", "speed_zone")
    makes = (read(spark, data_dir, "vehicle").groupBy("accident_no", "vehicle_id").agg(F.min("vehicle_make").alias("vehicle_make"), F.max("vehicle_make").alias("other"))
             .where("vehicle_make = other").drop("other"))
    band = F.when(F.col("age_group") == "70", "70+").otherwise(F.col("age_group"))
    groups = (drivers.join(zones, "accident_no").join(makes, ["accident_no", "vehicle_id"])
              .groupBy("vehicle_make", "speed_zone", band.alias("band")).agg(F.count("*").alias("drivers"), F.count_if(F.col("inj_level").isin(1, 2)).alias("severe")))
    alike = Window.partitionBy("speed_zone", "band")
    share = F.sum("severe").over(alike) / F.sum("drivers").over(alike)
    sums = groups.withColumn("expected", F.col("drivers") * share).groupBy("vehicle_make").agg(
        *(F.sum(name).alias(name) for name in ("drivers", "severe", "expected")))
    s, t = F.col("severe"), F.col("severe") + 1
    low = F.when(s > 0, s * F.pow(1 - F.try_divide(F.lit(1.0), 9 * s) - F.try_divide(F.lit(Z), 3 * F.sqrt(s)), F.lit(3))).otherwise(0.0)
    high = t * F.pow(1 - 1 / (9 * t) + Z / (3 * F.sqrt(t)), F.lit(3))
    return sums.select("vehicle_make", "drivers", "severe", "expected", *(
        F.try_divide(value.cast("double"), F.col("expected")).alias(name) for name, value in (("ratio", s), ("ci_low", low), ("ci_high", high))))


def death_count_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths known so many days after the crash, as a share of those known today, over crashes old enough to tell.

    The state that held at each age comes from the history of every crash record.
    """
    day = F.unix_date(C.parse_date("accident_date", "yyyy-MM-dd")).cast("bigint") * 86_400_000_000
    last = read(spark, data_dir, "accident_revision").agg(F.max(F.unix_micros("received_at")).alias("last"))
    cohort = (read(spark, data_dir, "accident").select("accident_no", day.alias("crashed")).crossJoin(F.broadcast(last))
              .where(F.col("crashed") + AGES[-1] * 86_400_000_000 <= F.col("last")).select("accident_no", "crashed"))
    ages = F.explode(F.array(*(F.lit(age) for age in AGES))).alias("age_days")
    at = F.col("crashed") + F.col("age_days").cast("bigint") * 86_400_000_000
    begun, ended = F.unix_micros("valid_from"), F.unix_micros("valid_to")
    held = (begun.isNull() | (begun <= at)) & (ended.isNull() | (ended > at))
    states = cohort.join(accident_state_history(spark, data_dir), "accident_no", "left").select("*", ages)
    counts = states.groupBy("age_days").agg(
        F.sum(F.when(held & F.col("version").isNotNull(), F.col("no_persons_killed"))).alias("known"),
        F.sum(F.when(ended.isNull() & F.col("version").isNotNull(), F.col("no_persons_killed"))).alias("final"))
    every = spark.createDataFrame([(age,) for age in AGES], "age_days int")
    known, final = (F.coalesce(name, F.lit(0)) for name in ("known", "final"))
    return (every.join(counts, "age_days", "left").crossJoin(cohort.agg(F.count("*").alias("accidents")))
            .select("age_days", "accidents", known.alias("killed_known"), final.alias("killed_final"), F.try_divide(known.cast("double"), final).alias("completeness")))

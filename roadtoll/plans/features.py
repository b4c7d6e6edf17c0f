"""Feature jobs: per-accident roll-ups, encodings, weights and grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.functions import codebooks as cb
from roadtoll.functions import columns as C
from roadtoll.operators import aggregates, encoders, filters, joins, sampling
from roadtoll.plans import crash
from roadtoll.plans.io import read
from roadtoll.plans.preprocess import cleaned_accidents, cleaned_persons
from roadtoll.sources.tables import ROW_ID

SHARE_COLUMNS = ["persons", "unprotected_ratio", *[cb.age_band_column(b) for b in cb.AGE_BANDS],
                 *[f"sex_{s.lower()}" for s in cb.SEXES]]

# The 48 model features, in table order.
LETHALITY_FEATURES = [
    "speed_zone", "no_of_vehicles", "no_persons", "unprotected_ratio", "light_condition", "month", "public_holiday",
    *[f"type_{i}" for i in range(1, 10)], *[f"geom_{i}" for i in range(1, 10)],
    *[cb.age_band_column(b) for b in cb.AGE_BANDS], *[f"sex_{s.lower()}" for s in cb.SEXES],
    "hour_sin", "hour_cos", *[f"day_{d.lower()}" for d in cb.WEEKDAYS],
]
LABEL = "is_lethal"


def accident_person_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accident: persons, unprotected share, and age band and sex shares of its person rows."""
    return crash.person_shares(read(spark, data_dir, "person")).select("accident_no", *SHARE_COLUMNS)


def accident_ratios_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return crash.accident_ratios(read(spark, data_dir, "accident"), crash.person_shares(read(spark, data_dir, "person")))


def accident_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accident with persons: vehicles, unprotected share, fatal ratio, lethal flag."""
    return accident_ratios_frame(spark, data_dir)


def accident_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, hour and cyclic hour and weekday encodings per accident."""
    return crash.time_features(read(spark, data_dir, "accident"))


def age_band_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each age band text with its upper age and the number of person rows holding it."""
    bands = read(spark, data_dir, "person").groupBy("age_group").agg(F.count(F.lit(1)).alias("rows"))
    return bands.select("age_group", C.band_upper("age_group").alias("max_age"), "rows")


def severity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harm score per accident: 3 per death, 2 per serious injury, 1 per other injury."""
    return read(spark, data_dir, "accident").select("accident_no", crash.severity_index().alias("severity_index"))


def one_hot_accident_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 columns per accident type, road geometry and weekday name."""
    acc = read(spark, data_dir, "accident")
    return acc.select("accident_no", *crash.one_hot_categories(acc))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense codes for accident type descriptions in order of first appearance.

    First appearance is the smallest accident number holding the value.
    """
    return encoders.factorize(read(spark, data_dir, "accident"), "accident_type_desc", "accident_no")


def _hours_and_weekdays(accidents: DataFrame) -> DataFrame:
    return accidents.withColumn("hour", C.parse_hour("accident_time")).withColumn("day_of_week", crash.weekday_from_name())


def weights_frame(accidents: DataFrame) -> DataFrame:
    return aggregates.inverse_frequency(_hours_and_weekdays(accidents), {"weekday": "day_of_week", "hour": "hour"})


def weekday_hour_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-frequency weights (10000 / accidents) per weekday and per hour, over all accidents."""
    return weights_frame(read(spark, data_dir, "accident"))


def fatal_grid_raw(accidents: DataFrame) -> DataFrame:
    fatal = _hours_and_weekdays(accidents).where(
        (F.col("severity") == 1) & F.col("hour").isNotNull() & F.col("day_of_week").isNotNull())
    return fatal.groupBy("hour", "day_of_week").agg(
        F.coalesce(F.sum("no_persons_killed"), F.lit(0)).cast("long").alias("killed"))


def fatal_time_grid_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per observed hour x weekday over fatal accidents."""
    return fatal_grid_raw(read(spark, data_dir, "accident"))


def fatal_grid_weighted(accidents: DataFrame) -> DataFrame:
    """Deaths x weekday weight x hour weight, summed per hour x weekday cell.

    Weights come from all accidents; the two weight tables have one row per
    weekday and per hour, so they are broadcast.
    """
    weights = weights_frame(accidents)
    wd = weights.where(F.col("kind") == "weekday").select(F.col("value").alias("day_of_week"), F.col("weight").alias("w_day"))
    wh = weights.where(F.col("kind") == "hour").select(F.col("value").alias("hour"), F.col("weight").alias("w_hour"))
    fatal = _hours_and_weekdays(accidents).where(
        (F.col("severity") == 1) & F.col("hour").isNotNull() & F.col("day_of_week").isNotNull())
    weighted = (fatal.join(F.broadcast(wd), "day_of_week", "left").join(F.broadcast(wh), "hour", "left")
                .withColumn("w", F.col("no_persons_killed") * F.col("w_day") * F.col("w_hour")))
    return weighted.groupBy("hour", "day_of_week").agg(
        F.coalesce(F.sum("w"), F.lit(0.0)).alias("weighted_ppl_killed"))


def fatal_time_grid_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted deaths per observed hour x weekday over fatal accidents."""
    return fatal_grid_weighted(read(spark, data_dir, "accident"))


CASUALTY_COLUMNS = ["accident_no", "person_id", "unprotected", "speed_zone", "max_age", "sex", "light_condition",
                    "severity_index", "severity"]


def fatal_casualties_frame(spark: SparkSession, data_dir: str, seed: int = crash.DEFAULT_SEED) -> DataFrame:
    """Drivers and passengers of known age and sex in fatal crashes (keeps ``row_id``).

    The fatal accidents are a small share of all accidents, so persons of
    other accidents are dropped before the join moves any rows.
    """
    fatal = filters.keep_below(filters.keep_equal(read(spark, data_dir, "accident"), "severity", 1),
                               "speed_zone", 130, inclusive=True)
    acc = fatal.select("accident_no", "speed_zone", "light_condition", crash.severity_index().alias("severity_index"),
                       "severity")
    used = ["accident_no", "person_id", "sex", "age_group", "road_user_type"]
    persons = cleaned_persons(spark, data_dir, seed, only=used).withColumn("max_age", C.band_upper("age_group"))
    persons = filters.keep_in(persons, "road_user_type", cb.HAZARD_EXCLUDED_ROAD_USERS, negate=True)
    chosen = filters.keep_in(persons, "sex", ["M", "F"]).where(F.col("max_age") != 0)
    chosen = chosen.select("accident_no", "person_id", "unprotected", "max_age",
                           F.when(F.col("sex") == "M", 1).otherwise(0).alias("sex"), ROW_ID)
    return joins.likely_matches(chosen, acc, "accident_no").join(acc, "accident_no", "inner").select(*CASUALTY_COLUMNS, ROW_ID)


def fatal_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hazard clustering input: fatal-crash drivers and passengers with speed, light and harm score."""
    return fatal_casualties_frame(spark, data_dir).select(*CASUALTY_COLUMNS)


def lethality_table(spark: SparkSession, data_dir: str, seed: int = crash.DEFAULT_SEED,
                    balanced: bool = True, also: Sequence[str] = ()) -> DataFrame:
    """The 48 features and ``is_lethal`` per accident, from the complete cleaned tables.

    Accidents with speed zone below 120 and at least one complete person
    row.  With ``balanced`` (the model table), all lethal accidents plus
    as many non-lethal ones, drawn reproducibly; otherwise every such
    accident (for scoring), with the accident columns named in ``also``.  Note that balancing sets prevalence to 50%, so
    model scores describe a balanced population, not the real one.
    """
    acc = filters.keep_below(filters.complete_cases(cleaned_accidents(spark, data_dir)), "speed_zone", 120)
    persons = cleaned_persons(spark, data_dir, seed, only=["accident_no", "sex", "age_group", "complete"])
    persons = filters.complete_cases(persons.where("complete"), ["in_metal_box", "unprotected"])
    shares = crash.person_shares(persons, unprotected=F.col("unprotected"))
    # Parquet files of a few MB can hold a million accidents: too many for a broadcast, which the Spark driver has to hold.
    base = acc.hint("merge").join(shares.drop("persons"), "accident_no", "inner")
    table = base.select(
        "accident_no", "speed_zone", "no_of_vehicles", "no_persons", "unprotected_ratio", "light_condition",
        F.month(C.parse_date("accident_date", "yyyy-MM-dd")).alias("month"), "public_holiday",
        *crash.one_hot_categories(base),
        *[cb.age_band_column(b) for b in cb.AGE_BANDS], *[f"sex_{s.lower()}" for s in cb.SEXES],
        C.cyclic_sin(C.parse_hour("accident_time"), 24).alias("hour_sin"),
        C.cyclic_cos(C.parse_hour("accident_time"), 24).alias("hour_cos"),
        C.flag(F.col("no_persons_killed") > 0).alias(LABEL), *also,
    )
    # Columns in feature order; the weekday flags come from the weekday name.
    table = table.select("accident_no", *LETHALITY_FEATURES, LABEL, *also)
    if not balanced:
        return table
    return sampling.downsample_negatives(table, LABEL, ["accident_no"], seed, tag="balance")


def lethality_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced table of 48 accident features and the lethal label for the tree and forest studies."""
    return lethality_table(spark, data_dir)

"""Preprocessing jobs: clean and repair the vehicle, person and accident extracts.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the extracts
as ``<name>.parquet``, and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.functions import columns as C
from roadtoll.plans import crash
from roadtoll.plans.io import output_dir, read, read_with_row_id
from roadtoll.sources import sinks
from roadtoll.sources.tables import PERSON_SCHEMA, ROW_ID

PERSON_COLUMNS = [f.name for f in PERSON_SCHEMA.fields]
CLEAN_PERSON_COLUMNS = [*PERSON_COLUMNS, "in_metal_box", "unprotected"]


def cleaned_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return crash.clean_vehicles(read(spark, data_dir, "vehicle"))


def cleaned_persons(spark: SparkSession, data_dir: str, seed: int = crash.DEFAULT_SEED,
                    vehicles: DataFrame | None = None, only: list[str] | None = None) -> DataFrame:
    """Cleaned persons, with the columns in ``only`` if given, and ``row_id`` kept for later reproducible draws."""
    vehicles = vehicles if vehicles is not None else cleaned_vehicles(spark, data_dir)
    return crash.clean_persons(read_with_row_id(spark, data_dir, "person"), vehicles, seed, only=only)


def cleaned_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return crash.clean_accidents(read(spark, data_dir, "accident"), read(spark, data_dir, "holiday_calendar"))


# ------------------------------------------------------------------- jobs

def clean_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles with standardised body styles and repaired placeholder types."""
    return cleaned_vehicles(spark, data_dir)


def clean_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with normalised fields and imputed enclosure and protection flags."""
    return cleaned_persons(spark, data_dir).select(*CLEAN_PERSON_COLUMNS)


def clean_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents with repaired weekday numbers and holiday and intersection flags."""
    return cleaned_accidents(spark, data_dir)


def preprocess_crash_tables(spark: SparkSession, data_dir: str, seed: int = crash.DEFAULT_SEED) -> DataFrame:
    """Clean vehicles, then persons (on the written vehicles), then accidents.

    Writes six tables under the job's output folder: each cleaned table and
    a ``_complete`` twin holding only rows with no null.  Each is a new
    committed version (see ``sources.sinks``), so a rerun or a restart after
    a stop replaces the outputs as a whole and a reader never sees a partial
    table.  The draws are keyed on stored row positions, so every run writes
    the same rows.  Returns one row per table: rows written and rows of its
    raw input.
    """
    root = output_dir(spark, data_dir, "preprocess_crash_tables")
    results = []

    def publish(name: str, df: DataFrame, source_rows: int) -> None:
        # The complete twin is filtered from the table just written, so the
        # cleaning plan runs once per table.
        path = sinks.publish_table(df, f"{root}/{name}")
        written = spark.read.parquet(path)
        results.append((name, written.count(), source_rows))
        complete = sinks.publish_table(written.na.drop(), f"{root}/{name}_complete")
        results.append((name + "_complete", spark.read.parquet(complete).count(), source_rows))

    raw_vehicles = read(spark, data_dir, "vehicle")
    publish("cleaned_vehicle", crash.clean_vehicles(raw_vehicles), raw_vehicles.count())
    vehicles = sinks.read_published(spark, f"{root}/cleaned_vehicle")

    raw_persons = read_with_row_id(spark, data_dir, "person")
    persons = crash.clean_persons(raw_persons, vehicles, seed).select(*CLEAN_PERSON_COLUMNS)
    publish("cleaned_person", persons, raw_persons.count())

    raw_accidents = read(spark, data_dir, "accident")
    accidents = crash.clean_accidents(raw_accidents, read(spark, data_dir, "holiday_calendar"))
    publish("cleaned_accident", accidents, raw_accidents.count())

    return spark.createDataFrame(results, "table_name string, rows bigint, source_rows bigint")


CLEANED_TABLES = [f"cleaned_{t}{s}" for t in ("vehicle", "person", "accident") for s in ("", "_complete")]


def published_cleaned_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The newest committed version of each table written by ``preprocess_crash_tables``.

    Tables that have not been written yet are missing from the result.
    """
    root = output_dir(spark, data_dir, "preprocess_crash_tables")
    found = {name: sinks.read_published(spark, f"{root}/{name}") for name in CLEANED_TABLES}
    return {name: df for name, df in found.items() if df is not None}


def holiday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct national or Melbourne holiday dates of the calendar."""
    return crash.holiday_dates(read(spark, data_dir, "holiday_calendar"))


def flag_public_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accident, 1 when it happened on a holiday date, else 0."""
    flagged = crash.flag_holidays(read(spark, data_dir, "accident").select("accident_no", "accident_date"),
                                  crash.holiday_dates(read(spark, data_dir, "holiday_calendar")))
    return flagged.select("accident_no", F.col("public_holiday").cast("int"))


def repair_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday number taken from the weekday name, with the raw number and a change flag."""
    acc = read(spark, data_dir, "accident")
    fixed = crash.weekday_from_name()
    return acc.select(
        "accident_no", F.col("day_of_week").alias("day_of_week_raw"), fixed.alias("day_of_week"),
    ).withColumn("changed", ~F.col("day_of_week").eqNullSafe(F.col("day_of_week_raw")))


def repair_vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw body style / type / description combinations the repair changes, with counts."""
    raw = read(spark, data_dir, "vehicle").select("vehicle_body_style", "vehicle_type", "vehicle_type_desc")
    after = crash.clean_vehicles(raw.select(
        "*", F.col("vehicle_body_style").alias("b0"), F.col("vehicle_type").alias("t0"),
        F.col("vehicle_type_desc").alias("d0")))
    changed = after.where(~(F.col("vehicle_body_style").eqNullSafe(F.col("b0"))
                            & F.col("vehicle_type").eqNullSafe(F.col("t0"))
                            & F.col("vehicle_type_desc").eqNullSafe(F.col("d0"))))
    return changed.groupBy(
        F.col("b0").alias("vehicle_body_style"), F.col("t0").alias("vehicle_type"),
        F.col("d0").alias("vehicle_type_desc"),
        F.col("vehicle_body_style").alias("body_style_after"), F.col("vehicle_type").alias("type_after"),
        F.col("vehicle_type_desc").alias("desc_after"),
    ).agg(F.count(F.lit(1)).alias("vehicles"))


def normalize_person_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with blank seats as 'D', missing tokens as null and belt codes as integers."""
    return crash.normalize_persons(read(spark, data_dir, "person"))


def attach_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw persons with their repaired vehicle type; rows never multiply."""
    return crash.attach_vehicle_type(read(spark, data_dir, "person"), cleaned_vehicles(spark, data_dir)) \
        .select(*PERSON_COLUMNS, "vehicle_type")


def enclosure_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: enclosed (1), exposed (0) or unknown (null), before imputation."""
    classified = crash.classify_persons(read(spark, data_dir, "person"), cleaned_vehicles(spark, data_dir))
    return classified.select("accident_no", "person_id", "vehicle_id", "vehicle_type", "road_user_type_desc",
                             "in_metal_box")


def impute_enclosure(spark: SparkSession, data_dir: str, seed: int = crash.DEFAULT_SEED) -> DataFrame:
    """Enclosure before and after imputation from the overall known share."""
    from roadtoll.operators import cleaning

    classified = crash.classify_persons(read_with_row_id(spark, data_dir, "person"), cleaned_vehicles(spark, data_dir))
    before = classified.withColumn("in_metal_box_before", F.col("in_metal_box"))
    imputed = cleaning.impute_by_distribution(before, "in_metal_box", [ROW_ID], seed, "enclosure")
    return imputed.select("accident_no", "person_id", "vehicle_id", "in_metal_box_before", "in_metal_box")


def protection_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: protected (0), unprotected (1) or unknown (null) from the belt code."""
    persons = read(spark, data_dir, "person")
    return persons.select("accident_no", "person_id", C.lenient_int("helmet_belt_worn").alias("helmet_belt_worn"),
                          crash.protection("helmet_belt_worn").alias("unprotected"))


def impute_protection(spark: SparkSession, data_dir: str, seed: int = crash.DEFAULT_SEED) -> DataFrame:
    """Protection before and after imputation within each enclosure group."""
    from roadtoll.operators import cleaning

    classified = crash.classify_persons(read_with_row_id(spark, data_dir, "person"), cleaned_vehicles(spark, data_dir))
    enclosed = cleaning.impute_by_distribution(classified, "in_metal_box", [ROW_ID], seed, "enclosure")
    before = enclosed.withColumn("unprotected_before", F.col("unprotected"))
    imputed = cleaning.impute_by_distribution(before, "unprotected", [ROW_ID], seed, "protection", by="in_metal_box")
    return imputed.select("accident_no", "person_id", "in_metal_box", "unprotected_before", "unprotected")

"""Data-quality jobs over the raw extracts: profiles, quarantine, duplicates, orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadtoll.functions import codebooks as cb
from roadtoll.functions import columns as C
from roadtoll.operators.aggregates import long_values
from roadtoll.plans import crash
from roadtoll.plans.io import output_dir, read
from roadtoll.sources import sinks
from roadtoll.storage import stored

CRASH_TABLES = ["accident", "person", "vehicle", "holiday_calendar"]


def profile_columns(df: DataFrame, table_name: str, tokens=tuple(cb.PROFILE_TOKENS),
                    approx_distinct: bool = False, rsd: float = 0.02) -> DataFrame:
    """Per column: rows, nulls, blank texts, missing-value tokens and distinct non-null values.

    Exact mode counts values per (column, value) first, which pre-reduces
    repeated values on the map side, then sums per column; its shuffle
    carries every distinct value of every column.  ``approx_distinct=True``
    computes everything in one pass of fixed-size aggregates instead, with
    HyperLogLog++ distinct counts (relative standard deviation ``rsd``).
    """
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    metrics = ("rows", "nulls", "blanks", "tokens", "distinct_values")
    if approx_distinct:
        aggs = []
        for c in df.columns:
            text = c in strings
            aggs += [F.count(F.lit(1)).alias(f"{c}|rows"), F.count_if(F.col(c).isNull()).alias(f"{c}|nulls"),
                     (F.count_if(F.col(c).rlike(r"^\s*$")) if text else F.lit(0)).alias(f"{c}|blanks"),
                     (F.count_if(F.col(c).isin(list(tokens))) if text else F.lit(0)).alias(f"{c}|tokens"),
                     F.approx_count_distinct(c, rsd).alias(f"{c}|distinct_values")]
        wide = df.agg(*aggs)
        long = wide.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), *[F.col(f"`{c}|{m}`").cast("long").alias(m) for m in metrics])
            for c in df.columns])).alias("p")).select("p.*")
        return long.select(F.lit(table_name).alias("table_name"), "column_name", *metrics)
    counted = (long_values(df, df.columns, "string")
               .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c")))
    is_text = F.col("column_name").isin(strings) if strings else F.lit(False)
    return counted.groupBy("column_name").agg(
        F.sum("c").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("c")).otherwise(0)).alias("nulls"),
        F.sum(F.when(is_text & F.col("value").rlike(r"^\s*$"), F.col("c")).otherwise(0)).alias("blanks"),
        F.sum(F.when(is_text & F.col("value").isin(list(tokens)), F.col("c")).otherwise(0)).alias("tokens"),
        F.count("value").alias("distinct_values"),
    ).select(F.lit(table_name).alias("table_name"), "column_name", *[F.col(c).cast("long").alias(c) for c in metrics])


def validate_crash_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the four raw crash extracts, before any cleaning."""
    out = None
    for name in CRASH_TABLES:
        part = profile_columns(read(spark, data_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def accident_failures(accidents: DataFrame) -> DataFrame:
    """Accident rows with ``reasons``: sorted codes of the checks each row fails."""
    counts = ["no_persons_killed", "no_persons_inj_2", "no_persons_inj_3", "no_persons_not_inj"]
    total = sum((F.col(c) for c in counts[1:]), F.col(counts[0]))
    named = crash.weekday_from_name()
    checks = {
        "bad_date": C.parse_date("accident_date", "yyyy-MM-dd").isNull(),
        "bad_time": F.try_to_timestamp(F.col("accident_time"), F.lit("HH:mm:ss")).isNull(),
        "unknown_speed": F.col("speed_zone").isNull() | F.col("speed_zone").isin(cb.SPEED_SENTINELS),
        "count_mismatch": C.any_null([*counts, "no_persons"]) | (total != F.col("no_persons")),
        "weekday_mismatch": named.isNull() | ~named.eqNullSafe(F.col("day_of_week")),
        "severity_mismatch": ((F.col("no_persons_killed") > 0) & ~F.coalesce(F.col("severity") == 1, F.lit(False)))
        | ((F.col("no_persons_killed") == 0) & (F.col("severity") == 1)),
    }
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in sorted(checks.items())]
    return accidents.withColumn("reasons", F.array_compact(F.array(*flags)))


def quarantine_accident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split accidents into accepted rows and quarantined rows with their failure reasons.

    Writes both tables; returns the quarantined (accident_no, reasons).
    """
    checked = accident_failures(read(spark, data_dir, "accident"))
    root = output_dir(spark, data_dir, "quarantine_accident_rows")
    failed = F.size("reasons") > 0
    sinks.publish_table(checked.where(~failed).drop("reasons"), f"{root}/accepted")
    path = sinks.publish_table(checked.where(failed).select("accident_no", "reasons"), f"{root}/quarantined")
    return spark.read.parquet(path)


def vehicle_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle keys with two or more rows: row count, distinct rows and distinct types."""
    veh = read(spark, data_dir, "vehicle")
    keys = ["accident_no", "vehicle_id"]
    return (veh.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*veh.columns)).alias("distinct_rows"),
        F.array_sort(F.collect_set("vehicle_type")).alias("vehicle_types"))
        .where(F.col("rows") >= 2))


def duplicate_person_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows that occur two or more times, identical in every column, with copies.

    Rows are first counted by a hash, which takes far less memory than whole
    rows; only those whose hash repeats are then compared in full.
    """
    persons = read(spark, data_dir, "person")
    row_hash = F.xxhash64(*persons.columns)
    repeated = stored(persons.groupBy(row_hash.alias("hash")).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("hash"))
    persons = persons.join(repeated, row_hash == F.col("hash"), "left_semi")
    return persons.groupBy(*persons.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose references to the other crash tables do not resolve, per check.

    Persons and vehicles are each reduced to one row per (accident,
    vehicle) key with its row count, and every check is answered from those
    reduced tables, so a key holding many rows crosses the shuffle once.
    Identical reductions are shared between checks by exchange reuse.
    """
    acc_keys = read(spark, data_dir, "accident").select("accident_no").distinct()
    person_keys = (read(spark, data_dir, "person").groupBy("accident_no", "vehicle_id")
                   .agg(F.count(F.lit(1)).alias("n")))
    vehicle_keys = (read(spark, data_dir, "vehicle").groupBy("accident_no", "vehicle_id")
                    .agg(F.count(F.lit(1)).alias("n")))
    revisions = read(spark, data_dir, "accident_revision").groupBy("accident_no").agg(F.count(F.lit(1)).alias("n"))

    def per_accident(keys: DataFrame) -> DataFrame:
        return keys.groupBy("accident_no").agg(F.sum("n").alias("n"))

    def unresolved(counted: DataFrame, on: list[str], target: DataFrame) -> DataFrame:
        return counted.join(target, on, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"))

    accidents = read(spark, data_dir, "accident").groupBy("accident_no").agg(F.count(F.lit(1)).alias("n"))
    checks = [
        ("person_without_accident", unresolved(per_accident(person_keys), ["accident_no"], acc_keys)),
        ("person_vehicle_missing", unresolved(person_keys.where(F.col("vehicle_id").isNotNull()),
                                              ["accident_no", "vehicle_id"],
                                              vehicle_keys.select("accident_no", "vehicle_id"))),
        ("vehicle_without_accident", unresolved(per_accident(vehicle_keys), ["accident_no"], acc_keys)),
        ("accident_without_person", unresolved(accidents, ["accident_no"], person_keys.select("accident_no"))),
        ("revision_without_accident", unresolved(revisions, ["accident_no"], acc_keys)),
    ]
    out = None
    for name, df in checks:
        part = df.select(F.lit(name).alias("check_name"), F.col("rows").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out


def reconcile_person_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents whose stated person or death counts differ from their person rows."""
    persons = read(spark, data_dir, "person").distinct()
    found = persons.groupBy("accident_no").agg(
        F.count(F.lit(1)).alias("persons_found"), F.count_if(F.col("inj_level") == 1).alias("killed_found"))
    acc = read(spark, data_dir, "accident").select("accident_no", "no_persons", "no_persons_killed")
    joined = acc.join(found, "accident_no", "left").select(
        "accident_no",
        F.col("no_persons").alias("persons_stated"),
        F.coalesce(F.col("persons_found"), F.lit(0)).cast("long").alias("persons_found"),
        F.col("no_persons_killed").alias("killed_stated"),
        F.coalesce(F.col("killed_found"), F.lit(0)).cast("long").alias("killed_found"),
    )
    differs = (~F.col("persons_stated").cast("long").eqNullSafe(F.col("persons_found"))
               | ~F.col("killed_stated").cast("long").eqNullSafe(F.col("killed_found")))
    return joined.where(differs)


def complete_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each raw crash table, and rows with no null in any column."""
    out = None
    for name in ["accident", "person", "vehicle"]:
        df = read(spark, data_dir, name)
        part = df.agg(F.count(F.lit(1)).alias("rows"),
                      F.count_if(~C.any_null(df.columns)).alias("complete_rows")) \
            .select(F.lit(name).alias("table_name"), "rows", "complete_rows")
        out = part if out is None else out.unionByName(part)
    return out

"""Crash-table transformations composed from the generic operators.

These functions take and return DataFrames; the job functions in the
sibling modules read the extracts and call them.  Column names follow the
extracts (snake_case).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.functions import codebooks as cb
from roadtoll.functions import columns as C
from roadtoll.operators import cleaning, encoders
from roadtoll.sources.tables import PERSON_SCHEMA, ROW_ID
from roadtoll.storage import stored

DEFAULT_SEED = 42
PERSON_COLUMNS = [f.name for f in PERSON_SCHEMA.fields]


# ---------------------------------------------------------------- vehicles

def clean_vehicles(vehicles: DataFrame) -> DataFrame:
    """Standardise body styles, then repair placeholder descriptions and types.

    'Not Applicable' descriptions take the entry of the recoded body style;
    then type 18 takes the code of the updated description.  Misses keep the
    old value.  Every row is kept and every other column passes through.
    """
    out = cleaning.recode(vehicles, "vehicle_body_style", cb.BODY_STYLE_RECODE)
    out = cleaning.repair_from(out, "vehicle_type_desc", cb.NOT_APPLICABLE_DESC, "vehicle_body_style", cb.BODY_STYLE_TO_DESC)
    return cleaning.repair_from(out, "vehicle_type", cb.NOT_APPLICABLE_TYPE, "vehicle_type_desc", cb.DESC_TO_TYPE)


def vehicle_types(cleaned_vehicles: DataFrame) -> DataFrame:
    """One repaired vehicle type per (accident_no, vehicle_id): the smallest non-null."""
    return cleaning.one_per_key(cleaned_vehicles.select("accident_no", "vehicle_id", "vehicle_type"),
                                ["accident_no", "vehicle_id"], "vehicle_type")


# ----------------------------------------------------------------- persons

def normalize_persons(persons: DataFrame) -> DataFrame:
    """Blank seats become 'D', missing tokens become null, belt codes become integers."""
    out = cleaning.fill_blanks(persons, "D", ["seating_position"])
    out = cleaning.nullify(out, cb.MISSING_TOKENS)
    return out.withColumn("helmet_belt_worn", C.lenient_int("helmet_belt_worn"))


def attach_vehicle_type(persons: DataFrame, cleaned_vehicles: DataFrame) -> DataFrame:
    """Add each person's repaired vehicle type; person rows are never multiplied."""
    return cleaning.lookup_join(persons, vehicle_types(cleaned_vehicles), ["accident_no", "vehicle_id"])


def enclosure(vehicle_type: str = "vehicle_type", road_user_desc: str = "road_user_type_desc") -> Column:
    """1 inside an enclosed vehicle, 0 exposed, null when neither rule decides."""
    by_type = (F.when(F.col(vehicle_type).isin(cb.ENCLOSED_VEHICLE_TYPES), F.lit(1))
               .when(F.col(vehicle_type).isin(cb.EXPOSED_VEHICLE_TYPES), F.lit(0)))
    return F.coalesce(by_type, C.lookup(road_user_desc, cb.ROAD_USER_ENCLOSURE)).cast("int")


def protection(belt_code: str = "helmet_belt_worn") -> Column:
    """0 when a helmet or belt was worn, 1 when not, null when unknown."""
    c = C.lenient_int(belt_code)
    return (F.when(c.isin(cb.BELT_WORN_CODES), F.lit(0))
            .when(c.isin(cb.BELT_NOT_WORN_CODES), F.lit(1))).cast("int")


def classify_persons(persons: DataFrame, cleaned_vehicles: DataFrame, only: list[str] | None = None) -> DataFrame:
    """Normalised persons with vehicle type, ``in_metal_box`` and ``unprotected``, before imputation.

    ``only`` names the columns to carry besides those that the flags need; it may
    hold ``complete``, which is true if no person column is null.
    """
    normal = normalize_persons(persons)
    if only is not None:
        needed = ["accident_no", "vehicle_id", "road_user_type_desc", "helmet_belt_worn"]
        normal = normal.withColumn("complete", ~C.any_null(PERSON_COLUMNS)).select(*dict.fromkeys([*only, *needed]))
    out = attach_vehicle_type(normal, cleaned_vehicles)
    return (out.withColumn("in_metal_box", enclosure())
            .withColumn("unprotected", protection("helmet_belt_worn")))


def clean_persons(persons: DataFrame, cleaned_vehicles: DataFrame, seed: int = DEFAULT_SEED,
                  keep: list[str] | None = None, only: list[str] | None = None) -> DataFrame:
    """Normalised persons with imputed enclosure and protection flags.

    ``persons`` must carry ``row_id`` (see ``read_table_with_row_id``): the
    draws are keyed on it so that exact copies of a row get independent draws
    and reruns are identical.  Enclosure is imputed with its overall known
    share; protection within each enclosure group.  Returns the person
    columns, or those in ``only`` (see ``classify_persons``), the two flags and
    ``row_id`` (plus any ``keep`` columns).
    """
    columns = [*(PERSON_COLUMNS if only is None else only), "in_metal_box", "unprotected", ROW_ID, *(keep or [])]
    # Stored once, by column: both imputation shares and the result read what they need of it.
    classified = stored(classify_persons(persons, cleaned_vehicles, None if only is None else [*only, ROW_ID, *(keep or [])]).select(*columns))
    imputed = cleaning.impute_by_distribution(classified, "in_metal_box", [ROW_ID], seed, "enclosure")
    imputed = cleaning.impute_by_distribution(imputed, "unprotected", [ROW_ID], seed, "protection", by="in_metal_box")
    return imputed.select(*columns)


# --------------------------------------------------------------- accidents

def holiday_dates(calendar: DataFrame, city: str = "melbourne") -> DataFrame:
    """Distinct dates that are national holidays or observed in ``city``.

    Dates are read as d/M/yyyy; unreadable text such as 'NaN' is dropped.
    """
    chosen = calendar.where(F.coalesce(F.col("national_holiday"), F.lit(False)) | (F.col(city) == 1))
    return (chosen.select(C.parse_date("date", "d/M/yyyy").alias("holiday_date"))
            .where(F.col("holiday_date").isNotNull()).distinct())


def flag_holidays(accidents: DataFrame, holidays: DataFrame, date_col: str = "accident_date") -> DataFrame:
    """Add ``public_holiday`` (0/1) as an existence test; never multiplies rows.

    The holiday table holds distinct dates, so it is bounded by the calendar's
    span in days; its size is checked before it is broadcast.
    """
    parsed = C.parse_date(date_col, "yyyy-MM-dd")
    marks = holidays.select(F.col("holiday_date").alias("__holiday"), F.lit(1).alias("public_holiday"))
    joined = accidents.withColumn("__date", parsed).join(
        F.broadcast(marks), F.col("__date") == F.col("__holiday"), "left")
    return joined.withColumn("public_holiday", F.coalesce(F.col("public_holiday"), F.lit(0))).drop("__date", "__holiday")


def weekday_from_name(name: str = "day_week_desc") -> Column:
    """Weekday number of a weekday name, Sunday = 1; unlisted or null gives null."""
    return C.lookup(name, {day: i + 1 for i, day in enumerate(cb.WEEKDAYS)}).cast("int")


def clean_accidents(accidents: DataFrame, calendar: DataFrame) -> DataFrame:
    """Repair the weekday from its name; add ``public_holiday`` and ``at_intersection``."""
    out = accidents.withColumn("day_of_week", weekday_from_name())
    out = flag_holidays(out, holiday_dates(calendar))
    return out.withColumn("at_intersection", C.flag_in("road_geometry", cb.INTERSECTION_GEOMETRIES))


# ------------------------------------------------------- derived accident data

def severity_index() -> Column:
    """3 per death, 2 per serious injury, 1 per other injury; null if any count is null."""
    return C.weighted_sum(cb.SEVERITY_INDEX_WEIGHTS).cast("int")


def person_shares(persons: DataFrame, unprotected: Column | None = None) -> DataFrame:
    """Per accident: person count, mean protection flag, age band and sex shares.

    One aggregation pass: the shares are means of 0/1 indicators over all of
    the accident's person rows (unknown bands and sexes count in the
    denominator only); ``unprotected_ratio`` averages the known flags.
    """
    unprotected = unprotected if unprotected is not None else protection("helmet_belt_worn")
    persons = persons.select("accident_no", "sex", "age_group", unprotected.cast("double").alias("unprotected"))
    band = C.lookup("age_group", cb.AGE_BAND_ALIASES, default=F.col("age_group"))
    found = {cb.age_band_column(b): band == b for b in cb.AGE_BANDS} | {f"sex_{s.lower()}": F.col("sex") == s for s in cb.SEXES}
    # A count takes half the memory of a mean.
    counts = persons.groupBy("accident_no").agg(F.count(F.lit(1)).alias("persons"), F.avg("unprotected").alias("unprotected_ratio"),
                                                *(F.count_if(match).alias(name) for name, match in found.items()))
    return counts.select("accident_no", "persons", "unprotected_ratio", *((F.col(name) / F.col("persons")).alias(name) for name in found))


def accident_ratios(accidents: DataFrame, shares: DataFrame) -> DataFrame:
    """Accidents with persons, with unprotected share, fatal ratio and lethal flag."""
    joined = accidents.join(shares.select("accident_no", "unprotected_ratio"), "accident_no", "inner")
    return joined.select(
        "accident_no", "no_of_vehicles", "severity", "road_geometry", "accident_type",
        C.flag_in("road_geometry", cb.INTERSECTION_GEOMETRIES).alias("at_intersection"),
        "unprotected_ratio",
        C.ratio("no_persons_killed", "no_persons").alias("fatal_ratio"),
        C.flag(F.col("no_persons_killed") > 0).alias("is_lethal"),
    )


def time_features(accidents: DataFrame, weekday: Column | None = None) -> DataFrame:
    """Month, hour, repaired weekday and their cyclic encodings per accident."""
    weekday = weekday if weekday is not None else weekday_from_name()
    out = accidents.select(
        "accident_no",
        F.month(C.parse_date("accident_date", "yyyy-MM-dd")).alias("month"),
        C.parse_hour("accident_time").alias("hour"),
        weekday.alias("day_of_week"),
    )
    return out.select(
        "*",
        C.cyclic_sin("hour", 24).alias("hour_sin"), C.cyclic_cos("hour", 24).alias("hour_cos"),
        C.cyclic_sin("day_of_week", 7).alias("day_sin"), C.cyclic_cos("day_of_week", 7).alias("day_cos"),
    )


def one_hot_categories(accidents: DataFrame) -> list[Column]:
    """0/1 columns for accident type, road geometry and weekday name (fixed vocabularies)."""
    types = [f"type_{i + 1}" for i in range(len(cb.ACCIDENT_TYPES))]
    geoms = [f"geom_{i + 1}" for i in range(len(cb.ROAD_GEOMETRIES))]
    days = [f"day_{d.lower()}" for d in cb.WEEKDAYS]
    return (encoders.one_hot_columns("accident_type_desc", cb.ACCIDENT_TYPES, names=types)
            + encoders.one_hot_columns("road_geometry_desc", cb.ROAD_GEOMETRIES, names=geoms)
            + encoders.one_hot_columns("day_week_desc", cb.WEEKDAYS, names=days))

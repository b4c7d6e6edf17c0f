"""Readers for the crash extracts, with declared schemas.

Schemas are declared rather than inferred, so a job fails early on a
changed extract instead of silently changing types.  Reading Parquet with
a schema keeps column pruning and filter pushdown: a job that needs two
columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadtoll.sources import csv_rows

S, I, L, D, B, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ACCIDENT_SCHEMA = _schema([
    ("accident_no", S), ("accident_date", S), ("accident_time", S), ("accident_type", I),
    ("accident_type_desc", S), ("day_of_week", I), ("day_week_desc", S), ("dca_code", I),
    ("dca_desc", S), ("light_condition", I), ("node_id", L), ("no_of_vehicles", I),
    ("no_persons_killed", I), ("no_persons_inj_2", I), ("no_persons_inj_3", I),
    ("no_persons_not_inj", I), ("no_persons", I), ("police_attend", I), ("road_geometry", I),
    ("road_geometry_desc", S), ("severity", I), ("speed_zone", I), ("rma", S),
])

PERSON_SCHEMA = _schema([
    ("accident_no", S), ("person_id", S), ("vehicle_id", S), ("sex", S), ("age_group", S),
    ("inj_level", I), ("inj_level_desc", S), ("seating_position", S), ("helmet_belt_worn", S),
    ("road_user_type", I), ("road_user_type_desc", S), ("licence_state", S),
    ("taken_hospital", S), ("ejected_code", I),
])

VEHICLE_SCHEMA = _schema([
    ("accident_no", S), ("vehicle_id", S), ("vehicle_year_manuf", D), ("vehicle_dca_code", D),
    ("initial_direction", S), ("road_surface_type", D), ("road_surface_type_desc", S),
    ("reg_state", S), ("vehicle_body_style", S), ("vehicle_make", S), ("vehicle_model", S),
    ("vehicle_power", D), ("vehicle_type", I), ("vehicle_type_desc", S), ("vehicle_weight", D),
    ("construction_type", S), ("fuel_type", S), ("no_of_wheels", D), ("no_of_cylinders", D),
    ("seating_capacity", D), ("tare_weight", D), ("total_no_occupants", D), ("carry_capacity", D),
    ("cubic_capacity", D), ("final_direction", S), ("driver_intent", D), ("vehicle_movement", D),
    ("trailer_type", S), ("vehicle_colour_1", S), ("vehicle_colour_2", S), ("caught_fire", D),
    ("initial_impact", S), ("lamps", D), ("level_of_damage", I), ("towed_away_flag", D),
    ("traffic_control", D), ("traffic_control_desc", S),
])

HOLIDAY_SCHEMA = _schema([
    ("date", S), ("year", S), ("month", S), ("day", S), ("dow", S), ("public_holiday", S),
    ("adelaide", I), ("brisbane", I), ("canberra", I), ("darwin", I), ("hobart", I),
    ("melbourne", I), ("perth", I), ("sydney", I), ("number", I), ("national_holiday", B),
])

REVISION_SCHEMA = _schema([
    ("update_id", L), ("accident_no", S), ("revised_at", TS), ("received_at", TS), ("op", S),
    ("severity", I), ("no_persons_killed", I), ("no_persons_inj_2", I), ("no_persons_inj_3", I),
    ("no_persons_not_inj", I), ("no_persons", I), ("speed_zone", I), ("source_file", S),
])

SCHEMAS = {
    "accident": ACCIDENT_SCHEMA,
    "person": PERSON_SCHEMA,
    "vehicle": VEHICLE_SCHEMA,
    "holiday_calendar": HOLIDAY_SCHEMA,
    "accident_revision": REVISION_SCHEMA,
}

# Column that gives each raw row a stable identity (see ``with_row_id``).
ROW_ID = "row_id"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one crash extract stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_with_row_id(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract and add ``row_id``, a stable identity of each stored row.

    The identity is the file name and the row's position inside that Parquet
    file.  It does not depend on how Spark splits the files into tasks, so
    random draws keyed on it are the same on every rerun and on any cluster
    size, and exact copies of a row still get independent draws.  File names
    must be unique within the table, as Spark's part files are; the folder
    is left out so that moving the data does not change the draws.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return with_row_id(df)


def with_row_id(df: DataFrame) -> DataFrame:
    ident = F.concat_ws(":", F.col("_metadata.file_name"), F.col("_metadata.row_index").cast("string"))
    return df.withColumn(ROW_ID, ident)


# Cells that stand for a missing value, besides empty ones; case counts.
NULL_TEXTS = ("NA", "N/A", "n/a", "#N/A", "#NA", "<NA>", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None")


def read_csv_cells(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """The cells of a CSV extract as texts, missing ones as null, without changing anything else in them.

    ``path`` is a file, a folder of files or a list of either; each file has a
    header line, which must name the columns of ``schema``.  Quoted cells may
    hold line breaks, and still many tasks share a large file.  Only a file with
    loose quotes in cells that aren't quoted, besides line breaks, is read by one task.
    In files whose lines end in CR LF, such a break within a cell reads as LF.
    A row with too many or too few cells stops the job.
    """
    texts = T.StructType([T.StructField(field.name, T.StringType(), True) for field in schema.fields])
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST"}
    reader = spark.read.schema(texts).options(**options).option("header", True).option("enforceSchema", False)
    if csv_rows.one_line_each(spark, path):
        raw = reader.option("lineSep", "\n").csv(path)
    elif csv_rows.has_loose_quotes(rows := csv_rows.joined_rows(spark, path)):
        raw = reader.option("multiLine", True).csv(path)
    else:
        cells = rows.select("header", F.from_csv("value", texts.simpleString(), options | {"multiLine": "true", "lineSep": "\n"}).alias("cells"))
        for found in cells.where("header").select("cells.*").distinct().collect():
            if [name.lower() for name in found] != [name.lower() for name in texts.names]:
                raise ValueError(f"the header of {path} names {list(found)} instead of {texts.names}")
        raw = cells.where(~F.col("header")).select("cells.*")
    return raw.select(*(F.when(~F.col(name).isin("", *NULL_TEXTS), F.col(name)).alias(name) for name in texts.names))


def typed(cell: Column, dtype: T.DataType) -> Column:
    """A text cell as a value of ``dtype``, null if it doesn't read as one; whole numbers may end in ``.0``."""
    if isinstance(dtype, T.StringType):
        return cell
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        cell = F.regexp_extract(cell, r"^\s*([+-]?[0-9]+)(?:\.0*)?\s*$", 1)
    return F.trim(cell).try_cast(dtype)


def read_csv_table(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """A CSV extract (see ``read_csv_cells``) with the types of ``schema``; a cell that doesn't read as its column's type becomes null."""
    cells = read_csv_cells(spark, path, schema)
    return cells.select(*(typed(F.col(field.name), field.dataType).alias(field.name) for field in schema.fields))


def unreadable_cells(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Cells of a CSV extract that don't read as their column's type: column_name, cell, rows."""
    fields = [field for field in schema.fields if not isinstance(field.dataType, T.StringType)]
    bad = [F.when(typed(F.col(field.name), field.dataType).isNull(), F.col(field.name)).alias(field.name) for field in fields]
    cells = read_csv_cells(spark, path, schema).select(*bad).unpivot([], [field.name for field in fields], "column_name", "cell")
    return cells.where(F.col("cell").isNotNull()).groupBy("column_name", "cell").agg(F.count("*").alias("rows"))

"""Loading CSV extracts: cells keep their text, files may be cut anywhere between rows, bad cells are reported."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import types as T

from roadtoll.plans import extracts, trends
from roadtoll.sources import sinks, tables

SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("code", T.LongType()), T.StructField("share", T.DoubleType())])
# Made-up cells: line breaks, quotes, outer spaces, texts that stand for a missing value, and others that only look so.
ROWS = [['a "b",\r\nc', "12", "0.5"], [" ", "7.0", "1e3"], ["", "", ""], ["NULL", "NA", "-nan"], ["none", "9007199254740993", "x"],
        ["\n", "7.5", " 2 "], ["é\\", "nine", "NaN"], [" NA", "+3", "-0"], [" ", "7.0", "1e3"]]


def write(path, rows, ending="\n"):
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator=ending).writerows([SCHEMA.names, *rows])


def test_cells_keep_their_text_however_the_extract_is_cut(spark, tmp_path):
    write(tmp_path / "whole.csv", ROWS)
    write(tmp_path / "windows.csv", ROWS, "\r\n")
    (tmp_path / "parts").mkdir()
    for k in range(4):
        write(tmp_path / "parts" / f"{k}.csv", ROWS[k::4])
    expected = [('a "b",\r\nc', 12, 0.5), (" ", 7, 1000.0), (None, None, None), (None, None, None), ("none", 9007199254740993, None),
                ("\n", None, 2.0), ("é\\", None, None), (" NA", 3, -0.0), (" ", 7, 1000.0)]
    for name in ("whole.csv", "parts", "windows.csv"):
        got = [tuple(row) for row in tables.read_csv_table(spark, str(tmp_path / name), SCHEMA).collect()]
        if name == "windows.csv":  # there, a line break in a cell reads like any other text file's
            expected[0] = ('a "b",\nc', 12, 0.5)
        assert sorted(got, key=repr) == sorted(expected, key=repr), name
        bad = {(row.column_name, row.cell, row.rows) for row in tables.unreadable_cells(spark, str(tmp_path / name), SCHEMA).collect()}
        assert bad == {("code", "7.5", 1), ("code", "nine", 1), ("share", "x", 1)}


def test_many_tasks_share_a_file(spark, tmp_path):
    # Made-up rows; the first file has a cell of many lines, longer than what one task reads.
    broken = [[f'{k} "x",\n' + "\n" * (k % 3), str(k), "0.5"] for k in range(500)] + [["\n".join('a"' * (k % 2) for k in range(3000)), "500", ""]]
    whole = [[f"{k}, x", str(k), "0.5"] for k in range(1000)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        for name, rows, ending in (("broken", broken, "\n"), ("windows", broken, "\r\n"), ("whole", whole, "\n")):
            write(tmp_path / f"{name}.csv", rows, ending)
            table = tables.read_csv_table(spark, str(tmp_path / f"{name}.csv"), SCHEMA)
            expected = [(text, int(code), float(share) if share else None) for text, code, share in rows]
            assert sorted(map(tuple, table.collect()), key=repr) == sorted(expected, key=repr), name
            # No task reads the file as a whole.
            assert table.rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_loose_quotes_do_not_join_rows(spark, tmp_path):
    (tmp_path / "loose.csv").write_text('name,code,share\n5" pipe,1,\nb,2,\n6" pipe,3,\n"c\nd",4,\n')
    table = tables.read_csv_table(spark, str(tmp_path / "loose.csv"), SCHEMA)
    assert sorted(map(tuple, table.select("name", "code").collect())) == [('5" pipe', 1), ('6" pipe', 3), ("b", 2), ("c\nd", 4)]


def test_a_wrong_header_stops_the_job(spark, tmp_path):
    for ending in ("\n", "\r\n"):
        (tmp_path / "wrong.csv").write_bytes(f"name,share,code{ending}a,1,2{ending}".encode())
        with pytest.raises(Exception, match="header"):
            tables.read_csv_table(spark, str(tmp_path / "wrong.csv"), SCHEMA).collect()


def test_other_jobs_start_from_the_loaded_tables(spark, sf0001, tmp_path):
    for name in extracts.CRASH_TABLES:
        tables.read_table(spark, sf0001, name).coalesce(2).write.option("header", True).option("escape", '"').csv(f"{tmp_path}/csv/{name}.csv")
    folder = extracts.load_extracts(spark, f"{tmp_path}/csv", f"{tmp_path}/loaded")
    assert sinks.latest_version(spark, f"{tmp_path}/loaded") == folder
    assert spark.read.parquet(f"{folder}/unreadable_cells").isEmpty()
    assert sorted(trends.monthly_fatality_trend(spark, folder).collect()) == sorted(trends.monthly_fatality_trend(spark, sf0001).collect())


def test_empty_tables_list_their_columns(spark, tmp_path):
    for name in extracts.CRASH_TABLES:
        spark.createDataFrame([], tables.SCHEMAS[name]).write.parquet(tables.table_path(str(tmp_path), name))
    rows = extracts.loaded_columns(spark, str(tmp_path)).collect()
    assert len(rows) == sum(len(tables.SCHEMAS[name]) for name in extracts.CRASH_TABLES)
    assert all((row["rows"], row.nulls, row.distinct_values) == (0, 0, 0) for row in rows)

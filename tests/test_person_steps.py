"""Person steps carry only what a job needs, with the same results."""

from __future__ import annotations

from roadtoll.operators import joins
from roadtoll.plans import features, preprocess, quality
from roadtoll.sources.tables import PERSON_SCHEMA, SCHEMAS, table_path

FLAGS = ["in_metal_box", "unprotected"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaned_persons_are_read_by_column(spark, sf0001):
    whole = preprocess.cleaned_persons(spark, sf0001)
    assert whole.select("sex").inputFiles()
    some = preprocess.cleaned_persons(spark, sf0001, only=["accident_no", "person_id", "complete"])
    assert some.columns == ["accident_no", "person_id", "complete", *FLAGS, "row_id"]
    kept = some.where("complete").na.drop(subset=FLAGS).select("row_id", *FLAGS)
    assert sorted(kept.collect()) == sorted(whole.na.drop().select("row_id", *FLAGS).collect())


def test_shares_are_counted(spark, sf0001):
    assert plan(features.accident_person_shares(spark, sf0001)).count("partial_avg(") == 1


def test_repeated_rows_are_found_by_hash_first(spark, tmp_path):
    row = ["a", None, "v", "F", "70+", 1, "x", "D", "1", 2, "y", None, "N", 0]
    rows = [row, row, ["a", "", *row[2:]], ["b", *row[1:]]]
    spark.createDataFrame(rows, PERSON_SCHEMA).write.parquet(table_path(str(tmp_path), "person"))
    found = quality.duplicate_person_rows(spark, str(tmp_path))
    assert [tuple(one) for one in found.collect()] == [(*row, 2)]
    assert "LeftSemi" in plan(found)


def test_rows_without_a_match_are_dropped_before_a_join(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "key string, n int")
    table = spark.createDataFrame([("a",), ("a",), ("c",)], "key string")
    assert [tuple(row) for row in joins.likely_matches(rows, table, "key").collect()] == [("a", 1), ("a", 1)]
    assert joins.likely_matches(rows, table, "key", most=1).count() == 4


def test_persons_of_other_accidents_are_not_shuffled_for_the_casualties(spark, tmp_path):
    for name in ("accident", "person", "vehicle"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(table_path(str(tmp_path), name))
    assert "LeftSemi" in plan(features.fatal_casualties(spark, str(tmp_path)))


def test_accidents_are_not_broadcast_to_their_persons(spark, tmp_path):
    for name in ("accident", "person", "vehicle", "holiday_calendar"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(table_path(str(tmp_path), name))
    assert "SortMergeJoin [accident_no" in plan(features.lethality_table(spark, str(tmp_path), balanced=False))

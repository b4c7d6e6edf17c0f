"""Plan-shape checks: no Python evaluation, pruned scans, pushed filters, bounded windows."""

from __future__ import annotations

import re

import pytest

from roadtoll.cli import JOBS

PLANNED = [
    "clean_vehicles", "clean_persons", "clean_accidents", "validate_crash_extracts", "holiday_dates",
    "flag_public_holidays", "repair_weekday", "repair_vehicle_types", "normalize_person_fields",
    "attach_vehicle_type", "enclosure_class", "impute_enclosure", "protection_class", "impute_protection",
    "vehicle_key_conflicts", "duplicate_person_rows", "orphan_references", "reconcile_person_counts",
    "accident_person_shares", "accident_ratios", "accident_time_features", "age_band_upper", "severity_index",
    "one_hot_accident_categories", "category_codes", "weekday_hour_weights", "fatal_time_grid_raw",
    "fatal_time_grid_weighted", "fatal_casualties", "value_frequencies", "contingency_counts", "column_entropy",
    "chi_square_tests", "cramers_v", "accident_mutual_information", "person_mutual_information",
    "fatal_ratio_trends", "fatal_vs_all_distribution", "severity_profiles", "complete_case_counts",
    "revision_latest_state", "late_revisions", "monthly_fatality_trend", "approx_distinct_nodes",
    "approx_speed_quantiles", "approx_top_vehicle_makes", "holiday_fatality_rates", "speed_zone_lethality",
    "protection_injury_rates", "injury_severity_by_seat", "vehicle_age_severity", "ejection_fatality_rates",
]

PYTHON_NODES = re.compile(r"EvalPython|PythonUDF|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_evaluation(spark, sf0001, name):
    assert not PYTHON_NODES.search(plan_text(JOBS[name](spark, sf0001)))


def test_weighted_grid_reads_only_needed_columns_and_pushes_the_fatal_filter(spark, sf0001):
    plan = plan_text(JOBS["fatal_time_grid_weighted"](spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^\n]*?)>", plan)
    assert schemas and all(s.count(":") <= 4 for s in schemas)
    assert "EqualTo(severity,1)" in plan


def test_windows_are_partitioned_or_over_summaries(spark, sf0001):
    # Ranking for exact samples runs per (class, bucket), never over one global window of rows.
    from roadtoll.operators import sampling
    from roadtoll.functions import columns as C
    df = spark.read.parquet(f"{sf0001}/accident.parquet").withColumn("y", (C.uniform(1, "t", "accident_no") < 0.5).cast("int"))
    ranked = sampling.stratum_rank(df, "y", C.uniform(1, "r", "accident_no"), ["accident_no"], counts={0: 1, 1: 1})
    plan = plan_text(ranked)
    windows = re.findall(r"Window \[[^\n]*", plan)
    assert windows and all("__bucket" in w for w in windows if "row_number" in w)

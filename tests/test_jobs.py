"""Laws of the jobs whose output is not fixed by reference SQL (draws, models, clusters, sketches)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from roadtoll.plans import (associations, clustering, features, preprocess, quality,
                            trends)
from tests.compare import assert_same_rows, duckdb_result


def test_clean_persons_keeps_rows_and_imputes_by_law(spark, odd):
    before = preprocess.impute_protection(spark, odd).toPandas()
    enclosure = preprocess.impute_enclosure(spark, odd).toPandas()
    raw = spark.read.parquet(f"{odd}/person.parquet").count()
    assert len(before) == raw and len(enclosure) == raw
    known = enclosure["in_metal_box_before"].notna()
    assert (enclosure.loc[known, "in_metal_box_before"] == enclosure.loc[known, "in_metal_box"]).all()
    assert enclosure["in_metal_box"].notna().all()
    p = enclosure.loc[known, "in_metal_box_before"].mean()
    imputed = enclosure.loc[~known, "in_metal_box"]
    assert abs(imputed.mean() - p) <= 3 * math.sqrt(p * (1 - p) / len(imputed)) + 0.001
    for g, grp in before.dropna(subset=["in_metal_box"]).groupby("in_metal_box"):
        k = grp["unprotected_before"].notna()
        assert (grp.loc[k, "unprotected_before"] == grp.loc[k, "unprotected"]).all()
        p = grp.loc[k, "unprotected_before"].mean()
        imp = grp.loc[~k, "unprotected"]
        if len(imp):
            assert abs(imp.mean() - p) <= 3 * math.sqrt(p * (1 - p) / len(imp)) + 0.001


def test_imputation_is_reproducible(spark, sf0001):
    a = preprocess.clean_persons(spark, sf0001).toPandas()
    b = preprocess.clean_persons(spark, sf0001).toPandas()
    assert_same_rows(a, b)


def test_preprocess_writes_six_tables(spark, sf0001):
    out = {r["table_name"]: r for r in preprocess.preprocess_crash_tables(spark, sf0001).collect()}
    assert set(out) == {f"cleaned_{t}{s}" for t in ("vehicle", "person", "accident") for s in ("", "_complete")}
    for t in ("vehicle", "person", "accident"):
        assert out[f"cleaned_{t}"]["rows"] == out[f"cleaned_{t}"]["source_rows"]
        assert out[f"cleaned_{t}_complete"]["rows"] <= out[f"cleaned_{t}"]["rows"]
    again = {r["table_name"]: r["rows"] for r in preprocess.preprocess_crash_tables(spark, sf0001).collect()}
    assert again == {k: v["rows"] for k, v in out.items()}


FATAL_CASUALTY_SQL = """
WITH p AS (
    SELECT accident_no, person_id,
           CASE WHEN sex IN ('Unknown', 'Not Known', 'N/A', 'NK') THEN NULL ELSE sex END AS sex,
           CASE WHEN age_group IN ('Unknown', 'Not Known', 'N/A', 'NK') THEN NULL ELSE age_group END AS age_group,
           road_user_type
    FROM person
), q AS (
    SELECT *, coalesce(TRY_CAST(coalesce(
               nullif(regexp_extract(age_group, '^\\s*[0-9]+\\s*-\\s*([0-9]+)\\s*$', 1), ''),
               nullif(regexp_extract(age_group, '^\\s*([0-9]+)\\s*\\+?\\s*$', 1), '')) AS INTEGER), 0) AS max_age
    FROM p
)
SELECT q.accident_no, q.person_id, a.speed_zone, q.max_age, CASE WHEN q.sex = 'M' THEN 1 ELSE 0 END AS sex,
       a.light_condition, 3 * a.no_persons_killed + 2 * a.no_persons_inj_2 + a.no_persons_inj_3 AS severity_index,
       a.severity
FROM q JOIN accident a ON a.accident_no = q.accident_no
WHERE a.severity = 1 AND a.speed_zone <= 130 AND coalesce(q.road_user_type NOT IN (1, 6, 9), TRUE)
  AND q.sex IN ('M', 'F') AND q.max_age <> 0
"""


def test_fatal_casualties_fixed_columns_match_sql(spark, odd):
    got = features.fatal_casualties(spark, odd).toPandas()
    want = duckdb_result(odd, FATAL_CASUALTY_SQL)
    assert_same_rows(got.drop(columns=["unprotected"]), want)
    assert set(got["unprotected"].dropna().unique()) <= {0, 1}


def test_lethality_features_balanced_and_bounded(spark, sf001):
    df = features.lethality_features(spark, sf001).toPandas()
    assert len(df.columns) == 50 and df["accident_no"].is_unique
    assert (df.is_lethal == 1).sum() == (df.is_lethal == 0).sum() > 0
    shares = [c for c in df.columns if c.startswith(("age_", "sex_"))] + ["unprotected_ratio"]
    assert ((df[shares] >= 0) & (df[shares] <= 1)).all().all()
    assert (df.speed_zone < 120).all()
    onehots = [c for c in df.columns if c.startswith(("type_", "geom_", "day_"))]
    assert df[onehots].isin([0, 1]).all().all()


def test_mi_feature_ranking_law(spark, sf001):
    df = associations.mi_feature_ranking(spark, sf001).toPandas().sort_values("rank")
    assert df["rank"].tolist() == list(range(1, 49)) and (df.mi >= 0).all()
    assert (np.diff(df.mi.values) <= 1e-15).all()


def test_person_associations_bounds(spark, sf0001):
    df = associations.person_associations(spark, sf0001).toPandas()
    assert len(df) == 10 and (df.mi >= 0).all() and ((df.nmi >= 0) & (df.nmi <= 1 + 1e-12)).all()


def test_accident_associations_bounds(spark, sf0001):
    df = associations.accident_associations(spark, sf0001).toPandas()
    assert len(df) == 15 and (df.mi >= 0).all()


def test_ols_job_matches_numpy(spark, sf001):
    got = {r["term"]: r for r in associations.fatal_ratio_ols(spark, sf001).collect()}
    ratios = features.accident_ratios(spark, sf001).toPandas().dropna(
        subset=["fatal_ratio", "no_of_vehicles", "unprotected_ratio"])
    X = np.column_stack([np.ones(len(ratios)), ratios.no_of_vehicles, ratios.unprotected_ratio])
    beta, *_ = np.linalg.lstsq(X, ratios.fatal_ratio.values, rcond=None)
    for name, b in zip(["intercept", "no_of_vehicles", "unprotected_ratio"], beta):
        assert got[name]["coef"] == pytest.approx(b, rel=1e-8, abs=1e-12)
        assert got[name]["n"] == len(ratios)


def test_validate_crash_extracts_matches_pandas(spark, odd):
    got = quality.validate_crash_extracts(spark, odd).toPandas().set_index(["table_name", "column_name"])
    tokens = {"Unknown", "Not Known", "N/A", "NK", "NA", "NaN", "nan", "#VALUE!"}
    for table in ("accident", "person", "vehicle", "holiday_calendar"):
        pdf = pd.read_parquet(f"{odd}/{table}.parquet")
        for col in pdf.columns:
            row = got.loc[(table, col)]
            s = pdf[col]
            assert row["rows"] == len(s) and row["nulls"] == s.isna().sum(), (table, col)
            assert row["distinct_values"] == s.dropna().nunique(), (table, col)
            if s.dtype == object:
                text = s.dropna()
                assert row["blanks"] == text.str.fullmatch(r"\s*").sum(), (table, col)
                assert row["tokens"] == text.isin(tokens).sum(), (table, col)


def test_approx_distinct_nodes_within_five_percent(spark, sf001):
    got = trends.approx_distinct_nodes(spark, sf001).toPandas().set_index("year")
    acc = pd.read_parquet(f"{sf001}/accident.parquet")
    acc["year"] = pd.to_datetime(acc.accident_date, format="%Y-%m-%d", errors="coerce").dt.year
    exact = acc.dropna(subset=["year"]).groupby("year").node_id.nunique()
    for year, n in exact.items():
        assert abs(got.loc[int(year), "distinct_nodes"] - n) <= 0.05 * n


def test_approx_speed_quantiles_rank_bound(spark, odd):
    got = trends.approx_speed_quantiles(spark, odd).toPandas()
    acc = pd.read_parquet(f"{odd}/accident.parquet").dropna(subset=["severity", "speed_zone"])
    acc = acc[~acc.speed_zone.isin([777, 999])]
    for _, row in got.iterrows():
        values = np.sort(acc[acc.severity == row.severity].speed_zone.values)
        n = len(values)
        assert row.n == n
        for q, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")]:
            ranks = np.nonzero(values == row[col])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


def test_approx_top_vehicle_makes_law(spark, odd):
    got = trends.approx_top_vehicle_makes(spark, odd).toPandas().set_index("vehicle_make")
    acc = pd.read_parquet(f"{odd}/accident.parquet")
    veh = pd.read_parquet(f"{odd}/vehicle.parquet")
    fatal = set(acc[acc.severity == 1].accident_no)
    v = veh[veh.accident_no.isin(fatal) & veh.vehicle_make.notna()]
    counts = v.vehicle_make.value_counts()
    n = len(v)
    for make, c in counts.items():
        if c >= 0.02 * n:
            assert make in got.index
        if make in got.index:
            assert abs(got.loc[make, "vehicles"] - c) <= 0.001 * n
    assert all(counts.get(m, 0) >= 0.01 * n for m in got.index)


def _check_nearest_centre(df: pd.DataFrame, features: list[str]) -> None:
    centres = df.groupby("cluster")[features].mean()
    pts = df[features].to_numpy()
    d = ((pts[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(df)), [list(centres.index).index(c) for c in df.cluster]]
    assert (own <= d.min(axis=1) + 1e-9).all()


def test_time_clusters_are_local_optima(spark, sf001):
    from roadtoll.operators.clustering import min_max_scale

    for job, measure, k in [(clustering.time_clusters_weighted, "weighted_ppl_killed", 9),
                            (clustering.time_clusters_raw, "killed", 3)]:
        out = job(spark, sf001)
        pdf = min_max_scale(out, [measure], -1.0, 1.0).toPandas()
        pdf["day_sin"] = np.sin(2 * np.pi * pdf.day_of_week / 7)
        pdf["day_cos"] = np.cos(2 * np.pi * pdf.day_of_week / 7)
        pdf["hour_sin"] = np.sin(2 * np.pi * pdf.hour / 24)
        pdf["hour_cos"] = np.cos(2 * np.pi * pdf.hour / 24)
        assert pdf.cluster.nunique() == k
        _check_nearest_centre(pdf, [f"{measure}_scaled", "day_sin", "day_cos", "hour_sin", "hour_cos"])


def test_time_clusters_merged_groups_follow_clusters(spark, sf001):
    pdf = clustering.time_clusters_merged(spark, sf001).toPandas()
    assert (pdf.groupby("cluster").cluster_group.nunique() == 1).all()
    assert set(pdf.cluster_group.dropna()) <= {0, 1, 2, 3, 4}


def test_cluster_exports_round_trip(spark, sf001):
    import json

    from roadtoll.plans.io import output_dir
    from roadtoll.sources import sinks

    rows = clustering.time_clusters_raw(spark, sf001).toPandas()
    root = output_dir(spark, sf001, "time_clusters_raw")
    files = spark.read.option("header", True).option("inferSchema", True).csv(
        sinks.latest_version(spark, f"{root}/clusters")).toPandas()
    assert len(files) == len(rows)
    assert sorted(files.cluster.unique()) == sorted(rows.cluster.unique())
    merged = files.merge(rows, on=["hour", "day_of_week"], suffixes=("_file", ""))
    assert (merged.cluster_file == merged.cluster).all()
    profiles = spark.read.text(sinks.latest_version(spark, f"{root}/profiles")).toPandas()
    assert len(profiles) == rows.cluster.nunique()
    for text in profiles.value:
        stats = json.loads(text)
        assert set(stats) == {"hour", "day_of_week", "killed"}
        assert set(stats["killed"]) == {"mean", "median", "std_dev", "min", "max", "count"}
    counts = sorted(json.loads(t)["hour"]["count"] for t in profiles.value)
    assert counts == sorted(rows.groupby("cluster").size().astype(float).tolist())


def test_hazard_export_keeps_integer_columns(spark, sf0001):
    from roadtoll.plans.io import output_dir
    from roadtoll.sources import sinks

    clustering.hazard_clusters(spark, sf0001)
    folder = sinks.latest_version(spark, f"{output_dir(spark, sf0001, 'hazard_clusters')}/clusters")
    first = next(line for line in spark.read.text(folder).toPandas().value if not line.startswith("unprotected"))
    assert all("." not in v for v in first.split(",")[:7])


def test_complete_twins_have_no_nulls_and_match_pandas(spark, odd):
    out = {r["table_name"]: r["rows"] for r in preprocess.preprocess_crash_tables(spark, odd).collect()}
    published = preprocess.published_cleaned_tables(spark, odd)
    assert set(published) == set(out)
    for table in ("cleaned_vehicle", "cleaned_person", "cleaned_accident"):
        full = published[table].toPandas()
        twin = published[f"{table}_complete"].toPandas()
        assert not twin.isna().any().any()
        assert len(twin) == len(full.dropna()) == out[f"{table}_complete"]
        assert len(full) == out[table]


def test_quarantine_splits_every_row_once(spark, odd):
    from roadtoll.plans.io import output_dir
    from roadtoll.sources import sinks

    bad = quality.quarantine_accident_rows(spark, odd).toPandas()
    root = output_dir(spark, odd, "quarantine_accident_rows")
    good = sinks.read_published(spark, f"{root}/accepted").toPandas()
    raw = pd.read_parquet(f"{odd}/accident.parquet")
    assert len(good) + len(bad) == len(raw)
    assert set(good.accident_no).isdisjoint(set(bad.accident_no))
    assert list(good.columns) == list(raw.columns)
    assert all(list(r) == sorted(set(r)) and len(r) > 0 for r in bad.reasons)

"""Operator unit tests on small hand-built rows, including odd values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from roadtoll.functions import columns as C
from roadtoll.operators import aggregates, cleaning, clustering, sampling, stats
from roadtoll.plans import crash
from roadtoll.sources import sinks, tables


def test_weekday_from_name_ignores_number_and_case(spark):
    df = spark.createDataFrame([("a", 1, "Monday"), ("b", 3, "monday"), ("c", 7, None), ("d", None, "Saturday")],
                               "k string, day_of_week int, day_week_desc string")
    got = dict(df.select("k", crash.weekday_from_name().alias("d")).collect())
    assert got == {"a": 2, "b": None, "c": None, "d": 7}


def test_speed_filters_keep_the_right_sentinels(spark):
    df = spark.createDataFrame([(s,) for s in (40, 110, 120, 130, 777, 999, None)], "speed_zone int")
    assert sorted(r[0] for r in df.where(F.col("speed_zone") < 120).collect()) == [40, 110]
    assert sorted(r[0] for r in df.where(F.col("speed_zone") <= 130).collect()) == [40, 110, 120, 130]


def test_blank_seats_tokens_and_belt_codes(spark):
    # Made-up person rows with blank, token and junk cells.
    rows = [("A1", "1", None, "Unknown", "NK", 1, "Killed", " ", " 3 ", 2, "Drivers", None, "N", 0),
            ("A1", "2", "A", "M", "Not Known", 3, "x", "", "nan", 3, "Passengers", "V", "Y", 1),
            ("A1", "3", "B", "unknown", "70", 4, "y", None, "99", 1, "Pedestrians", "N/A", None, None)]
    df = spark.createDataFrame(rows, tables.PERSON_SCHEMA)
    out = {r["person_id"]: r for r in crash.normalize_persons(df).collect()}
    assert out["1"]["seating_position"] == "D" and out["2"]["seating_position"] == "D"
    assert out["3"]["seating_position"] is None
    assert out["1"]["sex"] is None and out["1"]["age_group"] is None and out["2"]["age_group"] is None
    assert out["3"]["sex"] == "unknown" and out["3"]["licence_state"] is None
    assert [out[k]["helmet_belt_worn"] for k in "123"] == [3, None, 99]


def test_vehicle_repair_uses_recoded_style_and_updated_description(spark):
    schema = tables.VEHICLE_SCHEMA
    base = {f.name: None for f in schema.fields}

    def row(**kw):
        r = dict(base, **kw)
        return tuple(r[f.name] for f in schema.fields)

    df = spark.createDataFrame([
        row(accident_no="A", vehicle_id="A", vehicle_body_style="SEDAN", vehicle_type=18, vehicle_type_desc="Not Applicable"),
        row(accident_no="A", vehicle_id="B", vehicle_body_style="ZZ", vehicle_type=18, vehicle_type_desc="Not Applicable"),
        row(accident_no="A", vehicle_id="C", vehicle_body_style="OF SHD", vehicle_type=1, vehicle_type_desc="Car"),
        row(accident_no="A", vehicle_id="D", vehicle_body_style="sedan", vehicle_type=18, vehicle_type_desc="Not Applicable"),
    ], schema)
    out = {r["vehicle_id"]: r for r in crash.clean_vehicles(df).collect()}
    assert (out["A"]["vehicle_body_style"], out["A"]["vehicle_type"], out["A"]["vehicle_type_desc"]) == ("SED", 1, "Car")
    assert (out["B"]["vehicle_type"], out["B"]["vehicle_type_desc"]) == (18, "Not Applicable")
    assert out["C"]["vehicle_body_style"] == "OF/SHD"
    assert out["D"]["vehicle_type"] == 18


def test_band_upper(spark):
    df = spark.createDataFrame([(v,) for v in ("5-12", "70", "70+", None, "x-y", "Unknown", "30-39")], "a string")
    got = [r[0] for r in df.select(C.band_upper("a")).collect()]
    assert got == [12, 70, 70, 0, 0, 0, 39]


def test_half_even_rounding_of_binary_values(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (8.345,)], "v double")
    assert [r[0] for r in df.select(C.round_half_even("v", 2)).collect()] == [0.12, 1.01, 8.35]


def test_uniform_matches_documented_formula(spark):
    import hashlib

    df = spark.createDataFrame([("T20190000001",)], "k string")
    got = df.select(C.uniform(42, "balance", "k")).collect()[0][0]
    digest = hashlib.md5(b"42|balance|T20190000001").hexdigest()
    assert got == int(digest[:13], 16) / 2**52


def test_imputation_keeps_known_values_and_follows_group_share(spark):
    rows = [(f"r{i}", g, (1 if i % 4 == 0 else 0) if i % 3 else None) for i in range(3000) for g in [i % 2]]
    df = spark.createDataFrame(rows, "row_id string, g int, flag int")
    out = cleaning.impute_by_distribution(df, "flag", ["row_id"], 7, "t", by="g").toPandas()
    src = df.toPandas()
    merged = src.merge(out, on=["row_id", "g"], suffixes=("_in", "_out"))
    known = merged["flag_in"].notna()
    assert (merged.loc[known, "flag_in"] == merged.loc[known, "flag_out"]).all()
    assert merged["flag_out"].notna().all()
    for g in (0, 1):
        p = merged[(merged.g == g) & known]["flag_in"].mean()
        imputed = merged[(merged.g == g) & ~known]["flag_out"]
        n = len(imputed)
        assert abs(imputed.mean() - p) <= 3 * math.sqrt(p * (1 - p) / n) + 0.001


def test_imputation_leaves_null_when_group_has_no_known_value(spark):
    df = spark.createDataFrame([("a", 1, None), ("b", 1, None), ("c", 2, 1), ("d", None, None)],
                               "row_id string, g int, flag int")
    out = dict(cleaning.impute_by_distribution(df, "flag", ["row_id"], 1, "t", by="g")
               .select("row_id", "flag").collect())
    assert out == {"a": None, "b": None, "c": 1, "d": None}


def test_stratum_rank_equals_plain_window_over_many_buckets(spark):
    from pyspark.sql import Window

    df = spark.range(5000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 3).alias("label"))
    u = C.uniform(3, "x", "k")
    ranked = sampling.stratum_rank(df, "label", u, ["k"], rows_per_bucket=97)
    plain = df.withColumn("r2", F.row_number().over(Window.partitionBy("label").orderBy(u, "k")))
    joined = ranked.join(plain, ["k", "label"])
    assert joined.where(F.col("stratum_rank") != F.col("r2")).count() == 0


def test_downsample_negatives_is_exact_and_fails_when_short(spark):
    df = spark.range(100).select(F.col("id").cast("string").alias("k"), F.when(F.col("id") < 10, 1).otherwise(0).alias("y"))
    out = sampling.downsample_negatives(df, "y", ["k"], 42)
    assert out.where("y = 1").count() == 10 and out.where("y = 0").count() == 10
    with pytest.raises(ValueError):
        sampling.downsample_negatives(df.withColumn("y", 1 - F.col("y")), "y", ["k"], 42)


def test_split_and_folds_are_disjoint_complete_and_even(spark):
    df = spark.range(1001).select(F.col("id").cast("string").alias("k"), (F.col("id") % 2).alias("y"))
    split = sampling.stratified_split(df, "y", ["k"], 42).toPandas()
    assert len(split) == 1001
    for y, n in split.groupby("y").size().items():
        assert (split[(split.y == y)].split == "test").sum() == math.ceil(0.2 * n)
    folds = sampling.stratified_folds(df, "y", ["k"], 42).toPandas()
    sizes = folds.groupby(["y", "fold"]).size()
    for y in (0, 1):
        assert sizes[y].max() - sizes[y].min() <= 1


def test_chi_square_two_by_two_with_and_without_yates(spark):
    rows = [("a", 1)] * 10 + [("a", 0)] * 20 + [("b", 1)] * 30 + [("b", 0)] * 15
    df = spark.createDataFrame(rows, "f string, y int")
    plain = stats.chi_square(df, ["f"], "y", yates=False).collect()[0]
    yates = stats.chi_square(df, ["f"], "y", yates=True).collect()[0]
    assert plain["chi2"] == pytest.approx(8.035714, abs=1e-6)
    assert yates["chi2"] == pytest.approx(6.752232, abs=1e-6)
    v = stats.cramers_v(stats.chi_square(df, ["f"], "y")).collect()[0]["v"]
    assert 0 <= v <= 1


def test_chi_square_counts_unobserved_cells(spark):
    rows = [("a", 1)] * 5 + [("b", 0)] * 5 + [("c", 0)] * 3 + [("c", 1)] * 2
    df = spark.createDataFrame(rows, "f string, y int")
    chi = stats.chi_square(df, ["f"], "y", yates=False).collect()[0]
    n, table = 15, {("a", 1): 5, ("b", 0): 5, ("c", 0): 3, ("c", 1): 2}
    rx = {"a": 5, "b": 5, "c": 5}
    cy = {0: 8, 1: 7}
    want = sum((table.get((x, y), 0) - rx[x] * cy[y] / n) ** 2 / (rx[x] * cy[y] / n) for x in rx for y in cy)
    assert chi["chi2"] == pytest.approx(want) and chi["dof"] == 2


def test_mutual_information_matches_brute_force(spark):
    import collections

    rows = [(i % 3, (i * 7) % 5 % 2) for i in range(200)] + [(None, 1)]
    df = spark.createDataFrame(rows, "x int, y int")
    got = stats.mutual_information(df, ["x"], ["y"]).collect()[0]
    data = [(x, y) for x, y in rows if x is not None]
    n = len(data)
    cxy = collections.Counter(data)
    cx = collections.Counter(x for x, _ in data)
    cy = collections.Counter(y for _, y in data)
    mi = sum(c / n * math.log(c * n / (cx[x] * cy[y])) for (x, y), c in cxy.items())
    hx = -sum(c / n * math.log(c / n) for c in cx.values())
    hy = -sum(c / n * math.log(c / n) for c in cy.values())
    assert got["mi"] == pytest.approx(mi, abs=1e-12)
    assert got["nmi"] == pytest.approx(mi / ((hx + hy) / 2), abs=1e-12)
    assert got["rows"] == n


def test_ols_matches_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(0)
    x1, x2 = rng.normal(size=300), rng.uniform(size=300)
    y = 0.3 + 0.5 * x1 - 1.2 * x2 + rng.normal(scale=0.4, size=300)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)] + [(None, 1.0, 1.0)],
                               "x1 double, x2 double, y double")
    terms, model = stats.ols(df, "y", ["x1", "x2"])
    X = np.column_stack([np.ones(300), x1, x2])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    sigma2 = resid @ resid / (300 - 3)
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * sigma2)
    for (name, coef, s, t, p), b, e in zip(terms, beta, se):
        assert coef == pytest.approx(b, rel=1e-9) and s == pytest.approx(e, rel=1e-9)
        assert 0 <= p <= 1
    assert model["n"] == 300
    assert model["r2"] == pytest.approx(1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())), rel=1e-9)


def test_student_t_p_values():
    # Two-sided p-values of the t distribution at known points.
    assert stats._student_t_sf(2.0, 10) == pytest.approx(0.07338803, abs=1e-7)
    assert stats._student_t_sf(0.0, 5) == pytest.approx(1.0)
    assert stats._student_t_sf(1.96, 1e6) == pytest.approx(0.0499958, abs=1e-6)


def test_min_max_scale_constant_column_goes_to_midpoint(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    out = clustering.min_max_scale(df, ["a", "b"], -1.0, 1.0).orderBy("a").collect()
    assert [r["a_scaled"] for r in out] == [-1.0, 1.0] and [r["b_scaled"] for r in out] == [0.0, 0.0]


def test_kmeans_recovers_planted_clusters_and_is_a_fixed_point(spark):
    import random

    random.seed(1)
    pts = [(cx + random.gauss(0, 0.05), cy + random.gauss(0, 0.05))
           for cx, cy in [(0, 0), (3, 3), (0, 3)] for _ in range(100)]
    df = spark.createDataFrame(pts, "a double, b double")
    labelled = clustering.kmeans_assign(df, ["a", "b"], 3, 5).toPandas()
    assert sorted(labelled.groupby("cluster").size().tolist()) == [100, 100, 100]
    centres = labelled.groupby("cluster")[["a", "b"]].mean()
    for _, row in labelled.iterrows():
        d = ((centres - [row.a, row.b]) ** 2).sum(axis=1)
        assert d.idxmin() == row.cluster or d.min() == d[row.cluster]


def test_elbow_k1_is_n_times_population_variance(spark):
    import numpy as np

    pts = [(float(i % 7), float(i % 3)) for i in range(50)]
    df = spark.createDataFrame(pts, "a double, b double")
    curve = dict(clustering.elbow_curve(df, ["a", "b"], [1, 2, 30], seed=1))
    arr = np.array(pts)
    assert curve[1] == pytest.approx(len(pts) * arr.var(axis=0).sum(), rel=1e-12)
    assert curve[2] >= 0 and curve[30] == 0.0


def test_cluster_profile_one_row_cluster_has_null_std(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 3.0), (1, 5.0)], "c int, v double")
    prof = {r["c"]: r for r in aggregates.cluster_profile(df, "c", ["v"]).collect()}
    assert prof[0]["median"] == 2.0 and prof[0]["std_dev"] == pytest.approx(math.sqrt(2))
    assert prof[1]["std_dev"] is None and prof[1]["count"] == 1


def test_csv_reader_nulls_tokens_and_float_coded_integers(spark, tmp_path):
    # Made-up holiday rows: a quoted comma in a name and a missing date.
    path = tmp_path / "h.csv"
    path.write_text('date,year,month,day,dow,public_holiday,adelaide,brisbane,canberra,darwin,hobart,melbourne,'
                    'perth,sydney,number,national_holiday\r\n'
                    '1/1/2012,2012,1,1,Sun,New Year,1,1,1,1,1,1.0,1,1,8,TRUE\r\n'
                    'NaN,#VALUE!,#VALUE!,#VALUE!,Mon,"Labour Day, observed",,,,,,1,,,1,FALSE\r\n')
    df = tables.read_csv_table(spark, str(path), tables.HOLIDAY_SCHEMA)
    rows = df.collect()
    assert rows[0]["melbourne"] == 1 and rows[0]["national_holiday"] is True
    assert rows[1]["date"] is None and rows[1]["public_holiday"] == "Labour Day, observed"
    assert [r["holiday_date"].isoformat() for r in crash.holiday_dates(df).collect()] == ["2012-01-01"]


def test_published_table_round_trip_and_versions(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    folder = str(tmp_path / "t")
    sinks.publish_table(df, folder)
    sinks.publish_table(df.where("k = 1"), folder)
    assert len(sinks.committed_versions(spark, folder)) == 2
    assert sinks.read_published(spark, folder).count() == 1
    (tmp_path / "t" / "v=99999999").mkdir()
    assert sinks.read_published(spark, folder).count() == 1


def test_mixed_units_scales_nmi_by_ln2(spark):
    df = spark.createDataFrame([(i % 3, i % 2) for i in range(60)], "x int, y int")
    plain = stats.mutual_information(df, ["x"], ["y"]).collect()[0]
    mixed = stats.mutual_information(df, ["x"], ["y"], mixed_units=True).collect()[0]
    assert mixed["nmi"] == pytest.approx(plain["nmi"] * math.log(2))


def test_approximate_profile_agrees_with_exact(spark, odd):
    from roadtoll.plans import quality

    df = spark.read.parquet(f"{odd}/accident.parquet")
    exact = {r["column_name"]: r for r in quality.profile_columns(df, "accident").collect()}
    approx = {r["column_name"]: r for r in quality.profile_columns(df, "accident", approx_distinct=True).collect()}
    assert set(exact) == set(approx)
    for c, e in exact.items():
        a = approx[c]
        assert (a["rows"], a["nulls"], a["blanks"], a["tokens"]) == (e["rows"], e["nulls"], e["blanks"], e["tokens"])
        assert abs(a["distinct_values"] - e["distinct_values"]) <= 0.1 * e["distinct_values"] + 1


def test_lookup_join_null_keys_never_match_and_rows_never_multiply(spark):
    left = spark.createDataFrame([("a", "A", 1), ("a", None, 2), (None, "A", 3), ("a", None, 2), ("b", "B", 4)],
                                 "accident_no string, vehicle_id string, n int")
    table = spark.createDataFrame([("a", "A", 10), ("b", "B", 20), (None, None, 99)],
                                  "accident_no string, vehicle_id string, vehicle_type int")
    out = cleaning.lookup_join(left, table, ["accident_no", "vehicle_id"]).orderBy("n").collect()
    assert [(r["n"], r["vehicle_type"]) for r in out] == [(1, 10), (2, None), (2, None), (3, None), (4, 20)]
    assert out[0].asDict().keys() == {"accident_no", "vehicle_id", "n", "vehicle_type"}


def test_balance_groups_is_empty_when_an_expected_class_is_absent(spark):
    df = spark.createDataFrame([(i, 0) for i in range(10)], "n int, unprotected int")
    assert sampling.balance_groups(df, "unprotected", ["n"], 1, classes=(0, 1)).count() == 0
    assert sampling.balance_groups(df, "unprotected", ["n"], 1).count() == 10


def test_smallest_draws_equal_a_full_sort(spark):
    from roadtoll.functions import columns as C
    df = spark.range(500).withColumn("u", C.uniform(3, "t", "id"))
    want = [r.id for r in df.orderBy("u", "id").limit(123).collect()]
    got = {r.id for r in sampling.smallest_draws(df, C.uniform(3, "t", "id"), ["id"], 123, ranges=7).collect()}
    assert got == set(want)
    assert sampling.smallest_draws(df, C.uniform(3, "t", "id"), ["id"], 900).count() == 500

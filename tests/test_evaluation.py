"""Rankings, calibration, confidence bands, imputation and clustering against brute force.  All rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtoll.operators import clustering, imputation, positions, stats
from roadtoll.plans import validation


def test_risk_is_the_best_non_decreasing_fit(spark):
    known = [(0.1, 0), (0.1, 1), (0.2, 0), (0.3, 0), (0.5, 1), (0.5, 0), (0.6, 1)]
    frame = spark.createDataFrame(known, "probability double, is_lethal int")
    asked = spark.createDataFrame([(0.0,), (0.1,), (0.2,), (0.3,), (0.4,), (0.5,), (0.6,), (0.9,)], "probability double")
    risks = [row.risk for row in validation.calibrated(asked, frame).orderBy("probability").collect()]
    assert risks == pytest.approx([0.25, 0.25, 0.25, 0.25, 0.375, 0.5, 1, 1])  # the first four known rows are pooled
    assert validation.calibrated(asked, frame.limit(0)).first().risk is None


def test_backtest_covers_the_later_years(spark, sf001):
    rows = validation.forest_backtest_by_year(spark, sf001).collect()
    assert {row.year for row in rows} == {2020, 2021, 2022, 2023, 2024}
    assert all(row.lethal <= row.accidents and (row.auc is None or 0 <= row.auc <= 1) for row in rows)


def test_predicted_and_observed_risks_agree_on_unseen_accidents(spark, sf001):
    risks = validation.calibrated_death_risk(spark, sf001)
    test, calibrate = (risks.where(F.col("part") == part).agg(F.avg("risk"), F.avg("is_lethal"), F.count("*")).first() for part in ("test", "calibrate"))
    share = (test[1] * test[2] + calibrate[1] * calibrate[2]) / (test[2] + calibrate[2])
    assert abs(test[0] - test[1]) <= 5 * (share / test[2] + share / calibrate[2]) ** 0.5


def test_nearest_neighbour_information_equals_all_distances(spark):
    rng = random.Random(3)
    rows = [(rng.random() < 0.3, rng.choice([rng.randrange(12), rng.gauss(6, 3), None, float("nan")])) for _ in range(400)]
    rows = [(int(one), None if x is None else x + 4.0 * one, rng.random(), 1.0 if k < 3 and one else None) for k, (one, x) in enumerate(rows)]
    table = spark.createDataFrame(rows, "label int, told double, noise double, rare double").repartition(5)
    found = {row.feature: row for row in stats.nearest_neighbour_information(table, ["told", "noise", "rare"], "label").collect()}
    for at, name in enumerate(["told", "noise"], 1):
        known = [(row[0], row[at]) for row in rows if row[at] is not None and row[at] == row[at]]
        psi = np.concatenate([[np.nan, 0], np.cumsum(1 / np.arange(1, len(known)))]) - np.euler_gamma
        terms = []
        for i, (label, x) in enumerate(known):
            alike = sorted(abs(x - y) for j, (other, y) in enumerate(known) if j != i and other == label)
            near = [other == label for j, (other, y) in enumerate(known) if j != i and abs(x - y) <= alike[2]]
            terms.append(psi[sum(near)] - psi[len(alike) + 1] - psi[len(near)])
        assert found[name].rows == len(known) and found[name].positives == sum(label for label, _ in known)
        assert found[name].mi == pytest.approx(psi[len(known)] + np.mean(terms), abs=1e-9)
    assert found["told"].mi > 0.1 > found["noise"].mi and found["rare"].mi is None
    empty = stats.nearest_neighbour_information(table.limit(0), ["told"], "label").collect()
    assert [tuple(row) for row in empty] == [("told", 0, 0, None)]


def test_running_totals_go_on_across_ranges(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", None]), k, rng.randrange(9)) for k in range(300)]
    table = spark.createDataFrame(rows, "name string, key int, amount int").repartition(5)
    for row in positions.running_total(table, ["name"], ["key"], "amount").collect():
        assert row.total == sum(amount for name, key, amount in rows if name == row.name and key <= row.key)


@pytest.mark.parametrize("stretch", [3, 1000])
def test_durbin_watson_equals_numpy_whatever_the_partitions(spark, stretch):
    rng = np.random.default_rng(2)
    x, z = rng.normal(size=(2, 80))
    y = 1 + 2 * x - z + np.cumsum(rng.normal(size=80))
    order = [f"T{k:03}" for k in range(80)]
    matrix = np.c_[np.ones(80), x, z]
    e = y - matrix @ np.linalg.lstsq(matrix, y, rcond=None)[0]
    rows = [(key, *map(float, row)) for key, *row in zip(order, x, z, y)]
    rng.shuffle(rows)
    table = spark.createDataFrame([tuple([str(row[0]), *map(float, row[1:])]) for row in rows], "key string, x double, z double, y double")
    n, value = stats.durbin_watson(table.repartition(5), "y", ["x", "z"], "key", stretch)
    assert n == 80 and value == pytest.approx((np.diff(e) ** 2).sum() / (e**2).sum())
    assert stats.durbin_watson(table.withColumn("y", F.col("x") * 2 + 1), "y", ["x", "z"], "key")[1] is None
    assert stats.durbin_watson(table.withColumn("z", F.col("x")), "y", ["x", "z"], "key")[1] is None


def test_trend_bands_agree_with_plain_resampling(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 6, 400).astype(float)
    y = 0.5 * x + rng.normal(size=400)
    table = spark.createDataFrame([(float(a), float(b), 1.0) for a, b in zip(x, y)] + [(None, 1.0, 1.0)], "x double, y double, same double")
    found = stats.trend_bands(table, ["x", "same"], "y", points=6).orderBy("point").collect()
    assert [(row.x, row.value) for row in found] == [("x", float(k)) for k in range(6)]
    heights = [np.polyval(np.polyfit(x[chosen], y[chosen], 1), np.arange(6)) for chosen in rng.integers(0, 400, (2000, 400))]
    low, high = np.percentile(heights, (2.5, 97.5), axis=0)
    line = np.polyval(np.polyfit(x, y, 1), np.arange(6))
    for k, row in enumerate(found):
        assert row.fitted == pytest.approx(line[k]) and max(abs(row.low - low[k]), abs(row.high - high[k])) < 0.12 * (high[k] - low[k])
    again = stats.trend_bands(table.repartition(3), ["x"], "y", points=6).orderBy("point").collect()
    assert np.allclose([row[2:] for row in again], [row[2:] for row in found])


def test_pooled_shares_agree_with_row_by_row_imputation(spark):
    rng = np.random.default_rng(4)
    rows = [(int(level), None if rng.random() < 0.3 else int(rng.random() < 0.6), None if level == 2 and rng.random() < 0.5 else int(rng.random() < 0.2 * level))
            for level in rng.integers(1, 3, 1500)]
    table = spark.createDataFrame(rows, "level int, boxed int, unprotected int")
    found = {row.level: row for row in imputation.share_by_level(table, "level", "boxed", "unprotected").collect()}
    shares = []
    for _ in range(400):
        overall = np.mean([g for _, g, _ in rows if g is not None])
        filled = [(level, int(rng.random() < overall) if g is None else g, flag) for level, g, flag in rows]
        known = [np.mean([flag for _, g, flag in filled if g == group and flag is not None]) for group in (0, 1)]
        shares.append(np.mean([int(rng.random() < known[g]) if flag is None else flag for level, g, flag in filled if level == 2]))
    n = sum(level == 2 for level, _, _ in rows)
    error = np.sqrt(np.mean(np.multiply(shares, np.subtract(1, shares))) / n + 1.02 * np.var(shares, ddof=1))
    assert found[2].persons == n and abs(found[2].share - np.mean(shares)) < 0.5 * error and found[2].std_err == pytest.approx(error, rel=0.25)
    exact = np.mean([flag for level, _, flag in rows if level == 1])
    assert found[1].known == found[1].persons and found[1].share == pytest.approx(exact)
    unknown = spark.createDataFrame([(1, None, None), (None, 1, None)], "level int, boxed int, unprotected int")
    assert imputation.share_by_level(unknown, "level", "boxed", "unprotected").count() == 0


def cost_of(points, labels):
    return sum(((group - group.mean(0)) ** 2).sum() for group in (points[labels == k] for k in set(labels)))


@pytest.mark.parametrize("seed", [1, 2])
def test_no_single_move_lowers_the_cost(spark, seed):
    points = np.random.default_rng(seed).integers(0, 12, (60, 2)).astype(float)
    table = spark.createDataFrame([tuple(map(float, point)) for point in points], "x double, y double")
    rows = clustering.kmeans_assign(table, ["x", "y"], 4, seed).collect()
    points, labels = np.array([(row.x, row.y) for row in rows]), np.array([row.cluster for row in rows])
    cost = cost_of(points, labels)
    for point in np.unique(points, axis=0):
        for k in range(4):
            moved = np.where((points == point).all(1), k, labels)
            assert len(set(moved)) < 4 or cost_of(points, moved) >= cost - 1e-9


@pytest.mark.parametrize("few", [2000, 5])
def test_elbow_never_rises(spark, monkeypatch, few):
    monkeypatch.setattr(clustering, "FEW", few)  # also as for a table of many distinct points
    points = np.random.default_rng(6).normal(size=(70, 2))
    table = spark.createDataFrame([tuple(map(float, point)) for point in points], "x double, y double")
    costs = [cost for _, cost in clustering.elbow_curve(table, ["x", "y"], range(1, 9), seed=3)]
    assert costs[0] == pytest.approx(((points - points.mean(0)) ** 2).sum()) and costs == sorted(costs, reverse=True)


def test_positions_count_within_groups(spark):
    rows = [(group, value) for group in (None, "a", "b") for value in [*range(50), None, 7, 7]]
    placed = positions.positioned(spark.createDataFrame(rows, "group string, value int").repartition(5), ["group"], ["value"]).collect()
    for group in (None, "a", "b"):
        mine = sorted((row.position, row.value) for row in placed if row.group == group)
        assert [value for _, value in mine] == [None, *sorted([*range(50), 7, 7])] and [place for place, _ in mine] == list(range(53))

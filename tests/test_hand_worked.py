"""Jobs on a few rows made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest

from roadtoll.operators import clustering as kmeans
from roadtoll.operators import stats
from roadtoll.plans import associations, clustering, crash, quality, revisions, trends
from roadtoll.sources.tables import SCHEMAS


def write(spark, folder, table, rows):
    """Store ``rows`` (dicts; columns left out are null) as an extract in ``folder``."""
    schema = SCHEMAS[table]
    full = [tuple(row.get(name) for name in schema.names) for row in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/{table}.parquet")


def test_black_spots_need_three_injury_crashes_in_one_period(spark, tmp_path):
    def at(day, node=1, severity=2, **more):
        return {"accident_no": f"T{day}{node}{severity}", "accident_date": day, "node_id": node, "severity": severity, **more}

    write(spark, tmp_path, "accident", [
        at("2012-01-01", no_persons_killed=1), at("2015-01-01", no_persons_inj_2=2), at("2016-12-30", no_persons_inj_3=1),
        at("2016-12-31"), at("2020-01-01", severity=4), at("bad date"),
        # The third crash comes a day after the period that starts with the first one.
        at("2012-01-01", 2), at("2013-01-01", 2), at("2016-12-31", 2), at("2013-05-05", None)])
    rows = trends.crash_black_spots(spark, str(tmp_path)).collect()
    assert [tuple(row) for row in rows] == [(1, 4, 1, 8, 3, datetime.date(2012, 1, 1))]


def test_enclosure_and_protection_classes(spark):
    rows = [(1, None, "1"), (10, None, "2"), (None, "Pedestrians", "9"), (99, None, None), (13, None, " 6 ")]
    df = spark.createDataFrame(rows, "vehicle_type int, road_user_type_desc string, helmet_belt_worn string")
    got = df.select(crash.enclosure(), crash.protection()).collect()
    assert [tuple(row) for row in got] == [(1, 0), (0, 1), (0, None), (None, None), (0, 0)]


def test_diagnostics_are_null_for_an_undetermined_model(spark, sf0001, monkeypatch):
    row = associations.fatal_ratio_ols_diagnostics(spark, sf0001).first()
    assert row.n > 100 and row.aic < row.bic and 0 <= row.jb_p_value <= 1
    same = spark.createDataFrame([(float(i % 3), i, i) for i in range(9)], "fatal_ratio double, no_of_vehicles int, unprotected_ratio int")
    monkeypatch.setattr(associations, "accident_ratios_frame", lambda *_: same)
    assert list(associations.fatal_ratio_ols_diagnostics(spark, "").first()) == [9, *[None] * 6]


def test_raw_elbow_falls_to_its_end(spark, sf0001):
    curve = [row.wcss for row in clustering.kmeans_elbow_time_raw(spark, sf0001).orderBy("k").collect()]
    assert len(curve) == 14 and curve[0] > curve[3] > curve[13] >= 0


def test_orphan_references_count_rows_without_a_match(spark, tmp_path):
    write(spark, tmp_path, "accident", [{"accident_no": "A"}])
    write(spark, tmp_path, "vehicle", [{"accident_no": "A", "vehicle_id": "A"}, {"accident_no": "B", "vehicle_id": "A"}])
    write(spark, tmp_path, "person", [{"accident_no": "A", "person_id": "1", "vehicle_id": "A"}, {"accident_no": "A", "person_id": "2", "vehicle_id": "C"},
                                      {"accident_no": "B", "person_id": "1"}])
    write(spark, tmp_path, "accident_revision", [])
    got = {row.check_name: row.rows for row in quality.orphan_references(spark, str(tmp_path)).collect()}
    assert got == {"person_without_accident": 1, "person_vehicle_missing": 1, "vehicle_without_accident": 1,
                   "accident_without_person": 0, "revision_without_accident": 0}


@pytest.mark.parametrize("name", ["injury_severity_by_seat", "ejection_fatality_rates"])
def test_unknown_codes_are_left_out(spark, sf0001, name):
    rows = getattr(associations, name)(spark, sf0001)
    assert rows.where(rows[rows.columns[0 if "seat" in name else 1]].cast("string").isin("NA", "9")).count() == 0


def test_columns_without_values_keep_their_row(spark):
    df = spark.createDataFrame([(1, None, 0), (2, None, 1)], "a int, b int, hit int")
    got = {row.column_name: tuple(row)[1:] for row in stats.entropy(df, ["a", "b"]).collect()}
    assert got == {"a": (pytest.approx(1.0), 2, 2), "b": (0.0, 0, 0)}
    chi = stats.chi_square(df, ["a", "b"], "hit")
    assert {row.feature: (row.chi2, row.n) for row in chi.collect()} == {"a": (0.0, 2), "b": (0.0, 0)}
    assert {row.feature for row in stats.cramers_v(chi).collect()} == {"a", "b"}


def test_a_point_nearest_its_centre_moves_if_that_lowers_the_cost():
    def settled(points, weights, centres):
        return kmeans._settled(np.array(points)[:, None], np.array(weights), np.array(centres)[:, None])[1].ravel().tolist()

    # {0, 4.4} and {10 x 4}: 4.4 is 2.2 from its centre, and leaving saves 9.68; joining the tens costs 25.1.
    assert settled([0.0, 4.4, 10.0], [1.0, 1.0, 4.0], [2.2, 10.0]) == [2.2, 10.0]
    # 6 is 3 from its centre and 3.5 from the other, but leaving saves 18 and joining costs 6.1.
    assert settled([0.0, 6.0, 9.5], [1.0, 1.0, 1.0], [3.0, 9.5]) == [0.0, 7.75]


def test_states_of_a_record_follow_the_messages_as_received(spark, tmp_path):
    def message(number, received, revised, op="U", accident="A", **more):
        day = datetime.datetime(2020, 1, 1)
        return {"update_id": number, "accident_no": accident, "op": op, "received_at": day.replace(day=received), "revised_at": day.replace(day=revised), **more}

    write(spark, tmp_path, "accident", [{"accident_no": "A", "severity": 3, "speed_zone": 60}, {"accident_no": "B", "severity": 2}])
    write(spark, tmp_path, "accident_revision", [
        message(1, 5, 4, severity=2), message(1, 5, 4, severity=2), message(2, 6, 3, severity=1),  # 2 is older than 1
        message(3, 7, 7, "D"), message(4, 9, 8, severity=1, speed_zone=80), message(5, 9, 9, severity=4),  # 5 overrides 4 at once
        message(6, 3, 2, accident="C", severity=3)])
    rows = revisions.accident_state_history(spark, str(tmp_path)).orderBy("accident_no", "version").collect()
    got = [(r.accident_no, r.version, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day, r.update_id, r.severity, r.speed_zone) for r in rows]
    assert got == [("A", 1, None, 5, None, 3, 60), ("A", 2, 5, 7, 1, 2, 60), ("A", 3, 9, None, 5, 4, 60), ("B", 1, None, None, None, 2, None),
                   ("C", 1, 3, None, 6, 3, None)]


def test_open_states_are_the_merged_accidents(spark, sf0001):
    columns = ["accident_no", *revisions.REVISED_COLUMNS]
    states = revisions.accident_state_history(spark, sf0001).where("valid_to IS NULL").select(columns)
    merged = revisions.apply_revisions_to_accidents(spark, sf0001).select(columns)
    assert merged.count() > 0 and states.exceptAll(merged).isEmpty() and merged.exceptAll(states).isEmpty()


def test_logistic_regression_of_a_two_by_two_table(spark):
    def table(*counts):
        return spark.createDataFrame([(x, y) for x, y, n in counts for _ in range(n)], "x int, y int")

    n, ((intercept, _), (coef, error)) = stats.logistic(table((0, 0, 8), (0, 1, 2), (1, 0, 3), (1, 1, 6)), "y", ["x"])
    # The odds are 2/8 and 6/3, so their ratio is 8; its error follows from the four counts.
    assert n == 19 and math.exp(intercept) == pytest.approx(0.25) and math.exp(coef) == pytest.approx(8)
    assert error == pytest.approx(math.sqrt(1 / 8 + 1 / 2 + 1 / 3 + 1 / 6))
    assert stats.logistic(table((0, 0, 5), (1, 0, 3), (1, 1, 4)), "y", ["x"]) == (12, None)  # no finite maximum
    assert stats.logistic(table((1, 0, 5), (1, 1, 3)), "y", ["x"]) == (8, None)  # a constant factor
    assert stats.logistic(table(), "y", ["x"]) == (0, None)


def test_odds_ratios_lie_in_their_intervals(spark, sf001):
    rows = associations.lethality_odds_ratios(spark, sf001).collect()
    assert [row.term for row in rows][:2] == ["intercept", "speed_zone"] and len(rows) == 7
    assert all(row.n > 1000 and row.ci_low < row.odds_ratio < row.ci_high for row in rows)

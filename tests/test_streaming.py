"""Streaming jobs equal their batch definitions across batches, restarts, late and repeated messages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from roadtoll.plans.sql import reference_sql
from roadtoll.streaming import daily, revisions
from tests.compare import assert_same_rows, duckdb_result


def _write(table: pa.Table, path) -> None:
    pq.write_table(table, path)


def _rows(table: pa.Table, index) -> pa.Table:
    return table.take(pa.array(np.asarray(index, dtype=np.int64)))


def test_revision_stream_matches_batch_merge_after_restart(spark, odd, tmp_path):
    feed = pq.read_table(f"{odd}/accident_revision.parquet")
    data = tmp_path / "data"
    data.mkdir()
    parts = tmp_path / "feed"
    parts.mkdir()
    _write(pq.read_table(f"{odd}/accident.parquet"), data / "accident.parquet")
    order = feed.column("received_at").to_pandas().argsort(kind="stable").to_numpy()
    thirds_idx = [order[i::3] for i in range(3)]
    # Re-deliver some messages of the first file later, and deliver the oldest messages last.
    late_idx = feed.column("revised_at").to_pandas().argsort(kind="stable").to_numpy()[:25]
    extra_idx = np.concatenate([thirds_idx[2], thirds_idx[0][:40], late_idx])
    _write(_rows(feed, thirds_idx[0]), parts / "part-1.parquet")
    _write(_rows(feed, thirds_idx[1]), parts / "part-2.parquet")
    work = str(tmp_path / "work")
    revisions.arrived_revisions(spark, str(parts), work)
    _write(_rows(feed, extra_idx), parts / "part-3.parquet")
    messages = revisions.arrived_revisions(spark, str(parts), work)
    assert messages.count() == feed.num_rows + len(extra_idx) - len(thirds_idx[2])
    from roadtoll.plans.revisions import latest_revisions, merge_revisions
    from roadtoll.sources.tables import read_table

    got = merge_revisions(read_table(spark, str(data), "accident"), latest_revisions(messages)).toPandas()
    combined = np.concatenate([thirds_idx[0], thirds_idx[1], extra_idx])
    _write(_rows(feed, combined), data / "accident_revision.parquet")
    want = duckdb_result(str(data), reference_sql()["apply_revisions_to_accidents"])
    assert_same_rows(got, want)


def test_streams_read_folders_and_notice_replaced_extracts(spark, sf0001, tmp_path):
    from roadtoll.plans.revisions import apply_revisions_to_accidents
    tables = {name: pq.read_table(f"{sf0001}/{name}.parquet") for name in ("accident", "accident_revision")}
    data = tmp_path / "data"
    for name, table in tables.items():
        (data / f"{name}.parquet").mkdir(parents=True)
        _write(table.slice(0, 60), data / f"{name}.parquet" / "part-0.parquet")
        _write(table.slice(60, 40), data / f"{name}.parquet" / "part-1.parquet")

    def check(rows):
        assert daily.daily_fatality_stream(spark, str(data)).agg({"accidents": "sum"}).first()[0] == rows
        got = revisions.stream_revision_upsert(spark, str(data)).toPandas()
        assert_same_rows(got, apply_revisions_to_accidents(spark, str(data)).toPandas())

    check(100)
    for name, table in tables.items():
        _write(table.slice(100, 200), data / f"{name}.parquet" / "part-1.parquet")
    check(260)


def test_daily_stream_counts_late_rows_once_across_restarts(spark, odd, tmp_path):
    acc = pq.read_table(f"{odd}/accident.parquet")
    data = tmp_path / "data"
    data.mkdir()
    # Newest dates first, so older dates arrive late.
    dates = acc.column("accident_date").to_pandas().fillna("9999")
    newest_first = dates.argsort(kind="stable").to_numpy()[::-1]
    n = len(newest_first)
    thirds = [_rows(acc, newest_first[i * n // 3:(i + 1) * n // 3]) for i in range(3)]
    work = str(tmp_path / "work")
    parts = tmp_path / "parts"
    parts.mkdir()
    _write(thirds[0], parts / "part-1.parquet")
    daily.running_daily_counts(spark, str(parts), work)
    _write(thirds[1], parts / "part-2.parquet")
    _write(thirds[2], parts / "part-3.parquet")
    got = daily.running_daily_counts(spark, str(parts), work).toPandas()
    _write(acc, data / "accident.parquet")
    want = duckdb_result(str(data), reference_sql()["daily_fatality_stream"])
    assert_same_rows(got, want)

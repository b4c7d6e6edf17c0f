"""Property tests: results survive repartitioning; statistics stay within their bounds."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadtoll.operators import cleaning, sampling, stats
from roadtoll.functions import columns as C

pairs = st.lists(st.tuples(st.integers(0, 4), st.integers(0, 2)), min_size=2, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=pairs)
def test_mi_and_cramers_v_bounds(spark, rows):
    df = spark.createDataFrame(rows, "x int, y int")
    mi = stats.mutual_information(df, ["x"], ["y"]).collect()[0]
    assert -1e-12 <= mi["mi"] <= min(mi["h_x"], mi["h_y"]) + 1e-12
    if mi["nmi"] is not None:
        assert 0 <= mi["nmi"] <= 1 + 1e-9
    v = stats.cramers_v(stats.chi_square(df, ["x"], "y")).collect()[0]["v"]
    assert v is None or 0 <= v <= 1 + 1e-9


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(20, 400), parts=st.integers(1, 9), share=st.floats(0.05, 0.5))
def test_sampling_and_imputation_ignore_partitioning(spark, n, parts, share):
    base = spark.range(n).selectExpr("cast(id as string) as k", f"cast(id % 7 < {share * 7} as int) as y",
                                     "case when id % 3 = 0 then null else cast(id % 2 as int) end as flag")
    shuffled = base.repartition(parts)
    a = sampling.stratified_split(base, "y", ["k"], 42).orderBy("k").collect()
    b = sampling.stratified_split(shuffled, "y", ["k"], 42).orderBy("k").collect()
    assert a == b
    ia = cleaning.impute_by_distribution(base, "flag", ["k"], 1, "t", by="y").orderBy("k").collect()
    ib = cleaning.impute_by_distribution(shuffled, "flag", ["k"], 1, "t", by="y").orderBy("k").collect()
    assert ia == ib


def test_uniform_is_in_unit_interval_and_spread(spark):
    df = spark.range(20000).selectExpr("cast(id as string) as k")
    vals = [r[0] for r in df.select(C.uniform(9, "t", "k")).collect()]
    assert all(0 <= v < 1 for v in vals)
    mean = sum(vals) / len(vals)
    assert abs(mean - 0.5) < 4 * math.sqrt(1 / 12 / len(vals))

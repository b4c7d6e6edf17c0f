"""Association statistics and least squares.

Count-based statistics are computed from one grouped count per (pair,
x, y) built in a single scan; marginals come from further aggregations of
that count table, never from windows over the raw rows.  Regression uses
sufficient statistics (sums of products) gathered in one aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.operators.aggregates import long_values
from roadtoll.operators.positions import positioned, running_total
from roadtoll.storage import stored


def _one_row_each(names: Sequence[str], column: str, found: DataFrame, missing: dict[str, float]) -> DataFrame:
    """``found`` with a row of the values ``missing`` for each name that it lacks."""
    every = found.sparkSession.createDataFrame([(name,) for name in names], f"{column} string")
    return every.join(found, column, "left").fillna(missing)


def entropy(df: DataFrame, cols: Sequence[str], base: float = 2.0) -> DataFrame:
    """Shannon entropy of each column over its non-null values; 0 for a column without any.

    Output: column_name, entropy (in units of ``log base``), values, rows.
    """
    counts = (long_values(df, cols, "string").where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c")))
    totals = counts.groupBy("column_name").agg(F.sum("c").alias("n"))
    joined = counts.join(totals, "column_name")
    p = F.col("c") / F.col("n")
    found = joined.groupBy("column_name").agg(
        (-F.sum(p * F.log(p)) / F.lit(math.log(base))).alias("entropy"),
        F.count(F.lit(1)).alias("values"),
        F.first("n").alias("rows"),
    )
    return _one_row_each(cols, "column_name", found, {"entropy": 0.0, "values": 0, "rows": 0})


def pair_counts(df: DataFrame, features: Sequence[str], targets: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Joint counts (feature, target, x, y, c) of every feature x target pair, nulls skipped.

    One scan: each row is expanded into one record per pair and counted.
    Values are compared as text; a double's text form is unique to it.
    """
    feats = long_values(df, features, "string", name="feature", value="x", ids=[*by, *targets])
    pairs = long_values(feats, targets, "string", name="target", value="y", ids=[*by, "feature", "x"])
    pairs = pairs.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return pairs.groupBy(*by, "feature", "target", "x", "y").agg(F.count(F.lit(1)).alias("c"))


def c_ln_c(name: str):
    return F.col(name) * F.log(F.col(name))


def mutual_information(df: DataFrame, features: Sequence[str], targets: Sequence[str],
                       drop_nulls_in: Sequence[str] | None = None, by: Sequence[str] = (),
                       mixed_units: bool = False) -> DataFrame:
    """Exact mutual information (nats) and its normalised form for each pair.

    Rows null in any of ``drop_nulls_in`` (default: every listed column) are
    dropped first, so all pairs use the same rows; with an empty list each
    pair uses its own non-null rows.  Every distinct value is
    a category.  ``nmi`` = MI / mean of the two entropies (nats); null when
    that mean is 0.  ``by`` computes everything separately per group.
    ``mixed_units=True`` divides MI in nats by entropies in bits instead
    (``nmi`` times ln 2), for comparison with results computed that way.
    Output: by..., feature, target, mi, nmi, rows, h_x, h_y.

    With joint counts c, marginal counts cx, cy and n rows per pair,
    MI = H(X) + H(Y) - H(X,Y) = ln n + (sum c ln c - sum cx ln cx - sum cy ln cy) / n,
    so three aggregations of the joint count table give every pair's MI;
    no cell-level table is joined back.
    """
    used = list(dict.fromkeys([*features, *targets]))
    subset = list(drop_nulls_in) if drop_nulls_in is not None else used
    rows = df.na.drop(subset=subset) if subset else df
    joint = pair_counts(rows, features, targets, by)
    pair = [*by, "feature", "target"]
    sxy = joint.groupBy(*pair).agg(F.sum("c").alias("n"), F.sum(c_ln_c("c")).alias("s_xy"))
    sx = (joint.groupBy(*pair, "x").agg(F.sum("c").alias("cx"))
          .groupBy(*pair).agg(F.sum(c_ln_c("cx")).alias("s_x")))
    sy = (joint.groupBy(*pair, "y").agg(F.sum("c").alias("cy"))
          .groupBy(*pair).agg(F.sum(c_ln_c("cy")).alias("s_y")))
    out = sxy.join(sx, pair).join(sy, pair)
    n = F.col("n").cast("double")
    h_x = F.log(n) - F.col("s_x") / n
    h_y = F.log(n) - F.col("s_y") / n
    mi = F.log(n) + (F.col("s_xy") - F.col("s_x") - F.col("s_y")) / n
    out = out.select(*pair, mi.alias("mi_raw"), h_x.alias("h_x"), h_y.alias("h_y"), F.col("n").cast("long").alias("rows"))
    # Clamp rounding noise: MI is never negative and never above either entropy.
    mi_clamped = F.greatest(F.lit(0.0), F.least(F.col("mi_raw"), F.col("h_x"), F.col("h_y")))
    mean_h = (F.col("h_x") + F.col("h_y")) / F.lit(2.0)
    if mixed_units:
        mean_h = mean_h / F.lit(math.log(2.0))
    return out.select(*pair, mi_clamped.alias("mi"), F.when(mean_h > 0, mi_clamped / mean_h).alias("nmi"),
                      "rows", "h_x", "h_y")


def digamma(n: Column) -> Column:
    """The digamma function of a whole number from 1, by its series for large arguments after ten steps upwards."""
    z = n + F.lit(10.0)
    steps = sum((1 / (n + F.lit(float(k))) for k in range(1, 10)), 1 / n)
    return F.log(z) - 1 / (2 * z) - 1 / (12 * z**2) + 1 / (120 * z**4) - 1 / (252 * z**6) + 1 / (240 * z**8) - steps


def nearest_neighbour_information(df: DataFrame, features: Sequence[str], label: str, neighbours: int = 3) -> DataFrame:
    """Mutual information (nats) of measured columns with a 0/1 ``label``, from the distances between rows.

    Counting distinct values, as ``mutual_information`` does, finds a signal in
    any column with many of them.  Here each row is asked how many rows lie as
    near as its ``neighbours``-th nearest of the same label: the more of
    them carry the other label, the less the column tells (estimator of Ross, 2014).

    Each column uses its rows that are neither null nor NaN.  Equal values are
    counted once with their number, so the work grows with the distinct values, and all
    sorting is by ranges.  Output: feature, rows, positives (rows with label 1), mi;
    mi is null if either label has no more than ``neighbours`` rows, and may be slightly below 0.
    """
    values = stored(long_values(df, features, "double", name="feature", ids=[label]).where(F.col("value").isNotNull() & ~F.isnan("value"))
                    .groupBy("feature", F.col(label).alias("label"), "value").agg(F.count("*").alias("n")))

    # The nearest rows of the same label have one of the nearest distinct values on either side.
    reach = F.sequence(F.col("position") - neighbours, F.col("position") + neighbours)
    met = (positioned(values, ["feature", "label"], ["value"]).select("feature", "label", "value", "n", "position", F.explode(reach).alias("place"))
           .groupBy("feature", "label", "place").agg(
               F.max(F.when(F.col("position") == F.col("place"), F.struct("value", "n"))).alias("own"),
               F.collect_list(F.struct("value", (F.col("n") - (F.col("position") == F.col("place")).cast("int")).alias("others"))).alias("near"))
           .where("own IS NOT NULL").select("feature", "label", "own.*", "near"))

    def within(distance: Column) -> Column:
        return F.filter("near", lambda other: F.abs(other.value - F.col("value")) <= distance)

    def others(distance: Column) -> Column:
        return F.aggregate(within(distance), F.lit(0).cast("bigint"), lambda total, other: total + other.others)

    distances = F.transform("near", lambda other: F.abs(other.value - F.col("value")))
    asked = (met.withColumn("distance", F.array_min(F.filter(distances, lambda distance: others(distance) >= neighbours)))
             .where("distance IS NOT NULL").withColumn("same", others(F.col("distance")))
             .withColumn("inside", F.transform(within(F.col("distance")), lambda other: other.value)))

    # Rows of both labels up to the upper end of that distance, less those below its lower end.
    ends = asked.select("feature", "label", "value", "n", "same", F.inline(F.array(
        F.struct(F.least(F.col("value") - F.col("distance"), F.array_min("inside")).alias("at"), F.lit(-1).alias("side")),
        F.struct(F.greatest(F.col("value") + F.col("distance"), F.array_max("inside")).alias("at"), F.lit(1).alias("side")))))
    counted = values.select("feature", F.col("value").alias("at"), F.lit(0).alias("side"), F.col("n").alias("amount"))
    totals = running_total(counted.unionByName(ends.withColumn("amount", F.lit(0)), allowMissingColumns=True), ["feature"], ["at", "side"], "amount")
    both = (totals.where("side <> 0").groupBy("feature", "label", "value").agg(
        F.first("n").alias("n"), F.first("same").alias("same"), (F.sum(F.col("side") * F.col("total")) - 1).alias("both")))
    sums = both.groupBy("feature").agg(F.sum(F.col("n") * (digamma(F.col("same")) - digamma(F.col("both")))).alias("sum"))

    rows, ones = F.col("rows"), F.col("positives")
    sizes = values.groupBy("feature").agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("positives"))
    known = (ones > neighbours) & (rows - ones > neighbours)
    labels = ones * digamma(ones) + (rows - ones) * digamma(rows - ones)
    return _one_row_each(features, "feature", sizes, {"rows": 0, "positives": 0}).join(sums, "feature", "left").select(
        "feature", "rows", "positives", F.when(known, digamma(rows) + (F.col("sum") - labels) / rows).alias("mi"))


def chi_square(df: DataFrame, features: Sequence[str], target: str, yates: bool = True) -> DataFrame:
    """Pearson chi-square of each feature against ``target``.

    Uses the full r x k table of observed values of each side, unobserved
    cells counting 0.  With one degree of freedom and ``yates``, each
    |O - E| shrinks by 0.5 (never below 0).  A feature without values has an
    empty table: chi2, n, r and k are 0.  Output: feature, chi2, dof, n, r, k.
    """
    rows = df.where(F.col(target).isNotNull())
    observed = (long_values(rows, features, "string", name="feature", value="x", ids=[target])
                .where(F.col("x").isNotNull())
                .groupBy("feature", "x", F.col(target).cast("string").alias("y"))
                .agg(F.count(F.lit(1)).alias("o")))
    row_tot = observed.groupBy("feature", "x").agg(F.sum("o").alias("rx"))
    col_tot = observed.groupBy("feature", "y").agg(F.sum("o").alias("cy"))
    sizes = observed.groupBy("feature").agg(F.sum("o").alias("n"),
                                            F.countDistinct("x").alias("r"), F.countDistinct("y").alias("k"))
    # The target side has few values per feature, so it is broadcast; every
    # (x, y) cell of the r x k table is built from the margins.
    cells = (row_tot.join(F.broadcast(col_tot), "feature")
             .join(observed, ["feature", "x", "y"], "left")
             .join(F.broadcast(sizes), "feature"))
    e = F.col("rx") * F.col("cy") / F.col("n")
    dev = F.abs(F.coalesce(F.col("o"), F.lit(0)) - e)
    dof = (F.col("r") - 1) * (F.col("k") - 1)
    corr = F.when((dof == 1) & F.lit(yates), F.least(F.lit(0.5), dev)).otherwise(F.lit(0.0))
    found = cells.groupBy("feature").agg(
        F.sum((dev - corr) * (dev - corr) / e).alias("chi2"),
        F.first("n").cast("long").alias("n"),
        F.first("r").alias("r"), F.first("k").alias("k"))
    whole = _one_row_each(features, "feature", found, {"chi2": 0.0, "n": 0, "r": 0, "k": 0})
    return whole.select("feature", "chi2", dof.cast("int").alias("dof"), "n", "r", "k")


def cramers_v(chi: DataFrame) -> DataFrame:
    """Bias-corrected Cramér's V from ``chi_square`` output.

    phi2 = max(0, chi2/n - (k-1)(r-1)/(n-1)); r' = r - (r-1)^2/(n-1);
    k' = k - (k-1)^2/(n-1); v = sqrt(phi2 / min(k'-1, r'-1)); null when
    that minimum is 0 or n <= 1.
    """
    n = F.col("n").cast("double")
    r = F.col("r").cast("double")
    k = F.col("k").cast("double")
    phi2 = F.greatest(F.lit(0.0), F.try_divide(F.col("chi2"), n) - F.try_divide((k - 1) * (r - 1), n - 1))
    rc = r - F.try_divide((r - 1) * (r - 1), n - 1)
    kc = k - F.try_divide((k - 1) * (k - 1), n - 1)
    den = F.least(kc - 1, rc - 1)
    v = F.when((n > 1) & (den != 0), F.sqrt(F.try_divide(phi2, den)))
    return chi.select("feature", v.alias("v"), "n")


def trend_lines(df: DataFrame, xs: Sequence[str], y: str) -> DataFrame:
    """Least-squares line of ``y`` on each ``x`` over rows with both non-null.

    Output: x, slope, intercept, r, r2, slope_se, n.  Null where undefined
    (fewer than 3 rows or a constant x).
    """
    parts = []
    for x in xs:
        pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
            F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
        parts.append(pts.agg(
            F.lit(x).alias("x_name"),
            F.count(F.lit(1)).alias("n"),
            F.sum("x").alias("sx"), F.sum("y").alias("sy"),
            F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("y") * F.col("y")).alias("syy"),
            F.sum(F.col("x") * F.col("y")).alias("sxy")))
    sums = parts[0]
    for p in parts[1:]:
        sums = sums.unionByName(p)
    n = F.col("n").cast("double")
    # Centred sums; fine for the moderate magnitudes of ratios and counts.
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    ok = (F.col("n") >= 3) & (cxx > 0)
    slope = F.when(ok, cxy / cxx)
    intercept = F.when(ok, (F.col("sy") - slope * F.col("sx")) / n)
    r = F.when(ok & (cyy > 0), cxy / F.sqrt(cxx * cyy))
    rss = F.greatest(F.lit(0.0), cyy - cxy * cxy / cxx)
    slope_se = F.when(ok, F.sqrt(rss / (n - 2) / cxx))
    return sums.select(F.col("x_name").alias("x"), slope.alias("slope"), intercept.alias("intercept"),
                       r.alias("r"), (r * r).alias("r2"), slope_se.alias("slope_se"),
                       F.col("n").cast("long").alias("n"))


def _student_t_sf(t: float, dof: float) -> float:
    """Two-sided p-value of Student's t via the regularised incomplete beta."""
    if dof <= 0 or not math.isfinite(t):
        return float("nan")
    x = dof / (dof + t * t)
    return _betainc(dof / 2.0, 0.5, x)


def _betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) by Lentz's continued fraction."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)
    if x > (a + 1) / (a + b + 2):
        return 1.0 - _betainc(b, a, 1.0 - x)
    tiny = 1e-300
    f, c, d = 1.0, 1.0, 0.0
    for i in range(0, 400):
        m = i // 2
        if i == 0:
            num = 1.0
        elif i % 2 == 0:
            num = (m * (b - m) * x) / ((a + 2 * m - 1) * (a + 2 * m))
        else:
            num = -((a + m) * (a + b + m) * x) / ((a + 2 * m) * (a + 2 * m + 1))
        d = 1.0 + num * d
        d = tiny if abs(d) < tiny else d
        d = 1.0 / d
        c = 1.0 + num / c
        c = tiny if abs(c) < tiny else c
        f *= c * d
        if abs(1.0 - c * d) < 1e-15:
            break
    return math.exp(ln_front) * (f - 1.0) / a


def logistic(df: DataFrame, y: str, xs: Sequence[str], max_steps: int = 50) -> tuple[int, list[tuple[float, float]] | None]:
    """Logistic regression of the 0/1 column ``y`` on ``xs`` with an intercept, at maximum likelihood.

    Rows with a null are left out.  Each Newton step is one aggregation over
    the distinct combinations of ``xs``; only its sums reach the Spark driver.
    Returns the rows used, and (coefficient, standard error) of the intercept
    and each x, or None where no finite, unique maximum exists.
    """
    rows = df.select(y, *xs).na.drop().groupBy(*xs).agg(F.count(F.lit(1)).alias("__n"), F.sum(y).alias("__hits")).cache()
    x = [F.lit(1.0), *[F.col(c).cast("double") for c in xs]]
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]

    def sums(beta):
        eta = sum((F.lit(float(b)) * c for b, c in zip(beta, x)), F.lit(0.0))
        p = F.lit(1.0) / (1 + F.exp(-eta))
        likelihood = F.col("__hits") * eta - F.col("__n") * (F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta))))
        found = list(rows.agg(F.sum(likelihood), *[F.sum((F.col("__hits") - F.col("__n") * p) * c) for c in x],
                              *[F.sum(F.col("__n") * p * (1 - p) * x[i] * x[j]) for i, j in pairs]).first())
        information = np.zeros((len(x), len(x)))
        for (i, j), value in zip(pairs, found[1 + len(x):]):
            information[i, j] = information[j, i] = value
        return found[0], np.array(found[1:1 + len(x)]), information

    try:
        n = rows.agg(F.sum("__n")).first()[0] or 0
        beta = np.zeros(len(x))
        likelihood, slope, information = sums(beta) if n else (0.0, beta, np.zeros((len(x), len(x))))
        for _ in range(max_steps):
            scale = np.sqrt(np.diag(information))
            if not scale.all() or np.linalg.cond(information / np.outer(scale, scale)) > 1e12:
                return n, None
            step = np.linalg.solve(information / np.outer(scale, scale), slope / scale) / scale
            if (np.abs(step) <= 1e-9 * (1 + np.abs(beta))).all():
                errors = np.sqrt(np.diag(np.linalg.inv(information / np.outer(scale, scale)))) / scale
                return n, list(zip(beta.tolist(), errors.tolist()))
            after = sums(beta + step)
            while after[0] < likelihood - 1e-9 * abs(likelihood):
                step = step / 2
                after = sums(beta + step)
            beta, (likelihood, slope, information) = beta + step, after
        return n, None
    finally:
        rows.unpersist()


def ols(df: DataFrame, y: str, xs: Sequence[str]):
    """Ordinary least squares of ``y`` on ``xs`` with an intercept.

    The cross-product matrix X'X, X'y and y'y are summed in one aggregation
    over the cluster (rows with any null dropped); only that (p+1)^2 block
    reaches the Spark driver, where the small system is solved; a second pass
    gives the residual moments.  Returns (terms, model) as plain Python:
    ``terms`` lists (name, coef, std_err, t, p_value) with the intercept
    first; ``model`` holds n, r2, adj_r2, f_stat, log_likelihood, rss, aic,
    bic, residual_skew, residual_kurtosis, jarque_bera and its p-value.
    """
    names = ["intercept", *xs]
    rows = df.na.drop(subset=[y, *xs]).select(
        F.lit(1.0).alias("intercept"), *[F.col(x).cast("double").alias(x) for x in xs], F.col(y).cast("double").alias("__y"))
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col("__y") * F.col("__y")).alias("yy"), F.sum("__y").alias("sy")]
    for i, a in enumerate(names):
        aggs.append(F.sum(F.col(a) * F.col("__y")).alias(f"xy_{i}"))
        for j, b in enumerate(names):
            if j >= i:
                aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}"))
    s = rows.agg(*aggs).collect()[0]
    n = int(s["n"])
    p = len(names)
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i in range(p):
        xty[i] = s[f"xy_{i}"] or 0.0
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = s[f"xx_{i}_{j}"] or 0.0
    model = {"n": n, "r2": None, "adj_r2": None, "f_stat": None, "log_likelihood": None,
             "rss": None, "aic": None, "bic": None, "independent": False}
    if n <= p:
        return [(nm, None, None, None, None) for nm in names], model
    scale = np.sqrt(np.maximum(np.diag(xtx), 1e-300))
    model["independent"] = bool(np.linalg.matrix_rank(xtx / np.outer(scale, scale), tol=1e-10) == p)
    inv = np.linalg.pinv(xtx)
    beta = inv @ xty
    rss = float(s["yy"] - 2 * beta @ xty + beta @ xtx @ beta)
    rss = max(rss, 0.0)
    tss = float(s["yy"] - s["sy"] ** 2 / n)
    dof = n - p
    sigma2 = rss / dof
    se = np.sqrt(np.maximum(np.diag(inv) * sigma2, 0.0))
    terms = []
    for i, nm in enumerate(names):
        t = float(beta[i] / se[i]) if se[i] > 0 else None
        pv = _student_t_sf(t, dof) if t is not None else None
        terms.append((nm, float(beta[i]), float(se[i]), t, pv))
    # Residual shape from one more pass: skewness, kurtosis and Jarque-Bera.
    resid = F.col("__y") - sum((F.lit(float(beta[i])) * F.col(nm) for i, nm in enumerate(names)), F.lit(0.0))
    moments = rows.select(resid.alias("e")).agg(
        F.avg(F.pow("e", 2)).alias("m2"), F.avg(F.pow("e", 3)).alias("m3"), F.avg(F.pow("e", 4)).alias("m4")).collect()[0]
    m2 = moments["m2"] or 0.0
    skew = moments["m3"] / m2 ** 1.5 if m2 > 0 else None
    kurt = moments["m4"] / m2 ** 2 if m2 > 0 else None
    jb = n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0) if skew is not None else None
    model.update({"residual_skew": skew, "residual_kurtosis": kurt, "jarque_bera": jb,
                  "jarque_bera_p": math.exp(-jb / 2.0) if jb is not None else None})
    r2 = 1.0 - rss / tss if tss > 0 else None
    adj = 1.0 - (1.0 - r2) * (n - 1) / dof if r2 is not None else None
    f_stat = (r2 / (p - 1)) / ((1.0 - r2) / dof) if r2 is not None and r2 < 1 else None
    ll = -n / 2.0 * (math.log(2 * math.pi) + math.log(rss / n) + 1.0) if rss > 0 else None
    model.update({"r2": r2, "adj_r2": adj, "f_stat": f_stat, "log_likelihood": ll, "rss": rss,
                  "aic": (-2 * ll + 2 * p) if ll is not None else None,
                  "bic": (-2 * ll + p * math.log(n)) if ll is not None else None})
    return terms, model


def durbin_watson(df: DataFrame, y: str, xs: Sequence[str], order: str, stretch: int = 100_000) -> tuple[int, float | None]:
    """Rows of the least-squares model, and the Durbin-Watson value of its residuals in ascending ``order``.

    Near 2, neighbouring residuals are unrelated; towards 0 they are alike.  The
    rows are cut into stretches of the sorted order, each of which also gets
    the first row of the next one, so every two neighbours meet in one task.
    None where the model is not determined or leaves no residuals.
    """
    terms, model = ols(df, y, xs)
    if not model["independent"]:
        return model["n"], None
    fitted = sum((F.lit(term[1]) * F.col(name) for term, name in zip(terms[1:], xs)), F.lit(terms[0][1]))
    rows = df.na.drop(subset=[y, *xs]).select(F.col(order).alias("order"), F.col(y).alias("y"), (F.col(y) - fitted).alias("e"))
    own = F.floor(F.col("position") / stretch)
    first = (F.col("position") % stretch == 0) & (F.col("position") > 0)
    met = positioned(rows, [], ["order", "e"]).select(
        "y", "e", "position", own.alias("own"), F.explode(F.when(first, F.array(own, own - 1)).otherwise(F.array(own))).alias("stretch"))
    before = F.lag("e").over(Window.partitionBy("stretch").orderBy("position"))
    at_home = F.col("own") == F.col("stretch")
    sums = met.withColumn("step", F.col("e") - before).agg(
        F.sum(F.col("step") * F.col("step")).alias("steps"), F.sum(F.when(at_home, F.col("e") * F.col("e"))).alias("squares"),
        F.sum(F.when(at_home, F.col("y") * F.col("y"))).alias("scale")).first()
    # Residuals of a perfect fit are rounding errors, not exactly 0.
    return model["n"], sums["steps"] / sums["squares"] if sums["squares"] > 1e-24 * sums["scale"] else None


def trend_bands(df: DataFrame, xs: Sequence[str], y: str, points: int = 100, resamples: int = 2000, level: float = 0.95, seed: int = 42) -> DataFrame:
    """The least-squares line of ``y`` on each of ``xs`` at evenly spaced values, with its bootstrap confidence band.

    In a resample each row counts a Poisson number of times with mean 1.  Equal
    rows together then count a Poisson number with their count as mean, so
    rows are grouped first and all resamples are drawn in one pass over the
    distinct pairs of values, however large the table is.  Draws are seeded by
    the pair.  A column with fewer than 3 rows or a single value gives no rows.

    Output: x, point, value, fitted, low, high.
    """
    def draw(batches):
        for batch in batches:
            x, y, rows, key = (np.asarray(batch[name]) for name in ("value", "y", "rows", "key"))
            counts = np.stack([np.random.default_rng((seed, int(k) & (1 << 64) - 1)).poisson(n, resamples) for k, n in zip(key, rows)]) \
                if len(x) else np.zeros((0, resamples))
            sums = [weights @ counts for weights in (np.ones(len(x)), x, y, x * x, x * y)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(resamples)), *map(pa.array, sums)], ["resample", "n", "sx", "sy", "sxx", "sxy"])

    low, high = (1 - level) / 2, (1 + level) / 2
    bands = []
    for x in xs:
        pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(F.col(x).cast("double").alias("value"), F.col(y).cast("double").alias("y")) \
            .agg(F.count("*").alias("rows"))
        all_rows = pairs.agg(F.sum("rows").alias("n"), F.min("value").alias("first"), F.max("value").alias("last"),
                             F.try_divide(F.sum(F.col("value") * F.col("rows")), F.sum("rows")).alias("mean")).first()
        if (all_rows["n"] or 0) < 3 or all_rows["first"] == all_rows["last"]:
            continue
        # Distances from the mean keep the sums of squares accurate.
        centred = pairs.select((F.col("value") - all_rows["mean"]).alias("value"), "y", "rows", F.xxhash64("value", "y").alias("key"))
        drawn = centred.mapInArrow(draw, "resample bigint, n double, sx double, sy double, sxx double, sxy double")
        spread = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")
        lines = (drawn.groupBy("resample").agg(*(F.sum(name).alias(name) for name in ("n", "sx", "sy", "sxx", "sxy")))
                 .where((F.col("n") >= 2) & (spread > 1e-12 * F.col("sxx")))
                 .withColumn("slope", (F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")) / spread)
                 .select("slope", ((F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")).alias("height")))
        step = (all_rows["last"] - all_rows["first"]) / (points - 1)
        value = F.when(F.col("point") == points - 1, F.lit(all_rows["last"])).otherwise(F.lit(all_rows["first"]) + F.col("point") * step)
        at = lines.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")).withColumn("value", value)
        heights = F.col("height") + F.col("slope") * (F.col("value") - all_rows["mean"])
        band = at.groupBy("point", "value").agg(F.percentile(heights, F.lit(low)).alias("low"), F.percentile(heights, F.lit(high)).alias("high"))
        line = trend_lines(df, [x], y).select("slope", "intercept").first()
        bands.append(band.select(F.lit(x).alias("x"), "point", "value", (line["intercept"] + line["slope"] * F.col("value")).alias("fitted"), "low", "high"))
    if not bands:
        return df.sparkSession.createDataFrame([], "x string, point int, value double, fitted double, low double, high double")
    return reduce(DataFrame.union, bands)

"""Clustering operators: scaling, weighted k-means, elbow curves and cluster merging.

K-means runs on the table of distinct points with a weight column (the
number of rows at each point), which gives the same objective as running
on every row while the fit reads a table whose size is bounded by the
number of distinct points, not rows.  Grids and coded columns have few of
them: up to ``FEW`` points are clustered in memory, from several starts, until
moving no single point lowers the cost.  More points are fitted by MLlib, after which
Lloyd steps run until no point changes cluster.  Either way every row is nearest
the mean of its own cluster.  Rows are labelled with a nearest-centre column
expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.functions import columns as C
from roadtoll.operators.joins import with_scalars
from roadtoll.operators.models import assemble, fit_many

WEIGHT = "__weight"
# Distinct points that are clustered in memory.
FEW = 2000


def min_max_scale(df: DataFrame, cols: Sequence[str], lo: float = 0.0, hi: float = 1.0,
                  suffix: str = "_scaled") -> DataFrame:
    """Add ``<col><suffix>`` rescaled to [lo, hi]; a constant column maps to the midpoint."""
    bounds = df.agg(*[F.min(c).cast("double").alias(f"__min_{c}") for c in cols],
                    *[F.max(c).cast("double").alias(f"__max_{c}") for c in cols])
    out = with_scalars(df, bounds)
    for c in cols:
        span = F.col(f"__max_{c}") - F.col(f"__min_{c}")
        unit = F.try_divide(F.col(c).cast("double") - F.col(f"__min_{c}"), span)
        scaled = F.when(span > 0, F.lit(lo) + unit * F.lit(hi - lo)).otherwise(
            F.when(F.col(c).isNotNull(), F.lit((lo + hi) / 2.0)))
        out = out.withColumn(f"{c}{suffix}", scaled)
    return out.drop(*[f"__min_{c}" for c in cols], *[f"__max_{c}" for c in cols])


def squared_distance(features: Sequence[str], centre: Sequence[float]) -> Column:
    expr = None
    for f, v in zip(features, centre):
        d = F.col(f) - F.lit(float(v))
        term = d * d
        expr = term if expr is None else expr + term
    return expr


def nearest_centre(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre (lowest index on ties), as a column expression."""
    options = [F.struct(squared_distance(features, c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres)]
    return (F.least(*options) if len(options) > 1 else options[0]).getField("i")


def nearest_distance(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    dists = [squared_distance(features, c) for c in centres]
    return F.least(*dists) if len(dists) > 1 else dists[0]


def weighted_points(df: DataFrame, features: Sequence[str], weight: str | None = None) -> DataFrame:
    """Distinct points with their total weight (row count by default)."""
    w = F.sum(F.col(weight).cast("double")) if weight else F.count(F.lit(1)).cast("double")
    return df.na.drop(subset=list(features)).groupBy(*features).agg(w.alias(WEIGHT))


def _means(points: DataFrame, features: Sequence[str], labels: Column) -> list[list[float]]:
    rows = points.withColumn("__c", labels).groupBy("__c").agg(
        *[(F.sum(F.col(f) * F.col(WEIGHT)) / F.sum(WEIGHT)).alias(f) for f in features]).orderBy("__c").collect()
    return [[r[f] for f in features] for r in rows]


def lloyd_refine(points: DataFrame, features: Sequence[str], centres: list[list[float]],
                 max_steps: int = 1000, tol: float = 1e-12) -> list[list[float]]:
    """Lloyd steps on the weighted points until the centres equal their clusters' means.

    At that fixed point every point is nearest the mean of its own cluster.
    A cluster that loses all its points disappears.  Each step lowers the cost,
    so the steps end; centres that still move after ``max_steps`` are an error.
    """
    current = [list(map(float, c)) for c in centres]
    for _ in range(max_steps):
        means = _means(points, features, nearest_centre(features, current))
        stable = len(means) == len(current) and all(
            abs(a - b) <= tol * (1 + abs(a)) for m, c in zip(means, current) for a, b in zip(m, c))
        current = means
        if stable:
            return current
    raise RuntimeError(f"the clusters have not settled after {max_steps} steps")


def _settled(x: np.ndarray, weight: np.ndarray, centres: np.ndarray) -> tuple[float, np.ndarray]:
    """Cost and centres once moving no single point to another cluster lowers the cost.

    A point of weight w that leaves a cluster of weight n at squared distance d
    saves d n w / (n - w); joining one costs d n w / (n + w), as the centres
    follow.  So a point can be nearest its own centre and still be better off
    elsewhere.  The last point of a cluster stays, so no cluster disappears.
    """
    every = np.arange(len(x))
    label = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
    while True:
        size = np.bincount(label, weight, len(centres))
        centres = np.stack([np.bincount(label, weight * column, len(centres)) for column in x.T], axis=1) / size[:, None]
        distance = ((x[:, None] - centres) ** 2).sum(2)
        own, home = distance[every, label], size[label]
        saved = np.where(home > weight, own * home * weight / np.where(home > weight, home - weight, 1), 0)
        joined = distance * size * weight[:, None] / (size + weight[:, None])
        joined[every, label] = np.inf
        gain = saved - joined.min(1)
        best = gain.argmax()
        if gain[best] <= 1e-12 * (1 + saved[best]):
            return float((weight * own).sum()), centres
        label[best] = joined[best].argmin()


def _few_centres(x: np.ndarray, weight: np.ndarray, k: int, seed: int, fewer: np.ndarray | None = None, starts: int = 10) -> tuple[float, np.ndarray]:
    """The best of several settled clusterings of at least ``k`` distinct points.

    Each start picks points at random, far ones more likely (k-means++).  One more
    start adds the costliest point to the centres of ``fewer`` clusters, so the cost
    never rises with ``k``.
    """
    found = []
    for start in range(starts):
        random = np.random.default_rng((seed, k, start))
        chosen = [random.choice(len(x), p=weight / weight.sum())]
        while len(chosen) < k:
            cost = weight * ((x[:, None] - x[chosen]) ** 2).sum(2).min(1)
            chosen.append(random.choice(len(x), p=cost / cost.sum()))
        found.append(_settled(x, weight, x[chosen]))
    if fewer is not None:
        cost = weight * ((x[:, None] - fewer) ** 2).sum(2).min(1)
        found.append(_settled(x, weight, np.vstack([fewer, x[cost.argmax()]])))
    return min(found, key=lambda one: one[0])


def costs_by_k(x: np.ndarray, weight: np.ndarray, ks: Sequence[int], seed: int) -> dict[int, float]:
    """Least cost found for each number of clusters of a few distinct points; 0 from as many clusters as points on."""
    mean = np.average(x, axis=0, weights=weight)
    costs, centres = {1: float((weight * ((x - mean) ** 2).sum(1)).sum())}, None
    for k in range(2, max(ks) + 1):
        costs[k], centres = _few_centres(x, weight, k, seed, centres) if k < len(x) else (0.0, None)
    return {k: costs[k] for k in ks}


def _few(points: DataFrame, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray] | None:
    """The points and weights in memory, in a fixed order, if there are no more than ``FEW``."""
    rows = points.select(*features, WEIGHT).limit(FEW + 1).collect()
    if len(rows) > FEW:
        return None
    table = np.array(sorted(map(tuple, rows)), float).reshape(len(rows), len(features) + 1)
    return table[:, :-1], table[:, -1]


def fit_centres(points: DataFrame, features: Sequence[str], k: int, seed: int, max_iter: int = 300,
                distinct: int | None = None) -> list[list[float]]:
    """Weighted k-means centres on distinct points, refined to a Lloyd fixed point.

    With at most ``k`` distinct points every point is its own centre.
    """
    distinct = distinct if distinct is not None else points.count()
    if distinct <= k:
        return [[r[f] for f in features] for r in points.collect()]
    vec = assemble(points, features, out="__vec")
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="__vec", weightCol=WEIGHT,
                   predictionCol="__pred").fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    return lloyd_refine(points, features, centres)


def kmeans_assign(df: DataFrame, features: Sequence[str], k: int, seed: int, out: str = "cluster",
                  max_iter: int = 300) -> DataFrame:
    """Label every row with its k-means cluster on ``features`` (Euclidean)."""
    points = weighted_points(df, features).cache()
    few = _few(points, features)
    if few is None:
        centres = fit_centres(points, features, k, seed, max_iter)
    elif len(few[0]) > k:
        centres = _few_centres(*few, k, seed)[1].tolist()
    else:
        centres = few[0].tolist()
    points.unpersist()
    return df.withColumn(out, nearest_centre(features, centres).cast("int") if centres else F.lit(None).cast("int"))


def within_cluster_ss(points: DataFrame, features: Sequence[str], centres: list[list[float]]) -> float:
    return points.agg(F.sum(F.col(WEIGHT) * nearest_distance(features, centres))).collect()[0][0] or 0.0


def elbow_curve(df: DataFrame, features: Sequence[str], ks: Sequence[int], seed: int,
                parallelism: int = 8) -> list[tuple[int, float]]:
    """Within-cluster sum of squares for each k; it never rises with k.

    k = 1 is n times the sum of the population variances, computed exactly
    by one aggregation; a k at or above the number of distinct points has the
    exact optimum 0.  Where a fit of many points costs more than one with fewer
    clusters, the latter with the farthest point as one more centre replaces it.
    """
    points = weighted_points(df, features).cache()
    rows = df.na.drop(subset=list(features))
    agg = rows.agg(F.count(F.lit(1)).alias("n"), *[F.var_pop(f).alias(f) for f in features]).collect()[0]
    costs = {1: float(agg["n"] * sum((agg[f] or 0.0) for f in features)) if agg["n"] else 0.0}
    few = _few(points, features)
    if few is not None:
        costs = (costs_by_k(*few, ks, seed) if len(few[0]) else dict.fromkeys(ks, 0.0)) | costs
    else:
        fitted = dict(fit_many(sorted(set(ks) - {1}), lambda k: (k, fit_centres(points, features, k, seed)), parallelism))
        before, centres = costs[1], _means(points, features, F.lit(0))
        for k in sorted(fitted):
            cost = within_cluster_ss(points, features, fitted[k])
            if cost <= before:
                before, centres = cost, fitted[k]
            else:
                farthest = points.orderBy(nearest_distance(features, centres).desc(), *features).first()
                centres = lloyd_refine(points, features, [*centres, [farthest[name] for name in features]])
                before = min(before, within_cluster_ss(points, features, centres))
            costs[k] = before
    points.unpersist()
    return [(k, costs[k]) for k in ks]


def merge_clusters(cluster: str | Column, mapping: Mapping[int, int]) -> Column:
    """Group id of each cluster id by a caller-given mapping (unmapped gives null)."""
    return C.lookup(cluster, dict(mapping)).cast("int")

"""Clustering jobs: fatal-crash casualties by speed and protection, and hour x weekday cells.

Each clustering job writes one CSV folder per cluster and one JSON profile
object per cluster (statistics over values rounded half-even to two
places), and returns the labelled rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadtoll.functions import codebooks as cb
from roadtoll.functions import columns as C
from roadtoll.operators import aggregates, clustering
from roadtoll.plans.features import CASUALTY_COLUMNS, fatal_grid_raw, fatal_grid_weighted
from roadtoll.plans.io import checkpointed, output_dir, read
from roadtoll.plans.samples import HAZARD_SEED, balanced_protection_frame
from roadtoll.sources import sinks

ELBOW_KS = list(range(1, 15))
HAZARD_K = 4
HAZARD_FEATURES = ["speed_zone_scaled", "unprotected_scaled"]
TIME_FEATURES = ["measure_scaled", "day_sin", "day_cos", "hour_sin", "hour_cos"]
TIME_SEED = 120
MERGED_SEED = 100


def export_clusters(df: DataFrame, root: str, cols: list[str], sort_by: list[str], ascending: bool,
                    cluster: str = "cluster", extra: list[str] | None = None) -> None:
    """Write per-cluster rows and per-cluster profiles of the rounded values.

    Floating-point columns are rounded half-even to two places; integer
    columns keep their type.
    """
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    rounded = df.select(*[C.round_half_even(c, 2).alias(c) if c in cols and c in floating else F.col(c)
                          for c in df.columns])
    sinks.write_clusters(rounded.select(*cols, *(extra or []), cluster), f"{root}/clusters", cluster, sort_by, ascending)
    profile = aggregates.cluster_profile(rounded, cluster, cols)
    sinks.write_profiles(profile, f"{root}/profiles", cluster)


def elbow_frame(spark: SparkSession, df: DataFrame, features: list[str], seed: int) -> DataFrame:
    rows = clustering.elbow_curve(df, features, ELBOW_KS, seed)
    return spark.createDataFrame(rows, "k int, wcss double")


# ------------------------------------------------------------------ hazard

def hazard_points(spark: SparkSession, data_dir: str, seed: int = HAZARD_SEED) -> DataFrame:
    """Balanced casualties with speed zone and protection scaled to [0, 1], checkpointed."""
    sample = balanced_protection_frame(spark, data_dir, seed)
    return checkpointed(spark, clustering.min_max_scale(sample, ["speed_zone", "unprotected"], 0.0, 1.0))


def kmeans_elbow_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1..14 on scaled speed and protection."""
    return elbow_frame(spark, hazard_points(spark, data_dir), HAZARD_FEATURES, HAZARD_SEED)


def hazard_clusters(spark: SparkSession, data_dir: str, k: int = HAZARD_K) -> DataFrame:
    """Fatal-crash drivers and passengers clustered on speed zone and protection.

    Writes per-cluster rows sorted by age, per-cluster profiles and the
    elbow curve; returns every sampled row with its cluster.
    """
    points = hazard_points(spark, data_dir)
    labelled = clustering.kmeans_assign(points, HAZARD_FEATURES, k, HAZARD_SEED).select(*CASUALTY_COLUMNS, "cluster")
    labelled = checkpointed(spark, labelled)
    root = output_dir(spark, data_dir, "hazard_clusters")
    profile_cols = [c for c in CASUALTY_COLUMNS if c not in ("accident_no", "person_id")]
    export_clusters(labelled, root, profile_cols, ["max_age"], True, extra=["accident_no", "person_id"])
    sinks.publish_table(elbow_frame(spark, points, HAZARD_FEATURES, HAZARD_SEED), f"{root}/elbow")
    return labelled


# -------------------------------------------------------------------- time

def time_points(grid: DataFrame, measure: str) -> DataFrame:
    """Grid cells with the measure scaled to [-1, 1] and cyclic weekday and hour."""
    scaled = clustering.min_max_scale(grid.withColumn("measure", F.col(measure)), ["measure"], -1.0, 1.0)
    return scaled.select(
        *grid.columns, "measure_scaled",
        C.cyclic_sin("day_of_week", 7).alias("day_sin"), C.cyclic_cos("day_of_week", 7).alias("day_cos"),
        C.cyclic_sin("hour", 24).alias("hour_sin"), C.cyclic_cos("hour", 24).alias("hour_cos"))


def kmeans_elbow_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1..14 on the weighted hour x weekday grid."""
    grid = checkpointed(spark, time_points(fatal_grid_weighted(read(spark, data_dir, "accident")), "weighted_ppl_killed"))
    return elbow_frame(spark, grid, TIME_FEATURES, TIME_SEED)


def kmeans_elbow_time_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1..14 on the unweighted hour x weekday grid."""
    grid = fatal_grid_raw(read(spark, data_dir, "accident"))
    return elbow_frame(spark, checkpointed(spark, time_points(grid, "killed")), TIME_FEATURES, TIME_SEED)


def time_cluster_counts(spark: SparkSession, data_dir: str, copies: int = 20) -> DataFrame:
    """How many clusters the hour x weekday grids support, by the gap statistic.

    Each grid is compared with copies whose deaths are shuffled among the cells,
    so that only the clusters of hours and weekdays as such remain.  The smallest k
    is suggested from which one more cluster gains no more than it does in the
    copies, within their standard error.  Every copy is clustered in a task of its own.
    """
    accidents = read(spark, data_dir, "accident")
    cells = None
    for name, grid, measure in (("weighted", fatal_grid_weighted(accidents), "weighted_ppl_killed"), ("raw", fatal_grid_raw(accidents), "killed")):
        points = time_points(grid, measure).select(F.lit(name).alias("grid"), *TIME_FEATURES)
        cells = points if cells is None else cells.union(points)

    def cluster(key, rows):
        x = rows[TIME_FEATURES].sort_values(TIME_FEATURES[1:]).to_numpy(float)
        if key[1]:
            x[:, 0] = np.random.default_rng((TIME_SEED, key[1])).permutation(x[:, 0])
        costs = clustering.costs_by_k(x[np.lexsort(x.T[::-1])], np.ones(len(x)), ELBOW_KS, TIME_SEED)
        return pd.DataFrame([(*key, k, cost, len(x)) for k, cost in costs.items()], columns=["grid", "copy", "k", "wcss", "cells"])

    costs = (cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(copies))).alias("copy")).repartition(2 * (copies + 1), "grid", "copy")
             .groupBy("grid", "copy").applyInPandas(cluster, "grid string, copy int, k int, wcss double, cells int"))
    log = F.when((F.col("k") < F.col("cells")) & (F.col("copy") > 0), F.ln("wcss"))
    gaps = (checkpointed(spark, costs).groupBy("grid", "k").agg(F.max(F.when(F.col("copy") == 0, F.col("wcss"))).alias("wcss"), F.avg(log).alias("shuffled"),
                                                               (F.stddev_pop(log) * math.sqrt(1 + 1 / copies)).alias("gap_se"))
            .withColumn("gap", F.when(F.col("shuffled").isNotNull(), F.when(F.col("k") == 1, 0.0).otherwise(F.col("shuffled") - F.ln("wcss")))))
    by_k, whole = Window.partitionBy("grid").orderBy("k"), Window.partitionBy("grid")
    enough = F.col("gap") >= F.lead(F.col("gap") - F.col("gap_se")).over(by_k)
    first = F.min(F.when(F.col("enough"), F.col("k"))).over(whole)
    last = F.max(F.when(F.col("gap").isNotNull(), F.col("k"))).over(whole)
    return gaps.withColumn("enough", enough).select("grid", "k", "wcss", "gap", "gap_se", (F.col("k") == F.coalesce(first, last, F.lit(1))).alias("suggested"))


def cluster_time_grid(spark: SparkSession, grid: DataFrame, measure: str, k: int, seed: int, root: str,
                      groups: Mapping[int, int] | None = None) -> DataFrame:
    points = checkpointed(spark, time_points(grid, measure))
    labelled = clustering.kmeans_assign(points, TIME_FEATURES, k, seed)
    cols = ["hour", "day_of_week", measure, "cluster"]
    if groups is not None:
        labelled = labelled.withColumn("cluster_group", clustering.merge_clusters("cluster", groups))
        cols.append("cluster_group")
    labelled = checkpointed(spark, labelled.select(*cols))
    extra = ["cluster_group"] if groups is not None else None
    export_clusters(labelled, root, ["hour", "day_of_week", measure], ["day_of_week", "hour"], False, extra=extra)
    return labelled


def time_clusters_weighted(spark: SparkSession, data_dir: str, k: int = 9) -> DataFrame:
    """Hour x weekday cells clustered on volume-weighted deaths and cyclic time (k = 9)."""
    grid = fatal_grid_weighted(read(spark, data_dir, "accident"))
    return cluster_time_grid(spark, grid, "weighted_ppl_killed", k, TIME_SEED,
                             output_dir(spark, data_dir, "time_clusters_weighted"))


def time_clusters_raw(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Hour x weekday cells clustered on raw death counts and cyclic time (k = 3)."""
    grid = fatal_grid_raw(read(spark, data_dir, "accident"))
    return cluster_time_grid(spark, grid, "killed", k, TIME_SEED, output_dir(spark, data_dir, "time_clusters_raw"))


def time_clusters_merged(spark: SparkSession, data_dir: str, k: int = 9,
                         groups: Mapping[int, int] = cb.DEFAULT_TIME_GROUPS) -> DataFrame:
    """Weighted hour x weekday clusters (seed 100) folded into caller-given groups."""
    grid = fatal_grid_weighted(read(spark, data_dir, "accident"))
    return cluster_time_grid(spark, grid, "weighted_ppl_killed", k, MERGED_SEED,
                             output_dir(spark, data_dir, "time_clusters_merged"), groups=groups)

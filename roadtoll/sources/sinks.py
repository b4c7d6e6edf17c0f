"""Writers: published tables, per-cluster files and profile objects.

Published tables are written as a new version folder each run,
``<root>/<table>/v=<stamp>``.  Spark's file committer writes the
``_SUCCESS`` marker only after every task has committed, so a reader that
takes the newest version holding ``_SUCCESS`` never sees a partial table,
and a job stopped half-way simply leaves an unfinished version that the
next run supersedes.  Nothing is deleted: old versions stay until the
owner of the folder prunes them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _new_version() -> str:
    seconds, rest = divmod(time.time_ns(), 1_000_000_000)
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime(seconds)) + f"{rest:09d}"


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Version folders of a published table that finished writing, oldest first."""
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(name)
    return sorted(found)


def new_version_dir(table_dir: str) -> str:
    """Folder for a new version of a published table (not yet committed)."""
    return f"{table_dir.rstrip('/')}/v={_new_version()}"


def mark_committed(spark: SparkSession, version_dir: str) -> None:
    """Mark a version written outside the DataFrame writer (such as a model) as finished."""
    fs, hpath = _fs(spark, version_dir)
    marker = spark._jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")
    fs.create(marker, True).close()


def publish_table(df: DataFrame, table_dir: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new committed version of the table; return its folder."""
    path = new_version_dir(table_dir)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    return path


def latest_version(spark: SparkSession, table_dir: str, before: str | None = None) -> str | None:
    """Folder of the newest committed version (older than ``v=<before>`` if given), or None."""
    versions = committed_versions(spark, table_dir)
    if before is not None:
        versions = [v for v in versions if v < f"v={before}"]
    return f"{table_dir.rstrip('/')}/{versions[-1]}" if versions else None


def read_published(spark: SparkSession, table_dir: str, fmt: str = "parquet") -> DataFrame | None:
    """The newest committed version of a published table, or None."""
    path = latest_version(spark, table_dir)
    if path is None:
        return None
    return spark.read.format(fmt).load(path)


def write_clusters(df: DataFrame, out_dir: str, cluster: str, sort_by: list[str], ascending: bool = True) -> str:
    """One CSV folder per cluster, rows sorted inside each by ``sort_by``.

    Rows are hash-partitioned by cluster and sorted within partitions, so the
    sort never goes through one task for the whole table.
    """
    order = [F.col(c).asc_nulls_last() if ascending else F.col(c).desc_nulls_last() for c in sort_by]
    shaped = df.repartition(F.col(cluster)).sortWithinPartitions(F.col(cluster), *order)
    return publish_table(shaped, out_dir, fmt="csv", partition_by=[cluster])


def write_profiles(profile: DataFrame, out_dir: str, cluster: str = "cluster") -> str:
    """One JSON object per cluster: column -> {mean, median, std_dev, min, max, count}.

    ``profile`` is the long output of ``cluster_profile`` (one row per
    cluster and column).  Null statistics are kept as JSON nulls.
    """
    stats = F.struct(*[F.col(c) for c in ("mean", "median", "std_dev", "min", "max", "count")])
    nested = (profile.groupBy(cluster)
              .agg(F.map_from_entries(F.collect_list(F.struct(F.col("column_name"), stats))).alias("stats"))
              .select(F.col(cluster), F.to_json("stats", {"ignoreNullFields": "false"}).alias("value")))
    return publish_table(nested.repartition(F.col(cluster)), out_dir, fmt="text", partition_by=[cluster])

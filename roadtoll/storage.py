"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from roadtoll.session import shared_dir


# Spark then removes the shuffle files of a write as soon as it has ended.
_TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet in the shared checkpoint folder and read them back.

    Like ``checkpoint()`` this cuts the lineage and outlives lost executors.
    Unlike it, the result has a known size, from which Spark chooses between
    a broadcast and a shuffle join.  The files stay until the folder is cleared;
    the shuffle files that led to them go at once, as nothing reads them again.
    """
    spark = rows.sparkSession
    path = f"{shared_dir(spark)}/tables/{uuid.uuid4().hex}"
    before = spark.conf.get(_TIDY, "false")
    spark.conf.set(_TIDY, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_TIDY, before)
    return spark.read.schema(rows.schema).parquet(path)

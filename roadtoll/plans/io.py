"""Where jobs read their inputs and write their outputs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from roadtoll.session import output_root, shared_dir
from roadtoll.sources import tables


def output_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Output folder of job ``name`` for the extracts in ``data_dir``.

    Outputs of different input folders never mix: each gets its own
    sub-folder, named after the input folder and a short hash of its path.
    """
    base = data_dir.rstrip("/")
    scope = base.rsplit("/", 1)[-1] + "-" + hashlib.md5(base.encode()).hexdigest()[:8]
    return f"{output_root(spark)}/{scope}/{name}"


def checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used before iterative work (model grids, k sweeps) so that each fit
    reads the stored rows instead of recomputing the whole plan, and a lost
    executor costs a re-read rather than a recomputation.
    """
    shared_dir(spark)
    return df.checkpoint(eager=True)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, data_dir, name)


def read_with_row_id(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.read_table_with_row_id(spark, data_dir, name)

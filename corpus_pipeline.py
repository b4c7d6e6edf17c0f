"""From crawled documents to a training mixture, stage by stage.

``run(spark, data_dir)`` applies STAGES in order to the table ``documents``.
Each stage takes ``(spark, docs, data_dir)`` and works on all that the one
before it kept; its result is written and read again before the next, so a
lost executor never costs more than the stage at hand.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.llm import boilerplate, importance, mixture, simhash, tiling
from roadtoll.llm.queries import read
from roadtoll.storage import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that importance resampling towards the texts labelled good does not draw."""
    model = importance.fit(docs, read(spark, data_dir, "labels").where("quality = 1"))
    key, cut, _ = importance.resample(docs, model)
    return docs.where(key >= cut)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the lines that ten or more sources share; ``n_chars`` follows the new text."""
    cut = boilerplate.remove_widespread_lines(docs.withColumnRenamed("removed_lines", "own_removed_lines"))
    n_chars = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars).select(
        *(F.col("own_removed_lines").alias(name) if name == "removed_lines" else name for name in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest doc_id."""
    return simhash.one_of_each_group(docs, shingle=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage of five words or more; shorter ones are everyday phrases."""
    found = tiling.find_leaks(docs.select("text", F.struct("*").alias("own")), read(spark, data_dir, "benchmark"), shortest=5)
    return found.where(F.size("leaks") == 0).select("own.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and shuffle documents so that large sources weigh less than their size; adds ``copy``."""
    return mixture.mix(docs, mixture.source_rates(docs))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", cut_boilerplate),
    ("near dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mixture made from all of ``documents`` in ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs

"""Training-data jobs over a folder of tables: documents, labels and benchmark.

Each takes ``(spark, data_dir)``, applies one operator with its production
settings to the whole table, and returns the full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.llm import boilerplate, hilbert, importance, licences, mixture, personal, repeats, simhash, tiling, toxicity


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn by importance resampling towards the texts labelled good: doc_id, log_weight."""
    docs = read(spark, data_dir, "documents")
    model = importance.fit(docs, read(spark, data_dir, "labels").where("quality = 1"))
    _, cut, scores = importance.resample(docs, model)
    return scores.where(F.col("key") >= cut).select("doc_id", "log_weight")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in documents: doc_id, item_id, coverage, tiles."""
    found = tiling.find_leaks(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte passages of earlier ones: sizes and a digest."""
    cut = repeats.remove_repeats(read(spark, data_dir, "documents"), least=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the pattern-based spans, and all spans with their scores."""
    found = personal.find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"].isin(*personal.BASE_KINDS))
    counts = [count(kind).alias(f"n_{kind}") for kind in personal.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
                        F.col("spans.score").alias("scores"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shuffled training mixture in which large sources weigh less than their size: the documents' columns and copy."""
    docs = read(spark, data_dir, "documents")
    return mixture.mix(docs, mixture.source_rates(docs))


def boilerplate_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more sources share: the documents' columns and removed_lines."""
    return boilerplate.remove_widespread_lines(read(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document, and the group it belongs to at up to 2 differing bits."""
    groups = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document and its offending words.

    Documents whose doc_id has a CRC-32 of 1 modulo 3 are held out: their labels are never read.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("found"))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("found.score").alias("score"),
                         (F.col("found.score") >= 0.7).cast("int").alias("predicted"), F.col("found.spans").alias("spans"))


def stated_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents state: doc_id, licence, sentences, statements."""
    return licences.find_licences(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one, by Euclidean distance: query_id, rank, vec_id, score."""
    found = hilbert.nearest_neighbours(read(spark, data_dir, "embeddings"), id="vec_id", vector="embedding", asks=F.col("vec_id") % 100 == 0)
    return found.withColumnRenamed("neighbour_id", "vec_id")

"""Revision-feed jobs: latest correction per crash, merge into accidents, late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtoll.operators import revisions
from roadtoll.plans.io import output_dir, read
from roadtoll.sources import sinks

REVISED_COLUMNS = ["severity", "no_persons_killed", "no_persons_inj_2", "no_persons_inj_3", "no_persons_not_inj",
                   "no_persons", "speed_zone"]
ORDER = ["revised_at", "update_id"]


def latest_revisions(feed: DataFrame) -> DataFrame:
    """Latest message per accident by (revised_at, update_id), with the message count."""
    return revisions.latest_messages(feed, "accident_no", ORDER, "update_id", ["op", *REVISED_COLUMNS])


def merge_revisions(accidents: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply the latest message per accident: delete, update (null keeps old) or insert."""
    return revisions.apply_latest(accidents, latest, "accident_no", "op", "D", REVISED_COLUMNS,
                                  {"update_id": "last_update_id", "revised_at": "revised_at"})


def revision_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest correction message per crash, ignoring re-deliveries."""
    return latest_revisions(read(spark, data_dir, "accident_revision")).select(
        "accident_no", "update_id", "revised_at", "op", *REVISED_COLUMNS, "messages")


def apply_revisions_to_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident table with the revision feed merged in; written as the new current state."""
    merged = merge_revisions(read(spark, data_dir, "accident"), latest_revisions(read(spark, data_dir, "accident_revision")))
    path = sinks.publish_table(merged, output_dir(spark, data_dir, "accident_current"))
    return spark.read.parquet(path)


def accident_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state that each crash record has held, with its period, to reproduce figures published on a past day.

    A message takes effect when it is received, unless a later revision was
    there by then; one that was never received takes none.  A withdrawal ends
    a state and starts no new one.  Values that a message lacks are those of
    the accident table.
    """
    own = read(spark, data_dir, "accident").select("accident_no", F.lit("U").alias("op"), *REVISED_COLUMNS)
    feed = read(spark, data_dir, "accident_revision").where("received_at IS NOT NULL").dropDuplicates(["update_id"])
    states = own.unionByName(feed.select("accident_no", "op", *REVISED_COLUMNS, "received_at", *ORDER), allowMissingColumns=True)
    # The accident table's own state has no time and comes first.
    in_time = Window.partitionBy("accident_no").orderBy(F.col("received_at").asc_nulls_first())
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    revision = F.struct(*ORDER)
    acting = states.withColumn("newest", F.max(revision).over(in_time)).where(F.col("newest").eqNullSafe(revision))
    known = [F.coalesce(c, F.first(F.when(F.col("received_at").isNull(), F.col(c))).over(so_far)).alias(c) for c in REVISED_COLUMNS]
    return acting.select(
        "accident_no", F.sum((F.col("op") == "U").cast("int")).over(so_far).cast("int").alias("version"),
        F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_time).alias("valid_to"),
        "update_id", *known, "op").where("op = 'U'").drop("op")


def late_revisions(spark: SparkSession, data_dir: str, hours: float = 24.0) -> DataFrame:
    """Distinct messages received more than ``hours`` after the source revised the record."""
    feed = read(spark, data_dir, "accident_revision").dropDuplicates(["update_id"])
    lateness = (F.unix_micros("received_at") - F.unix_micros("revised_at")) / F.lit(3_600_000_000.0)
    return feed.select("update_id", "accident_no", "revised_at", "received_at", lateness.alias("lateness_hours")) \
        .where(F.col("lateness_hours") > F.lit(hours))

"""The accident table kept current from the revision feed, read as a stream.

Messages are added to a table as their files arrive, in any batching (see
``inputs``).  The latest message of each accident by (revised_at, update_id) is
then merged into the accident table.  Taking the latest does not depend on the
order of arrival, so a repeated message changes nothing, and neither does a late one that
is older than another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtoll.plans.io import output_dir, read
from roadtoll.plans.revisions import latest_revisions, merge_revisions
from roadtoll.sources import sinks
from roadtoll.sources.tables import REVISION_SCHEMA, table_path
from roadtoll.streaming import inputs


def arrived_revisions(spark: SparkSession, feed: str, work_dir: str) -> DataFrame:
    """Every message of the feed, one file or a folder of them, that has arrived so far."""
    return inputs.arrived(spark, feed, REVISION_SCHEMA, work_dir, REVISION_SCHEMA.names)


def stream_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the revision feed, read as a stream, to the accident table; return the current table."""
    work_dir = output_dir(spark, data_dir, "stream_revision_upsert")
    messages = arrived_revisions(spark, table_path(data_dir, "accident_revision"), work_dir)
    current = merge_revisions(read(spark, data_dir, "accident"), latest_revisions(messages))
    return spark.read.parquet(sinks.publish_table(current, f"{work_dir}/accident_current"))

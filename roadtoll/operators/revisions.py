"""Change-feed operators: latest message per key and merging it into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_messages(feed: DataFrame, key: str, order: Sequence[str], message_id: str,
                    payload: Sequence[str]) -> DataFrame:
    """Latest message per ``key`` by ``order``, re-deliveries of a message counted once.

    Copies share ``message_id``; they are dropped first so ``messages``
    counts distinct messages.  The latest message is the maximum of a struct
    led by the ordering columns, an aggregate that is reduced on the map side,
    so a key with very many messages does not gather them in one task.
    Arrival order plays no part.
    """
    unique = feed.dropDuplicates([message_id])
    latest = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload if c not in order]))
    return unique.groupBy(key).agg(latest.alias("__m"), F.count(F.lit(1)).alias("messages")).select(
        key, *[F.col(f"__m.{c}").alias(c) for c in dict.fromkeys([*order, *payload])], "messages")


def apply_latest(table: DataFrame, latest: DataFrame, key: str, op: str, delete_code: str,
                 updatable: Sequence[str], carried: dict[str, str]) -> DataFrame:
    """Merge one latest message per key into ``table``.

    A delete removes the row; an upsert sets ``updatable`` columns, where a
    null value keeps the existing one, and inserts keys the table lacks
    (other columns null).  ``carried`` maps message columns to output
    columns recorded from the latest message (null for untouched rows).
    Both sides have one row per key, so the full outer join never
    multiplies rows.
    """
    msg = latest.select(key, F.col(op).alias("__op"),
                        *[F.col(c).alias(f"__new_{c}") for c in updatable],
                        *[F.col(src).alias(f"__carry_{dst}") for src, dst in carried.items()])
    joined = table.withColumn("__present", F.lit(True)).join(msg, key, "full_outer")
    kept = joined.where(~F.coalesce(F.col("__op") == F.lit(delete_code), F.lit(False)))
    cols = []
    for c in table.columns:
        if c in updatable:
            cols.append(F.coalesce(F.col(f"__new_{c}"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    cols += [F.col(f"__carry_{dst}").alias(dst) for dst in carried.values()]
    return kept.select(*cols)

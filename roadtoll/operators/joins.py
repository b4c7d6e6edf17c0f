"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table broadcast to every executor without a shuffle.
BROADCAST_MAX_ROWS = 2_000_000


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (a share, a total) to every row.

    The aggregate has exactly one row, so it is broadcast and joined on a
    constant key; no rows are multiplied.
    """
    key = "__scalar_key"
    right = F.broadcast(one_row.withColumn(key, F.lit(1)))
    return df.withColumn(key, F.lit(1)).join(right, key, "inner").drop(key)


def likely_matches(df: DataFrame, table: DataFrame, key: str, most: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` without nearly all rows that an inner join with ``table`` on ``key`` drops, so that they aren't shuffled for it.

    Executors get a hash of each key, a few bytes, instead of the rows of
    ``table``.  Keys may share a hash, so the join itself must follow.  With
    more than ``most`` keys every row is kept.
    """
    found = table.select(F.xxhash64(key).alias("__hash")).distinct()
    if found.count() > most:
        return df
    return df.join(F.broadcast(found), F.xxhash64(df[key]) == F.col("__hash"), "left_semi")

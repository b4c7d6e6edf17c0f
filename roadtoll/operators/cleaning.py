"""Cleaning, repair and imputation operators.

Each operator is a pure ``DataFrame -> DataFrame`` function that takes the
column names it works on, so it applies to any table with that shape.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadtoll.functions import columns as C
from roadtoll.operators.joins import with_scalars
from roadtoll.storage import stored


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def fill_blanks(df: DataFrame, value: str, cols: Iterable[str]) -> DataFrame:
    """Empty or whitespace-only text in ``cols`` becomes ``value``; nulls stay null."""
    cols = set(cols)
    return df.select(*[C.blank_to(c, value).alias(c) if c in cols else F.col(c) for c in df.columns])


def nullify(df: DataFrame, tokens: Iterable[str], cols: Iterable[str] | None = None) -> DataFrame:
    """Whole-cell, case-sensitive missing-value tokens become null (string columns)."""
    targets = set(cols) if cols is not None else set(string_columns(df))
    tokens = list(tokens)
    return df.select(*[C.null_tokens(c, tokens).alias(c) if c in targets else F.col(c) for c in df.columns])


def recode(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace exact values of ``column`` by ``mapping``; other values unchanged."""
    return df.withColumn(column, C.lookup(column, mapping, default=F.col(column)))


def repair_from(
    df: DataFrame,
    target: str,
    placeholder,
    source: str,
    mapping: Mapping,
) -> DataFrame:
    """Where ``target`` equals ``placeholder``, look it up from ``source``.

    A miss (unlisted or null ``source``) keeps the placeholder.
    """
    repaired = C.lookup(source, mapping, default=F.col(target))
    return df.withColumn(target, F.when(F.col(target) == F.lit(placeholder), repaired).otherwise(F.col(target)))


def impute_by_distribution(
    df: DataFrame,
    column: str,
    key_cols: Sequence[str],
    seed: int,
    tag: str,
    by: str | None = None,
    invert: bool = False,
) -> DataFrame:
    """Fill nulls in a 0/1 column by independent draws with the known share.

    The share of 1 among known values is computed over the whole table, or
    within each value of ``by``.  A null row becomes 1 when its uniform draw
    ``u(seed, tag, keys)`` is below that share, so the imputed values follow
    the observed distribution and a rerun gives the same values.  Known
    values never change.  Rows whose group has no known value (or whose
    ``by`` value is null) stay null.  ``invert=True`` draws 1 with the share
    of 0 instead, for reproducing results built that way.

    The shares form a table with one row per value of ``by``, which must be
    a low-cardinality column (a flag or code): that table is broadcast, so
    the rows are never shuffled by a key with only a few values.
    """
    draw = C.uniform(seed, tag, *key_cols)
    share_col = f"__share_{column}"
    if by is None:
        shares = df.agg(F.avg(F.col(column).cast("double")).alias(share_col))
        joined = with_scalars(df, shares)
    else:
        shares = df.where(F.col(by).isNotNull()).groupBy(by).agg(F.avg(F.col(column).cast("double")).alias(share_col))
        joined = df.join(F.broadcast(shares), on=by, how="left")
    p = F.col(share_col)
    if invert:
        p = F.lit(1.0) - p
    filled = F.when(F.col(column).isNotNull(), F.col(column)).when(
        p.isNotNull(), F.when(draw < p, F.lit(1)).otherwise(F.lit(0)))
    return joined.withColumn(column, filled.cast("int")).select(*df.columns)


def one_per_key(df: DataFrame, keys: Sequence[str], value: str, how: str = "min") -> DataFrame:
    """Reduce a table to one ``value`` per key (smallest non-null by default).

    Used before a lookup join so repeated keys cannot multiply rows.  The
    aggregate is partial on the map side, so a hot key is pre-reduced
    before the shuffle.
    """
    agg = F.min(value) if how == "min" else F.max(value)
    return df.groupBy(*keys).agg(agg.alias(value))


def lookup_join(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left equi-join of a one-row-per-key table; never multiplies rows.

    The table is stored first.  Both sides of the join are then plain
    shuffles, of which adaptive execution splits a hot key's partition; it
    cannot do so while one side is still an aggregate.
    """
    return df.join(stored(table), on=list(keys), how="left")

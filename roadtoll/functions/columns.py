"""Scalar Column expressions.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform(seed: int, tag: str, *keys: str | Column) -> Column:
    """Reproducible uniform draw in [0, 1) for a row.

    The first 13 hex digits (52 bits) of ``md5('<seed>|<tag>|<key>...')``
    divided by 2^52.  Unlike ``rand(seed)`` the value depends only on the
    row's key, never on partitioning, so reruns on any cluster draw the same
    numbers.  Give every purpose its own ``tag`` so draws stay independent.
    Keys must be non-null.
    """
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(tag), *[col(k).cast("string") for k in keys])
    digits = F.substring(F.md5(text), 1, 13)
    return F.conv(digits, 16, 10).cast("bigint").cast("double") / F.lit(TWO_POW_52)


def lookup(c: str | Column, mapping: Mapping, default: Column | None = None) -> Column:
    """Exact-match lookup of a small code book as a CASE expression.

    Unlisted and null inputs give ``default`` (null unless given).
    """
    c = col(c)
    expr = None
    for key, value in mapping.items():
        cond = c == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return default if default is not None else F.lit(None)
    return expr.otherwise(default) if default is not None else expr


def flag(predicate: Column) -> Column:
    """1 where the predicate holds, else 0 (null counts as false)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def flag_in(c: str | Column, values: Iterable) -> Column:
    """1 where the column is one of ``values``, else 0 (null gives 0)."""
    return flag(col(c).isin(list(values)))


def not_in_keep_null(c: str | Column, values: Iterable) -> Column:
    """'Not in' predicate that keeps rows whose value is null."""
    return ~F.coalesce(col(c).isin(list(values)), F.lit(False))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; null when either is null or den is 0."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def lenient_int(c: str | Column) -> Column:
    """Text read as an integer after trimming whitespace; anything else is null."""
    digits = F.regexp_extract(col(c).cast("string"), r"^\s*([+-]?[0-9]+)\s*$", 1)
    return F.when(digits != "", digits).try_cast("int")


def lenient_double(c: str | Column) -> Column:
    """Text read as a finite number; blanks, 'nan' and junk become null."""
    v = F.trim(col(c).cast("string")).try_cast("double")
    return F.when(~F.isnan(v), v)


def blank_to(c: str | Column, value: str) -> Column:
    """Empty or whitespace-only text becomes ``value``; null stays null."""
    c = col(c)
    return F.when(c.rlike(r"^\s*$"), F.lit(value)).otherwise(c)


def null_tokens(c: str | Column, tokens: Iterable[str]) -> Column:
    """Whole-cell, case-sensitive token matches become null."""
    c = col(c)
    return F.when(~c.isin(list(tokens)), c)


def parse_date(c: str | Column, fmt: str) -> Column:
    """Date text in ``fmt``; unreadable text gives null instead of an error."""
    return F.try_to_date(col(c), fmt)


def parse_hour(c: str | Column, fmt: str = "HH:mm:ss") -> Column:
    """Hour of a time-of-day text; unreadable text gives null."""
    return F.hour(F.try_to_timestamp(col(c), F.lit(fmt)))


def cyclic_sin(c: str | Column, period: float) -> Column:
    return F.sin(F.lit(2.0 * math.pi) * col(c).cast("double") / F.lit(float(period)))


def cyclic_cos(c: str | Column, period: float) -> Column:
    return F.cos(F.lit(2.0 * math.pi) * col(c).cast("double") / F.lit(float(period)))


def band_upper(c: str | Column) -> Column:
    """Upper age of a band text: 'X-Y' -> Y, 'X+' or 'X' -> X, anything else -> 0."""
    c = col(c).cast("string")
    ranged = F.regexp_extract(c, r"^\s*[0-9]+\s*-\s*([0-9]+)\s*$", 1)
    single = F.regexp_extract(c, r"^\s*([0-9]+)\s*\+?\s*$", 1)
    value = F.when(ranged != "", ranged).when(single != "", single)
    return F.coalesce(value.try_cast("int"), F.lit(0))


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Sum of weight x column; null when any column is null."""
    expr = None
    for name, w in weights.items():
        term = F.lit(w) * F.col(name)
        expr = term if expr is None else expr + term
    return expr


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Half-to-even rounding of the binary value, as NumPy rounds.

    ``bround`` rounds the decimal expansion instead, so 1.015 would become
    1.02; scaling, ``rint`` and unscaling keeps the binary behaviour (1.01).
    """
    scale = float(10**places)
    return F.rint(col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def any_null(cols: Iterable[str]) -> Column:
    """True when any of the named columns is null."""
    expr = None
    for name in cols:
        term = F.col(name).isNull()
        expr = term if expr is None else expr | term
    return expr if expr is not None else F.lit(False)

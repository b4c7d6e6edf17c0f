"""How much imputed values blur a result: several imputations, pooled by Rubin's rules."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame


def _impute(cells: dict, random: np.random.Generator) -> dict:
    """One imputation of the counted ``cells`` (level, group, flag): rows and flagged rows per level.

    Unknown groups are drawn by the share of group 1 among all known ones, then
    unknown flags by the known share within each group.  Rows of one cell are
    alike, so how many of them become 1 is a binomial draw.
    """
    known = {group: sum(n for (_, g, _), n in cells.items() if g == group) for group in (0, 1)}
    filled = np.zeros((len({level for level, _, _ in cells}), 2, 3), np.int64)  # by level, group and flag; 2: unknown
    levels = {level: k for k, level in enumerate(dict.fromkeys(level for level, _, _ in cells))}
    for (level, group, flag), n in cells.items():
        if group is None and not sum(known.values()):
            continue
        ones = random.binomial(n, known[1] / sum(known.values())) if group is None else n * group
        filled[levels[level], :, 2 if flag is None else flag] += (n - ones, ones)
    result = {}
    totals = filled.sum(0)
    for level, k in levels.items():
        rows = flagged = 0
        for group in (0, 1):
            zeros, ones, unknown = filled[k, group]
            if totals[group, :2].sum():
                rows += unknown
                flagged += random.binomial(unknown, totals[group, 1] / totals[group, :2].sum())
            rows, flagged = rows + zeros + ones, flagged + ones
        result[level] = rows, flagged
    return result


def share_by_level(df: DataFrame, level: str, group: str, flag: str, imputations: int = 50, seed: int = 42, z: float = 1.959964) -> DataFrame:
    """Share of ``flag`` = 1 per ``level`` when unknown flags are imputed, with a 95% interval for it.

    ``group`` and ``flag`` are 0, 1 or null.  Each imputation first draws unknown
    groups by their overall share, then unknown flags by the known share of
    their group.  ``std_err`` joins the sampling error within the imputations
    and the spread between them.  The table is read once, to count its
    rows by level, group and flag; the draws need no more than these counts.
    Rows whose flag can't be imputed, for lack of known ones, are left out.

    Output: level, persons, known, share, std_err, low, high.
    """
    cells = {(row[0], row[1], row[2]): row["count"] for row in df.groupBy(level, group, flag).count().orderBy(level, group, flag).collect()}
    draws = [_impute(cells, np.random.default_rng((seed, k))) for k in range(imputations)]
    rows = []
    for value in dict.fromkeys(level for level, _, _ in cells):
        found = np.array([draw[value] for draw in draws], float)
        found = found[found[:, 0] > 0]
        if not len(found):
            continue
        shares = found[:, 1] / found[:, 0]
        between = shares.var(ddof=1) if len(shares) > 1 else 0.0
        error = float(np.sqrt((shares * (1 - shares) / found[:, 0]).mean() + (1 + 1 / imputations) * between))
        known = sum(n for (of, _, flag), n in cells.items() if of == value and flag is not None)
        share = float(shares.mean())
        rows.append((value, int(found[:, 0].max()), known, share, error, share - z * error, share + z * error))
    kind = df.schema[level].dataType.simpleString()
    return df.sparkSession.createDataFrame(rows, f"{level} {kind}, persons bigint, known bigint, share double, std_err double, low double, high double")

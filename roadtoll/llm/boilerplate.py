"""Removal of lines that many sites share.

The sites on which each line occurs are counted with HyperLogLog sketches,
which merge like sums, so a line on every page costs no task more than any
other.  Lines whose estimate is too near the threshold to call get an exact
count.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.storage import stored


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case and outer spaces; null for a blank one."""
    text = F.lower(F.trim(line))
    return F.when(text != "", F.xxhash64(text))


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, site, and the hash of each line that is not blank."""
    return (docs.select("doc_id", F.col("source").alias("site"), F.explode(F.split("text", "\n")).alias("line"))
            .withColumn("line", line_key(F.col("line"))).where("line IS NOT NULL"))


def widespread_lines(docs: DataFrame, *, min_sites: int = 10, log_registers: int = 10) -> DataFrame:
    """Occurrences (line, doc_id, keeper) of the lines found on ``min_sites`` different sites or more.

    The sketch's standard error is 1.04 / sqrt(2 ** log_registers).  Estimates
    at least four of those below the threshold are out and as far above it are
    in; the occurrences between are counted exactly.  ``keeper`` is the
    smallest doc_id that has the line.  A null site is not a site.
    """
    margin = 4 * 1.04 / 2 ** (log_registers / 2)
    counts = (_lines(docs).groupBy("line")
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", log_registers)).alias("sites"), F.min("doc_id").alias("keeper")))
    likely = stored(counts.where(F.col("sites") >= min_sites * (1 - margin)))
    found = stored(_lines(docs).join(likely, "line"))
    near = F.col("sites") < min_sites * (1 + margin)
    exact = stored(found.where(near).groupBy("line", "site").agg(F.lit(1)).groupBy("line").agg(F.count("site").alias("n"))
                   .where(F.col("n") < min_sites).select("line"))
    return found.join(exact, "line", "left_anti").select("line", "doc_id", "keeper")


def remove_widespread_lines(docs: DataFrame, *, min_sites: int = 10) -> DataFrame:
    """``docs`` with widespread lines cut from their texts, and ``removed_lines``, how many were.

    The document with the smallest doc_id keeps its copy of a line, so a text
    that was copied to many sites loses its copies but not its words.  Blank
    lines stay.  No row is dropped: a text may become empty; a null text stays
    null.  Rows with equal (or null) doc_id count as one document.  Other
    columns pass through; an existing ``removed_lines`` is replaced.
    """
    mine = (widespread_lines(docs, min_sites=min_sites).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_cut")))
    # The list of cuts grows with the documents, so it is merged with them at every size and never broadcast.
    joined = docs.join(mine.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    cut = joined.withColumn("_lines", F.when(F.col("_cut").isNotNull(), F.split("text", "\n")))
    kept = F.filter("_lines", lambda line: ~F.coalesce(F.array_contains("_cut", line_key(line)), F.lit(False)))
    return (cut.withColumn("_kept", kept)
            .withColumn("removed_lines", F.coalesce(F.size("_lines") - F.size("_kept"), F.lit(0)))
            .withColumn("text", F.coalesce(F.array_join("_kept", "\n"), "text"))
            .drop("_id", "_cut", "_lines", "_kept"))

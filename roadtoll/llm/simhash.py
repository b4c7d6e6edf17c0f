"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints at most 2 r bits apart meet in the middle: some 64-bit value is
within r bits of both.  So every different fingerprint is sent to all values
within r bits of it, and fingerprints that arrive at one value are neighbours.
"""

from __future__ import annotations

from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.llm.components import connected_components
from roadtoll.storage import stored


def simhash(text: bytes, shingle: int = 3) -> int:
    """64-bit fingerprint of a UTF-8 text: the bits set in over half of its shingles' hashes.

    Words are separated by ASCII white space and A-Z count as a-z.  A shingle
    is a run of ``shingle`` words joined by spaces, hashed by XXH64 with seed
    42; a shorter text is one shingle, and one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[k:] for k in range(min(shingle, len(words))))))
    counts, total = np.zeros(64, np.int64), 0
    for hashes in batched(map(xxhash.xxh64_digest, grams, repeat(42)), 1 << 16):
        counts += np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(counts * 2 > total).tobytes(), "big")


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """``simhash`` of a text column as a signed 64-bit number; a null text counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = (simhash(value.as_buffer().to_pybytes() if value.is_valid else b"", shingle) for value in texts.cast(pa.binary()))
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return of(text)


def ball_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all of the different ``fingerprints`` within ``max_bits`` bits, directly or in steps.

    ``max_bits`` must be even.  All that meet at one value are then close to
    each other, so linking each to the smallest there loses no connection and
    needs no pairs; a value can be reached by 65 fingerprints at most for 2 bits.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = [sum(1 << bit for bit in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    signed = F.array(*(F.lit(mask - (1 << 64) if mask >> 63 else mask) for mask in masks))
    # Few bytes become many rows here, so they are spread first: Spark would join small partitions.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ball = (fingerprints.repartition(tasks, "fingerprint").select("fingerprint", F.explode(signed).alias("mask"))
            .select(F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"), "fingerprint"))
    met = stored(ball.groupBy("value").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
                 .where("low < high").select("value", "low"))
    return (ball.join(met, "value").select(F.col("low").alias("a"), F.col("fingerprint").alias("b")).where("a < b")
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct())


def _components(first: DataFrame, max_bits: int) -> DataFrame:
    """Add ``component`` to ``first``, which has one row for each fingerprint."""
    linked = connected_components(ball_links(first.select("fingerprint"), max_bits))
    return (first.join(linked, F.col("fingerprint") == F.col("node"), "left")
            .withColumn("component", F.coalesce("component", "fingerprint")).drop("node"))


def near_duplicates(docs: DataFrame, *, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of each row of ``docs`` (doc_id, text).

    Documents whose fingerprints are linked directly or through others share
    a ``component_id``, their smallest doc_id.  Copies count as one
    fingerprint from the start, so a group of any size costs one row in the
    search.  Rows with a null doc_id get the component of their fingerprint,
    or null where nothing in it has a doc_id.
    """
    prints = stored(docs.select("doc_id", "text").select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    grouped = _components(first, max_bits)
    names = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = stored(grouped.join(names, "component").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, *, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Exactly one row of ``docs`` for each group of near duplicates, as grouped by ``near_duplicates``.

    It is the one with the smallest doc_id; rows without a doc_id come last,
    and rows that share one are ordered by a hash of their text.  Of rows equal
    in both, the smallest by the other columns stays.
    """
    # Two hashes, as texts without a doc_id are told apart by nothing else.
    key = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("h1"),
                   F.xxhash64(F.lit(1), "text").alias("h2"))
    prints = stored(docs.select(key.alias("_key"), fingerprint(F.col("text"), shingle).alias("fingerprint"))
                    .groupBy("fingerprint").agg(F.min("_key").alias("_key")))
    chosen = _components(prints, max_bits).groupBy("component").agg(F.min("_key").alias("_key")).select("_key")
    others = [F.col(name) for name, kind in docs.dtypes if name not in ("doc_id", "text") and "map<" not in kind and kind != "variant"]
    order = Window.partitionBy("_key").orderBy(*(others or [F.lit(0)]))
    single = docs.withColumn("_key", key).withColumn("_copy", F.row_number().over(order)).where("_copy = 1")
    return single.join(chosen.hint("merge"), "_key", "left_semi").select(docs.columns)

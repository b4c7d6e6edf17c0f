"""Document fingerprints from spot signatures.

Common words fall all over running prose but seldom in menus and banners, so
they anchor a text's signatures: each anchor followed by a short chain of the
content words after it.  Where a text has no common words for a while, as in
other languages, lists and tables, every few words in a row are a signature.
Two texts are alike as far as their signature sets overlap (Jaccard).  ``near_copies`` finds the
texts of a corpus that are like given ones.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.storage import stored

# The most common words of English, French, German and Spanish.
COMMON_WORDS = (
    "a and are as at be by for from in is it of on that the this to was with "
    "au de des du en est et la le les ne pas pour que qui sur un une "
    "das dem den der die ein eine im ist mit nicht sich und von zu "
    "al con del el las lo los no para por se su y"
).split()

# Stands before the first word of a text, so that a text of one or two words has a signature too.
_START = "^"

# So many content words in a row are rare in prose of the languages above.
_RUN = 5

# Characters of scripts without spaces, each a word with the marks after it.
_UNSPACED = "([\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}\\p{IsThai}\\p{IsLao}\\p{IsKhmer}\\p{IsMyanmar}]\\p{M}*)"


def signatures(text: Column, chain: int = 2) -> Column:
    """Hashes of the different spot signatures of a text: none for a null, empty or wordless one.

    A signature is an anchor, ``chain`` content words after it (fewer at the
    end of the text), and the common words among them; after seven of those in
    a row the next word counts as a content word.  The start of the text is an anchor.
    So is each word that begins a run of ``_RUN`` content words; the run is its
    signature, shorter at the end of the text.  No stretch of a text is thus
    without signatures, whatever its language.
    """
    words = F.regexp_replace(F.regexp_replace(F.lower(text), _UNSPACED, " $1 "), "[^\\p{L}\\p{M}\\p{N}]+", " ")
    # Each word is looked up once; from then on a mark tells common words from others.
    listed = f"(?<= )(?=(?:{'|'.join(sorted(set(COMMON_WORDS)))}) )"
    marked = F.regexp_replace(F.concat(F.lit(f" {_START} "), F.ltrim(words), F.lit(" ")), listed, "_")
    common, content, word = "_[^ ]+ ", "[^ _^][^ ]*+ ", "[^ ]+ "
    follow = f"(?:{common}){{0,7}}{word}"  # bounded, since some texts repeat one common word for pages
    run = f"(?:{content}){{{_RUN}}}|(?:{content}){{{min(chain + 1, _RUN - 1)},{_RUN - 1}}}(?= ?$)"
    spot = f"(?<= )(?=((?:{common}|\\^ ){follow}(?:{follow}){{0,{chain - 1}}}|{run}))"
    found = F.regexp_extract_all(marked, F.lit(spot), F.lit(1))
    return F.array_distinct(F.transform(F.coalesce(found, F.array().cast("array<string>")), lambda s: F.hash(s)))


def fingerprint(spots: Column) -> Column:
    """A signature set as text: its numbers in ascending order, joined by commas.

    Equal sets have equal fingerprints, and the likeness of two texts follows
    from their fingerprints alone (see ``spots_of``).
    """
    return F.array_join(F.sort_array(spots).cast("array<string>"), ",")


def spots_of(fingerprint: Column) -> Column:
    """The signature set that a fingerprint holds."""
    return F.filter(F.split(fingerprint, ","), lambda s: s != "").cast("array<int>")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 1 for two empty ones.

    The smaller set's share of the larger one's length bounds the similarity.
    Where that bound is below ``least`` the sets are not compared and the
    result is 0.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    both = F.size(F.array_intersect(a, b))
    return (F.when(large == 0, 1.0).when((small == 0) | (small < large * least), 0.0)
            .otherwise(both / (F.size(a) + F.size(b) - both)))


def _signature_sets(docs: DataFrame, least: float) -> DataFrame:
    """The different signature sets of ``docs``, each with its smallest doc_id, its number of rows and its band of lengths.

    Sets whose lengths differ by no more than a factor of ``least`` are in the same band or in neighbouring ones.
    """
    spotted = docs.select("doc_id", F.sort_array(signatures(F.col("text"))).alias("spots"))
    width = -math.log(least) * (1 + 1e-6)  # a little wider, so that rounding never puts two bands between such sets
    return stored(spotted.groupBy(F.sha2(fingerprint(F.col("spots")), 256).alias("set"))
                  .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.any_value("spots").alias("spots"))
                  .withColumn("band", F.floor(F.log(F.greatest(F.size("spots"), F.lit(1))) / width)))


def near_copies(queries: DataFrame, docs: DataFrame, least: float = 0.8) -> DataFrame:
    """All texts of ``docs`` whose likeness to a text of ``queries`` is ``least`` or more (above 0, below 1).

    Both tables have doc_id and text.  Texts with equal signature sets count
    as one, so copies are never paired with each other.  Output: query_id, doc_id (the smallest
    of each set, null if it has none), query_copies, copies (rows with that set), likeness.
    A text that is in both tables finds itself; texts without words find each other.

    Signature sets are partitioned by length, and a query looks only into bands where the lengths allow the
    likeness.  It shares all but a few of its signatures with a near copy, so one more than
    those few, its rarest, are enough to find every one.
    """
    texts, asked = _signature_sets(docs, least), _signature_sets(queries, least)
    # A set without signatures is found by a number that stands for none.
    spot = F.explode(F.when(F.size("spots") == 0, F.array(F.lit(0))).otherwise(F.col("spots"))).alias("spot")
    index = texts.select(F.col("set").alias("found"), "band", spot)
    own = asked.select("set", "band", F.size("spots").alias("size"), spot)
    frequency = index.join(own.select("spot").distinct(), "spot", "left_semi").groupBy("spot").agg(F.count("*").alias("n"))
    rarest = F.row_number().over(Window.partitionBy("set").orderBy("n", "spot"))
    enough = F.col("size") - F.ceil(F.col("size") * least - 1e-6) + 1
    probes = (own.join(frequency, "spot", "left").withColumn("n", F.coalesce("n", F.lit(0))).withColumn("rank", rarest)
              .where((F.col("rank") <= enough) & (F.col("n") > 0))
              .select("set", "spot", F.explode(F.array(*(F.col("band") + step for step in (-1, 0, 1)))).alias("band")))
    pairs = probes.join(index, ["spot", "band"]).select("set", "found").distinct()
    near = likeness(F.col("query_spots"), F.col("spots"), least)
    return (pairs.join(asked.select("set", F.col("doc_id").alias("query_id"), F.col("copies").alias("query_copies"), F.col("spots").alias("query_spots")), "set")
            .join(texts.withColumnRenamed("set", "found"), "found").withColumn("likeness", near).where(F.col("likeness") >= least)
            .select("query_id", "doc_id", "query_copies", "copies", "likeness"))

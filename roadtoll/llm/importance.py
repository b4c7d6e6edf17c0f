"""Quality classifier by importance resampling.

Two generative models, each a bag of hashed n-grams, are fitted: one on
texts known to be good, one on the raw corpus.  A document's importance
weight is the ratio of its likelihoods under the two.  Documents are then
drawn without replacement in proportion to their weights by the Gumbel
top-k rule: add Gumbel noise to each log weight and keep the k largest sums.

The models count runs of words, which tell spam, keyword lists and gibberish
from prose, and runs of word *forms*: the case of the letters, digits,
symbols, the closing mark, and whether the word before is repeated.  Forms are
alike in all languages and tell shouting, symbol noise, tables and stutter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.words import mixed, runs, slices, split_words, text_bytes
from roadtoll.storage import stored

_SPACE, _LOWER, _UPPER, _DIGIT, _SYMBOL = range(5)


def _classes() -> np.ndarray:
    table = np.full(256, _SYMBOL, np.uint8)
    for code in range(256):
        char = chr(code)
        if code in (9, 10, 11, 12, 13, 32):
            table[code] = _SPACE
        elif code >= 0x80 or char.islower():
            table[code] = _LOWER
        elif char.isupper():
            table[code] = _UPPER
        elif char.isdigit():
            table[code] = _DIGIT
    return table


_CLASS = _classes()
_ONE_OF = np.array([0, 1, 1 << 16, 1 << 32, 1 << 48], np.uint64)


def form_grams(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of 1 to ``longest`` word forms in ``texts``, and each run's text number."""
    data, offsets = text_bytes(texts)
    kind = _CLASS[data]
    edge = np.zeros(len(data) + 2, bool)
    edge[offsets] = True
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = kind != _SPACE
    start = np.flatnonzero(word[1:-1] & (~word[:-2] | edge[:-2]))
    end = np.flatnonzero(word[1:-1] & (~word[2:] | edge[1:-1])) + 1
    doc = np.searchsorted(offsets, start, "right") - 1
    if not len(start):
        return np.zeros(0, np.int64), doc

    # One running sum holds the number of characters of each class, 16 bits for each.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_ONE_OF[kind], out=sums[1:])
    counts = sums[end] - sums[start]
    np.cumsum(data, out=sums[1:])
    total, size = sums[end] - sums[start], end - start
    again = np.zeros(len(start), bool)
    # Equal length, first and last byte and byte sum: near enough to tell a stuttered word.
    again[1:] = (total[1:] == total[:-1]) & (size[1:] == size[:-1]) & (data[start[1:]] == data[start[:-1]]) & (doc[1:] == doc[:-1])
    last = np.where(kind[end - 1] == _SYMBOL, data[end - 1], 0).astype(np.uint64)
    form = last
    for part, values in ((_DIGIT, 2), (_SYMBOL, 4), (_UPPER, 3), (_LOWER, 2)):
        found = (counts >> np.uint64(16 * (part - 1))) & np.uint64(0xFFFF)
        form = form * np.uint64(values) + np.minimum(found, np.uint64(values - 1))
    form = mixed((form * np.uint64(2) + again.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    grams, docs, run = [], [], np.zeros(len(form), np.uint64)
    for k in range(min(longest, len(form))):
        run = run[: len(form) - k] * np.uint64(0x9E3779B97F4A7C15) + form[k:]
        whole = doc[: len(form) - k] == doc[k:]
        grams.append((mixed(run[whole]) % np.uint64(buckets)).astype(np.int64))
        docs.append(doc[: len(form) - k][whole])
    return np.concatenate(grams), np.concatenate(docs)


def word_grams(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of 1 to ``longest`` words in ``texts``, and each run's text number."""
    words, _ = split_words(texts)
    found = [runs(words, length) for length in range(1, longest + 1)]
    return (np.concatenate([(hashes % np.uint64(buckets)).astype(np.int64) for hashes, _ in found]),
            np.concatenate([words.doc[at] for _, at in found]))


def all_grams(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of word forms in the first half of the ``buckets``, runs of up to two words in the second."""
    half = buckets // 2
    (forms, form_docs), (words, word_docs) = form_grams(texts, longest, half), word_grams(texts, min(longest, 2), half)
    return np.concatenate([forms, words + half]), np.concatenate([form_docs, word_docs])


@dataclass(frozen=True)
class WeightModel:
    """Log ratio of target to raw probability for each n-gram bucket."""

    ratio: np.ndarray
    longest: int

    def log_weight(self, text: Column) -> Column:
        """Log importance weight of each text; 0 for a null or wordless one."""
        ratio, longest = self.ratio, self.longest

        @F.arrow_udf("double")
        def weigh(texts: pa.Array) -> pa.Array:
            out = []
            for part in slices(texts):
                grams, doc = all_grams(part, longest, len(ratio))
                out.append(np.bincount(doc, ratio[grams], len(part)))
            return pa.array(np.concatenate(out) if out else np.zeros(0))

        return weigh(text)


def fit(docs: DataFrame, good_ids: DataFrame, *, longest: int = 3, buckets: int = 1 << 15,
        max_examples: int = 20_000, seed: int = 7) -> WeightModel:
    """Fit both models in one pass over ``docs`` (doc_id, text).

    The raw model counts every document.  The target model counts those in
    ``good_ids`` (doc_id), of which at most ``max_examples``, picked by hash,
    are used; that bound is what lets them be broadcast.  Without examples
    every weight is 1.
    """
    examples = (good_ids.select("doc_id").dropna().distinct()
                .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(max_examples).withColumn("wanted", F.lit(True)))

    def count(batches):
        raw, target = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for batch in batches:
            wanted = batch.column("wanted").fill_null(False).to_numpy(zero_copy_only=False)
            at = 0
            for part in slices(batch.column("text")):
                grams, doc = all_grams(part, longest, buckets)
                raw += np.bincount(grams, minlength=buckets)
                target += np.bincount(grams[wanted[doc + at]], minlength=buckets)
                at += len(part)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], ["bucket", "raw", "target"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(examples), "doc_id", "left").select("text", "wanted")
            .mapInArrow(count, "bucket long, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect())  # a row for each bucket at most
    raw, target = np.zeros(buckets), np.zeros(buckets)
    for row in rows:
        raw[row.bucket], target[row.bucket] = row.raw, row.target
    if not target.sum():
        return WeightModel(np.zeros(buckets), longest)
    # Each bucket's target count is drawn towards what its raw share would give: for forms as if one more n-gram for each
    # bucket seen had been read, for words, most of which are rare, as if each bucket had been read a few times more.
    ratio = np.zeros(buckets)
    for part, extra in ((slice(None, buckets // 2), None), (slice(buckets // 2, None), 4.0)):
        share = raw[part] / max(1, raw[part].sum())
        extra = np.count_nonzero(share) * share if extra is None else extra
        expected = target[part].sum() * share + extra
        ratio[part] = np.log(np.divide(target[part] + extra, expected, out=np.ones(len(share)), where=expected > 0))
    return WeightModel(ratio, longest)


def gumbel(seed: int, *keys: str) -> Column:
    """Gumbel noise fixed by ``seed`` and the key columns, so that a task that runs again draws the same."""
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(-F.log(unit))


def kth_largest(values: DataFrame, k: int, *, bins: int = 1000) -> float:
    """The exact k-th largest of the one double column of ``values``.

    Histograms zoom in on the bin that holds it, so no task or driver ever
    sorts the values.  Returns minus infinity if there are fewer than k.
    """
    name = values.columns[0]
    value = F.col(name)
    low, high, count = values.agg(F.min(value), F.max(value), F.count(value)).first()
    if k > count:
        return float("-inf")
    if k < 1:
        return float("inf")
    while low < high:
        width = (high - low) / bins
        bin_of = F.least(F.floor((value - low) / width), F.lit(bins - 1)) if width > 0 else (value == high).cast("long")
        found = sorted(values.where(value.between(low, high)).groupBy(bin_of.alias("bin"))
                       .agg(F.count("*"), F.min(value), F.max(value)).collect(), reverse=True)
        for _, size, low, high in found:
            if k <= size:
                break
            k -= size
    return low


def resample(docs: DataFrame, model: WeightModel, *, reject_below: float = -15.0, sharpness: float = 4.0, seed: int = 7):
    """Draw documents in proportion to their importance weights; returns ``(key, cut, scores)``.

    k, the number drawn, is the number of documents whose log weight is
    ``reject_below`` or more, that is, which are at least that much more
    likely as a good text than as a raw one.  The noise is divided by
    ``sharpness``: 1 draws in exact proportion to the weights, larger values
    come nearer to keeping just the k best.  ``key`` is the column expression
    that ranks a document, ``cut`` the smallest key drawn (documents tied with
    it are all drawn), and ``scores`` the stored doc_id, log_weight and key of
    every document.  Texts are read where they lie and never shuffled.
    """
    log_weight = model.log_weight(F.col("text"))
    noise = gumbel(seed, "doc_id", "text") / sharpness
    scores = stored(docs.select("doc_id", "text").select("doc_id", log_weight.alias("log_weight"), noise.alias("noise"))
                    .select("doc_id", "log_weight", (F.col("log_weight") + F.col("noise")).alias("key")))
    k = scores.where(F.col("log_weight") >= reject_below).count()
    return log_weight + noise, kth_largest(scores.select("key"), k), scores

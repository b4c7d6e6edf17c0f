"""Toxic passages by a linear-chain conditional random field.

The field tags each word as offending or not.  Its word labels come from
documents labelled as a whole: words, or word beginnings, that mark the toxic
ones.  Forward-backward marginals then give each word's probability of
offending, from which follow the offending passages and, by a logistic curve
fitted on the same documents, the score of the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.words import slices, split_words, text_bytes

HEADS = (4, 5)  # bytes of the word beginnings that serve as features
LONGEST_CHAIN = 64  # words; a longer sentence is tagged in pieces
_STOPS = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class Chains:
    """Sentences of some texts: features of each word, and where each sentence starts and how long it is."""

    features: list[np.ndarray]
    doc: np.ndarray
    start: np.ndarray
    size: np.ndarray
    bytes: tuple[np.ndarray, np.ndarray]


def read_chains(texts: pa.Array) -> Chains:
    words, heads = split_words(texts, HEADS)
    data, _ = text_bytes(texts)
    count = len(words.start)
    new = np.ones(count, bool)
    new[1:] = (words.doc[1:] != words.doc[:-1]) | _STOPS[data[np.minimum(words.end[:-1], len(data) - 1)]]
    first = np.flatnonzero(new)
    place = np.arange(count) - np.repeat(first, np.diff(np.append(first, count)))
    start = np.flatnonzero(place % LONGEST_CHAIN == 0)
    # A beginning and a whole word of the same bytes are different features.
    features = [words.hash, *(head ^ np.uint64(size) for size, head in zip(HEADS, heads))]
    return Chains(features, words.doc, start, np.diff(np.append(start, count)), (words.start, words.end))


@dataclass
class Tagger:
    """Weights of the known features, transition scores [from, to], and the curve from marginals to a text's score."""

    known: np.ndarray
    weights: np.ndarray
    bias: float = -6.0
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    curve: np.ndarray = field(default_factory=lambda: np.array([-6.0, 0.0, 0.0]))

    def __post_init__(self):
        self.tops = np.zeros(1 << 20, bool)
        self.tops[self.known >> np.uint64(44)] = True

    def places(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words have a known feature, and its number."""
        maybe = np.flatnonzero(self.tops[features >> np.uint64(44)])
        at = np.searchsorted(self.known, features[maybe])
        right = self.known[np.minimum(at, len(self.known) - 1)] == features[maybe] if len(self.known) else np.zeros(0, bool)
        return maybe[right], at[right]

    def emissions(self, chains: Chains) -> np.ndarray:
        """Each word's log odds of offending, before its neighbours count."""
        odds = np.full(len(chains.doc), self.bias)
        for features in chains.features:
            word, at = self.places(features)
            odds[word] += self.weights[at]
        return odds

    def marginals(self, odds: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of offending given its whole sentence, and the expected moves between the tags.

        The two passes run over all sentences at once, a word of each at a time, in log odds of one tag against the other.
        """
        (t00, t01), (t10, t11) = np.exp(self.moves)
        order = np.argsort(-size, kind="stable")
        start, size = start[order], size[order]
        going = [int(np.searchsorted(-size, -k)) for k in range(int(size.max(initial=0)))]  # sentences of more than k words
        before, after = odds.copy(), np.zeros(len(odds))
        for k, n in enumerate(going[1:], 1):
            at = start[:n] + k
            past = np.exp(np.clip(before[at - 1], -50, 50))
            before[at] += np.log((t01 + past * t11) / (t00 + past * t10))
        for k, n in reversed([*enumerate(going[1:], 1)]):
            at = start[:n] + k
            rest = np.exp(np.clip(odds[at] + after[at], -50, 50))
            after[at - 1] = np.log((t10 + rest * t11) / (t00 + rest * t01))
        inner = np.ones(len(odds), bool)
        inner[start] = False
        at = np.flatnonzero(inner)
        past, rest = np.exp(np.clip(before[at - 1], -50, 50)), np.exp(np.clip(odds[at] + after[at], -50, 50))
        pairs = np.stack([np.full(len(at), t00), rest * t01, past * t10, past * rest * t11])
        return _sigmoid(before + after), (pairs / pairs.sum(0)).sum(1).reshape(2, 2)

    def text_features(self, chains: Chains, chance: np.ndarray, texts: int) -> np.ndarray:
        """For each text 1, the log of its expected offending words, and its likeliest one's probability."""
        expected = np.bincount(chains.doc, chance, texts)
        most = np.zeros(texts)
        np.maximum.at(most, chains.doc, chance)
        return np.stack([np.ones(texts), np.log1p(expected), most], 1)

    def tag(self, texts: pa.Array) -> list[dict]:
        """Score of each text and the character ranges of its offending words."""
        chains = read_chains(texts)
        chance, _ = self.marginals(self.emissions(chains), chains.start, chains.size)
        scores = _sigmoid(self.text_features(chains, chance, len(texts)) @ self.curve)
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        data, offsets = text_bytes(texts)
        word = np.flatnonzero(chance > 0.5)
        edges = offsets[chains.doc[word]], chains.bytes[0][word], chains.bytes[1][word]
        # Characters, not bytes, before each edge, counted in one pass over the texts.
        at = np.unique(np.concatenate([[0], *edges]))
        stretches = np.add.reduceat(np.append(data & 0xC0 != 0x80, False), at, dtype=np.int64)
        before = np.cumsum(stretches) - stretches
        text, start, end = (before[np.searchsorted(at, edge)] for edge in edges)
        for k, low, high in zip(word.tolist(), (start - text).tolist(), (end - text).tolist()):
            spans[chains.doc[k]].append({"start": low, "end": high, "chance": float(chance[k])})
        return [{"score": float(score), "spans": found} for score, found in zip(scores, spans)]


def _marks(chains: Chains, toxic: np.ndarray, least: float) -> list[np.ndarray]:
    """For each kind of feature, the values that mark toxic texts.

    Only toxicity must explain where a value occurs: a log-likelihood ratio of
    ``least`` and five times the odds.  Occurrences between the same two words
    count once, so the words of a text that was copied many times do not pass.
    """
    word, odd = chains.features[0], np.uint64(0x9E3779B97F4A7C15)
    between = np.roll(word, 1) * odd + np.roll(word, -1)
    out = []
    for features in chains.features:
        _, once = np.unique((features ^ between) * odd + between, return_index=True)
        values, at = np.unique(features[once], return_inverse=True)
        of = toxic[chains.doc[once]]
        share = of.mean()
        bad, good = np.bincount(at, of), np.bincount(at, ~of)
        ratio = 2 * (bad * np.log(np.maximum(bad, 1e-9) / ((bad + good) * share)) + good * np.log(np.maximum(good, 1e-9) / ((bad + good) * (1 - share))))
        out.append(values[(ratio >= least) & (bad * (1 - share) > 5 * good * share)])
    return out


def _part(chains: Chains, kept: np.ndarray) -> tuple[Chains, np.ndarray]:
    """The sentences numbered ``kept``, and the numbers of their words."""
    size = chains.size[kept]
    start = np.cumsum(size) - size
    words = np.arange(size.sum()) + np.repeat(chains.start[kept] - start, size)
    return Chains([features[words] for features in chains.features], chains.doc[words], start, size, chains.bytes), words


def train(texts: pa.Array, toxic: np.ndarray, *, steps: int = 60, rate: float = 0.5, least: float = 20.0) -> Tagger:
    """Fit a tagger on a sample of labelled texts.

    Without both labels, or words that tell them apart, it finds nothing and scores every text by the share of toxic ones.
    """
    chains, share = read_chains(texts), toxic.mean() if len(toxic) else 0.0
    base = np.array([np.log((share + 1e-3) / (1 - share + 1e-3)), 0.0, 0.0])
    none = Tagger(np.zeros(0, np.uint64), np.zeros(0), curve=base)
    if not 0 < share < 1 or not len(chains.doc):
        return none
    marked = np.logical_or.reduce([np.isin(features, marks) for features, marks in zip(chains.features, _marks(chains, toxic, least))])
    label = marked & toxic[chains.doc]
    if not label.any():
        return none
    known = np.unique(np.concatenate([features[label] for features in chains.features]))
    model = Tagger(known, np.zeros(len(known)))
    # Sentences without a known feature have nothing to teach.
    some = np.zeros(len(label), bool)
    for features in chains.features:
        some[model.places(features)[0]] = True
    part, words = _part(chains, np.flatnonzero(np.logical_or.reduceat(some, chains.start)))
    label = label[words]
    found = [model.places(features) for features in part.features]
    inner = np.ones(len(label), bool)
    inner[part.start] = False
    at = np.flatnonzero(inner)
    moves = np.bincount(2 * label[at - 1] + label[at], minlength=4).reshape(2, 2)
    # Adagrad on the log likelihood of the labels, with a little weight decay.
    squares, bias_square, move_squares = np.full(len(known), 1e-6), 1e-6, np.full((2, 2), 1e-6)
    for _ in range(steps):
        chance, expected = model.marginals(model.emissions(part), part.start, part.size)
        error = label - chance
        slope = sum(np.bincount(place, error[word], len(known)) for word, place in found) - 0.01 * model.weights
        squares += slope**2
        bias_square += error.sum() ** 2
        move_squares += (moves - expected) ** 2
        model.weights += rate * slope / np.sqrt(squares)
        model.bias += rate * error.sum() / np.sqrt(bias_square)
        model.moves += rate * (moves - expected) / np.sqrt(move_squares)
    chance, _ = model.marginals(model.emissions(chains), chains.start, chains.size)
    inputs, curve = model.text_features(chains, chance, len(texts)), base
    for _ in range(25):  # Newton steps of a logistic regression; the penalty keeps it finite where the labels split cleanly
        guess = _sigmoid(inputs @ curve)
        bend = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + 0.1 * np.eye(3)
        curve = curve + np.linalg.solve(bend, inputs.T @ (toxic - guess) - 0.1 * curve)
    model.curve = curve
    return model


def fit(docs: DataFrame, labels: DataFrame, *, max_texts: int = 2500, seed: int = 3) -> Tagger:
    """Fit on ``docs`` (doc_id, text) by ``labels`` (doc_id, toxic: 0 or 1), using at most ``max_texts`` texts of each label.

    They are picked by a hash of their doc_id.  The bound lets the driver hold and fit them.
    """
    known = labels.select("doc_id", "toxic").dropna().distinct()
    order = [F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    picked = known.where("toxic = 1").orderBy(*order).limit(max_texts).union(known.where("toxic = 0").orderBy(*order).limit(max_texts))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    texts = rows["text"].combine_chunks()
    return train(texts, rows["toxic"].to_numpy().astype(bool))


_RESULT = "struct<score: double, spans: array<struct<start: bigint, end: bigint, chance: double>>>"


def toxicity(model: Tagger, text: Column) -> Column:
    """Score (0 to 1) and offending spans of a text column; a null text counts as empty."""

    @F.arrow_udf(_RESULT)
    def tag(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("chance", pa.float64())])))])
        return pa.array([row for part in slices(texts) for row in model.tag(part)], kind)

    return tag(text)

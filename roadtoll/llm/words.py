"""Hashed words of a text column, a batch of Arrow strings at a time.

Words are runs of letters, marks and digits of any script; ASCII and Latin-1
capitals count as small letters.  In scripts written without spaces each
character, with the marks that follow it, is a word.  Texts are handled as the
raw UTF-8 bytes of the batch, so the work is a few NumPy passes over them
instead of a Python call for each word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes hashed together; a word longer than LONGEST bytes is hashed by itself.
PIECE, LONGEST = 1 << 18, 1 << 12

_STEP = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(PIECE + LONGEST, _STEP, np.uint64))
_INVERSES = np.cumprod(np.full(PIECE + LONGEST, pow(_STEP, -1, 1 << 64), np.uint64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _small_letters() -> np.ndarray:
    """Byte to byte: 0 for separators, capitals to small letters, the rest unchanged."""
    table = np.zeros(256, np.uint8)
    for code in range(256):
        if code >= 0x80 or chr(code).isalnum():
            table[code] = ord(chr(code).lower()) if code < 0x80 else code
    return table


_LETTERS = _small_letters()

# What a character is to the words around it: between them, part of one, one by itself, or a part of the one before.
_BETWEEN, _PART, _ALONE, _TAIL = range(4)
# Thai and Lao, Myanmar, Khmer, New Tai Lue and Tai Tham, kana and Bopomofo, ideographs, Yi, more Myanmar and Tai Viet,
# compatibility ideographs, half-width kana, old kana, and the planes of rare ideographs.
_UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x3005, 0x3007), (0x3021, 0x312F),
             (0x31A0, 0x31BF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA000, 0xA4CF), (0xA9E0, 0xA9FF), (0xAA60, 0xAADF),
             (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF))
_JOINERS = (0x00AD, 0x200C, 0x200D)  # invisible inside words


def _roles() -> np.ndarray:
    """Role of each character; those from 0x40000 on have the role of the last entry."""
    kinds = np.array([ord(unicodedata.category(chr(code))[0]) for code in range(0x20000)], np.uint8)
    roles = np.full(0x40001, _PART, np.uint8)
    roles[: len(kinds)][np.isin(kinds, [ord(kind) for kind in "PSZC"])] = _BETWEEN
    roles[[*_JOINERS, 0x40000]] = _PART
    for low, high in _UNSPACED:
        part = roles[low : high + 1]
        part[part == _PART] = _ALONE
        marks = np.flatnonzero(kinds[low : high + 1] == ord("M"))
        part[marks] = _TAIL
    return roles


_ROLES = _roles()


@dataclass
class Words:
    """Words of some documents, in order: byte ranges, hashes, and the number of each one's document."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    doc: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` one after another, and where each text starts (and the last ends)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = 4 << 20) -> Iterator[pa.Array]:
    """``texts`` in runs of at most ``size`` bytes; a longer text is a run of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = text_bytes(texts)[1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield texts.slice(at, to - at)
        at = to


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can pick a bucket."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def _cut_characters(data: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Clear non-ASCII separators in ``letters``; returns the bytes before which a word ends though no separator stands there."""
    cuts = np.zeros(len(data) + 1, bool)
    lead = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[lead] >= 0xE0).astype(np.int64) + (data[lead] >= 0xF0)
    code = data[lead].astype(np.int64) & (0x7F >> size)
    for k in range(1, 4):
        more = size > k
        code[more] = code[more] << 6 | data[lead[more] + k] & 0x3F
    role = _ROLES[np.minimum(code, len(_ROLES) - 1)]
    for k in range(4):
        letters[lead[(role == _BETWEEN) & (size > k)] + k] = 0
    alone, tail = role == _ALONE, role == _TAIL
    cuts[lead[alone]] = True
    cuts[(lead + size)[alone | tail]] = True
    cuts[lead[tail]] = False
    return cuts


def _hash_long(letters: np.ndarray) -> np.uint64:
    """The hash of one word of any length."""
    total = np.zeros(1, np.uint64)
    for low in reversed(range(0, len(letters), PIECE)):
        piece = letters[low : low + PIECE]
        total = total * _POWERS[len(piece) - 1] + (piece * _POWERS[: len(piece)]).sum(dtype=np.uint64)
    return mixed(total * _INVERSES[0])[0]


def split_words(texts: pa.Array, heads: tuple[int, ...] = ()) -> tuple[Words, list[np.ndarray]]:
    """Words of ``texts``; also, for each length in ``heads``, a hash of each word's first so many bytes."""
    data, offsets = text_bytes(texts)
    letters = _LETTERS[data]
    capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    letters[1:][capital] |= 0x20
    edge = np.zeros(len(data) + 2, bool)
    edge[:-1] = _cut_characters(data, letters)
    edge[offsets] = True
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = letters != 0
    start = np.flatnonzero(word[1:-1] & (~word[:-2] | edge[:-2]))
    end = np.flatnonzero(word[1:-1] & (~word[2:] | edge[1:-1])) + 1
    hashes = [np.empty(len(start), np.uint64) for _ in range(1 + len(heads))]
    for low in range(0, len(data), PIECE):
        of = slice(*np.searchsorted(start, (low, low + PIECE)))
        piece = letters[low : low + PIECE + LONGEST]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * _POWERS[: len(piece)], out=sums[1:])
        at, to = start[of] - low, end[of] - low
        for out, longest in zip(hashes, (LONGEST, *heads)):
            out[of] = mixed((sums[np.minimum(to, at + longest)] - sums[at]) * _INVERSES[at])
    for k in np.flatnonzero(end - start > LONGEST):
        hashes[0][k] = _hash_long(letters[start[k] : end[k]])
    doc = np.searchsorted(offsets, start, "right") - 1
    return Words(start, end, hashes[0], doc), hashes[1:]


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` successive words of one document, and the number of each run's first word."""
    count = max(0, len(words.hash) - length + 1)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * np.uint64(_STEP) + words.hash[k : k + count]
    whole = np.flatnonzero(words.doc[:count] == words.doc[length - 1 : length - 1 + count])
    return mixed(total[whole]), whole

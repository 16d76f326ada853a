"""Vectorised hashing of words and word shingles of a whole column of texts.

Words are maximal runs of bytes other than the six ASCII white-space bytes,
with A-Z lower-cased. All functions work on numpy arrays over an Arrow string
column, in pieces of about a megabyte, so their memory does not depend on how
many or how long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PIECE = 1 << 20
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One random value per byte, capital letters sharing those of small ones.
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_BYTE[65:91] = _BYTE[97:123]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def _ranges(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold about a megabyte each, or one text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // _PIECE
    at = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    yield from zip(at[:-1].tolist(), at[1:].tolist())


def slices(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about a megabyte each, or one text."""
    for batch in batches:
        for a, b in _ranges(batch.column(column)):
            yield batch.slice(a, b - a)


def _pieces(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about a megabyte that cut no word."""
    at = 0
    while at < len(data):
        to = min(at + _PIECE, len(data))
        text_end = int(ends[np.searchsorted(ends, to)])
        while to < text_end and not SPACE[data[to]]:
            gap = np.flatnonzero(SPACE[data[to : min(to + 4096, text_end)]])
            to = to + int(gap[0]) if len(gap) else min(to + 4096, text_end)
        yield at, to
        at = to


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _STEP, dtype=np.uint64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word; words of text i are ``hashes[at[i]:at[i + 1]]``."""
    data, ends = text_bytes(texts)
    power = _powers(64)
    hashes, begins = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b in _pieces(data, ends):
        piece = data[a:b]
        in_word = ~SPACE[piece]
        follows = np.zeros(b - a, dtype=bool)
        follows[1:] = in_word[:-1]
        cuts = ends[np.searchsorted(ends, a) : np.searchsorted(ends, b)] - a
        follows[cuts] = False
        starts = np.flatnonzero(in_word & ~follows)
        if not len(starts):
            continue
        where = np.flatnonzero(in_word)
        first = np.searchsorted(where, starts)
        lengths = np.diff(np.append(first, len(where)))
        if lengths.max() > len(power):
            power = _powers(int(lengths.max()))
        place = np.arange(len(where)) - np.repeat(first, lengths)
        sums = np.add.reduceat(_BYTE[piece[where]] * power[place], first)
        hashes.append(mix(sums))
        begins.append(starts + a)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), ends)


def shingle_hashes(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``words`` words; a shorter text with words has one run, all of it."""
    hashes, at = word_hashes(texts)
    count = np.diff(at)
    runs = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    out_at = np.concatenate([[0], np.cumsum(runs)])
    begin = np.arange(out_at[-1]) - np.repeat(out_at[:-1] - at[:-1], runs)
    short = np.repeat(np.where(count < words, count, words), runs)
    total = short.astype(np.uint64)
    for k in range(words):
        held = k < short
        total = total * _STEP + np.where(held, hashes[np.minimum(begin + k, len(hashes) - 1)], np.uint64(0)) if len(hashes) else total
    return mix(total), out_at


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    sets = []
    for first, last in _ranges(texts):
        hashes, at = shingle_hashes(texts.slice(first, last - first), words)
        for a, b in zip(at[:-1], at[1:]):
            one = np.sort(hashes[a:b])
            sets.append(one[np.append(True, one[1:] != one[:-1])] if b > a else one)
    return sets

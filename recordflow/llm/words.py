"""Whole texts as 64-bit word hashes, computed per Arrow batch with numpy.

A word is a run of bytes other than space, tab, LF, VT, FF and CR. Its hash is a
polynomial of its bytes, read from running sums over the text, so one pass serves all
words and no Python string is made for any of them. Texts are worked on in small blocks,
cut between words, that fit the processor's cache.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_WORD = 1 << 64

#: Bytes between words, and between words of letters only (other than ASCII counts as letters).
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_LETTERS = np.ones(256, dtype=bool)
NOT_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % _WORD, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_TABLES: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if "up" not in _TABLES or len(_TABLES["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        _TABLES["up"] = _powers(_BASE, size)
        _TABLES["down"] = _powers(pow(_BASE, -1, _WORD), size)
    return _TABLES["up"], _TABLES["down"]


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets): all texts end to end in UTF-8, a null as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    return raw, at - at[0]


def blocks(raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into blocks that end between words or between texts."""
    start, total = 0, len(raw)
    while start < total:
        end = min(start + BLOCK_BYTES, total)
        while end < total and not SPACE[raw[end]]:
            gaps = np.flatnonzero(SPACE[raw[end:end + BLOCK_BYTES]])
            end += int(gaps[0]) if len(gaps) else min(BLOCK_BYTES, total - end)
        nearest = offsets[np.searchsorted(offsets, start + BLOCK_BYTES, side="left") - 1]
        if nearest > start:
            end = min(end, int(nearest))
        yield start, end
        start = end


def word_spans(raw: np.ndarray, breaks: np.ndarray,
               between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; ``breaks`` are positions where a text begins."""
    inside = ~between[raw]
    fresh = np.ones(len(raw) + 1, dtype=bool)
    fresh[1:-1] = ~inside[:-1]
    fresh[breaks] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    last = fresh[1:].copy()
    last[:-1] |= ~inside[1:]
    return starts, np.flatnonzero(inside & last) + 1


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               lower: bool = False) -> np.ndarray:
    """One hash per span of bytes; ``lower`` takes A-Z as a-z."""
    up, down = _tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((_BYTE_LOWER if lower else _BYTE)[raw] * up[:len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def hashed_words(texts: pa.Array | pa.ChunkedArray,
                 lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the word hashes of all texts in order; text i has those from
    ``first[i]`` up to ``first[i + 1]``."""
    raw, offsets = text_bytes(texts)
    found, starts_at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for start, end in blocks(raw, offsets):
        block = raw[start:end]
        i, j = np.searchsorted(offsets, [start, end])
        starts, ends = word_spans(block, offsets[i:j] - start)
        found.append(hash_spans(block, starts, ends, lower))
        starts_at.append(starts + start)
    return np.concatenate(found), np.searchsorted(np.concatenate(starts_at), offsets)


def rolling_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes of every run of ``size`` words, from one running sum."""
    up, down = _tables(len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[:len(words)], out=sums[1:])
    runs = max(0, len(words) - size + 1)
    return mix((sums[size:] - sums[:runs]) * down[:runs] + np.uint64(size))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words of one text, repeats included. With fewer
    words the whole sequence is one shingle; without words there is none."""
    return rolling_hashes(words, min(size, len(words))) if len(words) else words


def lowest_in_windows(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest value in every run of ``size`` values."""
    runs, width = len(values) - size + 1, 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:runs], values[size - width:size - width + runs])

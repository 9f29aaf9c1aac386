"""Words of a batch of texts as numpy arrays: positions, 64-bit hashes and word windows.

A word is a run of bytes other than the space and the control characters 9 to 13. All
functions work on whole Arrow batches at once, so no Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20      # text handled at once; bounds a worker's arrays
_HASH_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SAME = np.arange(256, dtype=np.uint8)

# Scripts written without spaces between words: Thai to Burmese, Khmer, kana and Chinese characters.
UNSPACED = ((0x0E00, 0x1080), (0x1780, 0x1800), (0x3000, 0xA000), (0xF900, 0xFB00), (0xFF00, 0xFFC0), (0x20000, 0x40000))
_UNSPACED_START = np.zeros(1 << 16, bool)      # by a character's first two bytes
for _low, _high in UNSPACED:
    for _c in range(_low, _high, 64):
        _UNSPACED_START[int.from_bytes(chr(_c).encode()[:2], "big")] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; different inputs give different outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of ``mix``."""
    x = (x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))) * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = (x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))) * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


@cache
def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


@cache
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_ODD, _HASH_BYTES + 1), _powers(pow(_ODD, -1, 1 << 64), _HASH_BYTES + 1)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray = SAME) -> np.ndarray:
    """A 64-bit hash of each span of ``data``; spans come in order of their start.

    ``fold`` maps bytes before hashing, for example to lower case.
    """
    out = np.empty(len(start), np.uint64)
    codes = _byte_codes()[fold]
    i = 0
    while i < len(start):
        low = int(start[i])
        j = max(i + 1, int(np.searchsorted(start, low + _HASH_BYTES // 2)))
        high = int(end[i:j].max())
        up, down = _usual_powers() if high - low <= _HASH_BYTES else (
            _powers(_ODD, high - low + 1), _powers(pow(_ODD, -1, 1 << 64), high - low + 1))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * up[:high - low], out=sums[1:])
        a, b = start[i:j] - low, end[i:j] - low
        out[i:j] = mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
        i = j
    return out


class Sequences:
    """Hashes of runs inside a long row of hashes, with or without one of their members."""

    def __init__(self, hashes: np.ndarray):
        size = len(hashes) + 1
        self.up, self.down = _powers(_ODD, size), _powers(pow(_ODD, -1, 1 << 64), size)
        self.sums = np.zeros(size, np.uint64)
        np.cumsum(hashes * self.up[:-1], out=self.sums[1:])

    def whole(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The hash of members ``first`` up to but not including ``last``."""
        return mix((self.sums[last] - self.sums[first]) * self.down[first] + (last - first).astype(np.uint64))

    def without(self, first: np.ndarray, last: np.ndarray, one: np.ndarray) -> np.ndarray:
        """What ``whole`` gives for the run once member ``one`` is deleted from it."""
        left = (self.sums[one] - self.sums[first]) * self.down[first]
        right = (self.sums[last] - self.sums[one + 1]) * self.down[first] * self.down[1]
        return mix(left + right + (last - first - 1).astype(np.uint64))


class Texts:
    """The texts of an Arrow string array (null: empty) and the spans inside them."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        self.offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        low = int(self.offsets[0])
        size = int(self.offsets[-1]) - low
        self.data = np.frombuffer(data, np.uint8, size, low) if size else np.empty(0, np.uint8)
        self.offsets = self.offsets - low
        self.n = len(texts)

    def spans(self, inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each longest run of bytes that ``inside`` marks."""
        here = inside[self.data]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(here))]
        first, last = here.copy(), here.copy()
        first[1:] &= ~here[:-1]
        last[:-1] &= ~here[1:]
        first[edges], last[edges - 1] = here[edges], here[edges - 1]
        start = np.flatnonzero(first)
        return start, np.flatnonzero(last) + 1, np.searchsorted(self.offsets, start, "right") - 1

    def units(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """As ``spans``, but each character of a script without spaces stands alone; marks these."""
        start, end, text = self.spans()
        data = self.data
        at = np.flatnonzero(_UNSPACED_START[data[:-1].astype(np.uint16) << 8 | data[1:]]) if len(data) else start
        if not len(at):
            return start, end, text, np.zeros(len(start), bool)
        cut = np.zeros(len(data) + 1, bool)
        cut[at] = cut[np.minimum(at + 3 + (data[at] >= 0xF0), len(data))] = True
        inside = NOT_SPACE[data]
        cut[1:-1] &= inside[:-1] & inside[1:]
        cut[[0, -1]] = cut[start] = False
        inner = np.flatnonzero(cut)
        start, end = np.sort(np.append(start, inner)), np.sort(np.append(end, inner))
        alone = np.zeros(len(data), bool)
        alone[at] = True
        return start, end, np.searchsorted(self.offsets, start, "right") - 1, alone[start]

    def count(self, mark: np.ndarray) -> np.ndarray:
        """For each text, how many of the marked bytes of ``data`` it holds."""
        out = np.zeros(self.n, np.int64)
        full = np.flatnonzero(np.diff(self.offsets))
        if len(full):
            out[full] = np.add.reduceat(mark, self.offsets[full], dtype=np.int64)
        return out


def windows(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word's index of every window of ``n`` words within one text."""
    if len(hashes) < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    size = len(hashes) - n + 1
    out = hashes[:size].copy()
    for k in range(1, n):
        out = mix(out * np.uint64(_ODD) + hashes[k:k + size])
    at = np.flatnonzero(text[:size] == text[n - 1:])
    return out[at], at


def places(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``keys`` are in the short sorted array ``known``, and where there."""
    if not len(known):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    short = np.zeros(1 << 16, bool)     # most keys are ruled out by their low bits
    short[(known & np.uint64(0xFFFF)).astype(np.int64)] = True
    maybe = np.flatnonzero(short[(keys & np.uint64(0xFFFF)).astype(np.int64)])
    at = np.minimum(np.searchsorted(known, keys[maybe]), len(known) - 1)
    found = known[at] == keys[maybe]
    return maybe[found], at[found]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks the values that occur twice or more."""
    ordered = np.sort(keys)
    out = np.zeros(len(keys), bool)
    out[places(keys, np.unique(ordered[1:][ordered[1:] == ordered[:-1]]))[0]] = True
    return out


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer text.

    Memory that Arrow no longer needs goes back to the machine after every batch, since a
    worker lives on, idle or not, beside those of the next tasks.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
        del batch
        pa.default_memory_pool().release_unused()

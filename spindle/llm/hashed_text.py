"""Words of Arrow text columns as 64-bit hashes, computed for many texts at once.

Most operators of this package compare texts by their words. Splitting every
text into Python strings would cost far more than the operators themselves,
so a batch's UTF-8 bytes are hashed in one vectorised pass: the hash of any
byte range is the difference of two prefix sums of a polynomial (modulo 2^64).
Different words get equal hashes with a chance of about 2^-64 per pair.

Words are runs of bytes other than ASCII white space (0x20, 0x09-0x0D), with
A-Z lower-cased unless asked otherwise. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed in one pass; a longer text is a pass of its own.
CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2^64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64); equal values stay equal."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@cache
def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_powers: list[np.ndarray] = []


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for positions 0 to ``size``."""
    if not _powers or len(_powers[0]) <= size:
        _powers.clear()
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(max(size, CHUNK_BYTES) + 1, base, np.uint64)
            factors[0] = 1
            _powers.append(np.cumprod(factors))
    return _powers[0], _powers[1]


@dataclass
class HashedWords:
    """The words of rows ``first`` to ``last`` (exclusive) of a batch.

    ``hashes`` holds one value per word in text order; row ``first + i`` owns
    the words from ``bounds[i]`` to ``bounds[i + 1]``. ``starts`` and ``ends``
    are byte positions inside ``data``, the chunk's bytes.
    """

    first: int
    last: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray
    _sums: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word, counted from ``first``."""
        return np.repeat(np.arange(self.last - self.first), np.diff(self.bounds))

    def prefix_hashes(self, size: int) -> np.ndarray:
        """Hashes of each word's first ``size`` bytes (of the whole word if it is shorter)."""
        return _range_hashes(self._sums, self.starts, np.minimum(self.starts + size, self.ends))


def _range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    _, inverse = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's UTF-8 bytes and each row's bounds in them; nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), bounds


def chunk_rows(bounds: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Split rows into runs of at most ``limit`` bytes, or of one longer row."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def hashed_words(column: pa.Array, lower: bool = True, limit: int = CHUNK_BYTES) -> Iterator[HashedWords]:
    """Hash a text column's words, chunk by chunk, covering every row in order."""
    data, bounds = text_buffers(column)
    codes = _byte_codes(lower)
    for first, last in chunk_rows(bounds, limit):
        chunk = data[bounds[first] : bounds[last]]
        texts = (bounds[first : last + 1] - bounds[first]).astype(np.int64)
        inside = np.zeros(len(chunk) + 2, bool)
        np.logical_not(_SPACE[chunk], out=inside[1:-1])
        begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        # A text's first byte starts a word even when the previous text ended without white space.
        edges = texts[1:-1]
        edges = edges[inside[edges + 1] & inside[edges]]
        begins[edges] = True
        stops[edges] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        powers, _ = _power_tables(len(chunk) + 1)
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(codes[chunk] * powers[: len(chunk)], out=sums[1:])
        yield HashedWords(
            first, last, np.searchsorted(starts, texts), _range_hashes(sums, starts, ends), starts, ends, chunk, texts, sums
        )


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; with fewer words, of the whole sequence."""
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for place in range(size):
        total *= np.uint64(_BASE)
        total += words[place : place + len(total)]
    return mix(total + np.uint64(size))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingle hashes of one text, ascending."""
    found = np.sort(shingle_hashes(words, size))
    return found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found

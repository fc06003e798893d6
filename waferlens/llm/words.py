"""Split and hash the words of a whole Arrow batch at once, with NumPy.

Texts stay UTF-8 bytes: a separator is always an ASCII byte, so a byte table
tells words from separators, and no text is decoded. A word's 64-bit hash is a
polynomial over its bytes, read off one running sum for the whole batch; the
hash of a run of words comes from a second running sum in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled together up to this many bytes; a longer text is handled alone, whole.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """The finishing steps of the splitmix64 generator: spread every input bit over the word."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base ** i`` for i below ``n``, modulo 2**64; kept for the next batch."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


class RunningHash:
    """Hashes of any stretch of a value sequence, each in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _powers_of(_BASE, len(values)), out=self._sums[1:])
        self._shift = _powers_of(_INVERSE, len(values) + 1)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._shift[start] + (end - start).astype(np.uint64))


def byte_set(*spans: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, set for the bytes in the given inclusive spans."""
    table = np.zeros(256, dtype=bool)
    for low, high in spans:
        table[low:high + 1] = True
    return table


#: Words end at blanks: space, tab, line feed, vertical tab, form feed, carriage return.
NOT_BLANK = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
WORD_CHARACTERS = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _EXACT.copy()
_FOLDED[0x41:0x5B] = _EXACT[0x61:0x7B]


@dataclass
class Words:
    """The words of consecutive texts; those of text ``i`` are ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bytes: RunningHash

    @property
    def row(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each text in them. Null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.empty(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split_words(column: pa.Array, inside: np.ndarray = NOT_BLANK, fold_case: bool = False) -> Words:
    """Split every text into its runs of ``inside`` bytes; ``fold_case`` hashes A-Z as a-z."""
    data, offsets = utf8(column)
    n = len(data)
    flag = np.zeros(n + 1, dtype=bool)
    flag[:n] = inside[data]
    breaks = offsets[1:-1]
    start, end = flag.copy(), np.zeros(n + 1, dtype=bool)
    start[1:] &= ~flag[:-1]
    start[breaks] = flag[breaks]
    end[1:] = flag[:-1] & ~flag[1:]
    inner = breaks[(breaks > 0)]
    end[inner] = flag[inner - 1]
    start, end = np.flatnonzero(start), np.flatnonzero(end)
    running = RunningHash((_FOLDED if fold_case else _EXACT)[data])
    return Words(data, np.searchsorted(start, offsets), start, end, running.between(start, end), running)


def text_slices(batch: pa.RecordBatch, column: str | int = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most`` bytes of text; no text is cut."""
    _, offsets = utf8(batch.column(column))
    at = 0
    while at < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1
        end = max(end, at + 1)
        yield batch.slice(at, end - at)
        at = end


def find_sorted(values: np.ndarray, sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``values`` occur in ``sorted_values``: indexes of both. A small bit table skips most of the others."""
    low = values.dtype.type(0xFFFFF)
    table = np.zeros(1 << 20, dtype=bool)
    table[sorted_values & low] = True
    at = np.flatnonzero(table[values & low])
    place = np.searchsorted(sorted_values, values[at])
    right = sorted_values[np.minimum(place, len(sorted_values) - 1)] == values[at] if len(sorted_values) else place < 0
    return at[right], place[right]


def sliding(values: np.ndarray, width: int, of: np.ufunc) -> np.ndarray:
    """``of`` (minimum or maximum) over each ``width`` consecutive values, by doubling."""
    out, have = values, 1
    while have * 2 <= width:
        out = of(out[:-have], out[have:]) if len(out) > have else out[:0]
        have *= 2
    rest = width - have
    return (of(out[:-rest], out[rest:]) if len(out) > rest else out[:0]) if rest else out

"""Words and word hashes of many texts at once, straight from Arrow buffers.

Works on the UTF-8 bytes of a batch with NumPy, so no Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; a longer text is handled by itself.
CHUNK = 1 << 20

#: The white space of ASCII: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_seeds = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
#: A number for each byte; capital letters of ASCII have those of small ones, white space has 0.
BYTE_CODES = np.where(SPACE, np.uint64(0), _seeds)
BYTE_CODES[65:91] = BYTE_CODES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)

#: ASCII other than letters and digits, and byte codes under which these bytes count as nothing.
PUNCTUATION = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
LETTER_CODES = np.where(PUNCTUATION, np.uint64(0), BYTE_CODES)
#: Accented capitals of Latin differ from small letters by 32 in the second byte.
LETTER_CODES[0x80:0xA0] = LETTER_CODES[0xA0:0xC0]


@dataclass
class Texts:
    """Some rows of a batch: their bytes one after the other, and where each row's bytes start."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it


def release_memory() -> None:
    """Gives freed memory back to the system.

    Spark's Python workers live on from task to task. Without this, each would keep about as much as its largest task took.
    """
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def texts_of(column: pa.Array, chunk: int = CHUNK) -> Iterator[Texts]:
    """The texts of an Arrow string column in order, about ``chunk`` bytes at a time; null is empty."""
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + chunk, "right")) - 1
        last = min(max(last, row + 1), len(column))
        yield Texts(row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number, modulo 2**64."""
    factors = np.full(max(n, 1), _BASE)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def word_bounds(texts: Texts, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in ``data``, and the number of the first word of each text (and the total)."""
    inside = ~separators[texts.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    begins[at] = inside[at]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[at[1:] - 1] = inside[at[1:] - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, texts.offsets)


def word_hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of each word; ``codes`` says which bytes count as the same, and 0 as none."""
    if not len(starts):
        return np.empty(0, np.uint64)
    first = starts[0]
    lengths = np.diff(starts, append=len(texts.data))
    place = np.arange(first, len(texts.data)) - np.repeat(starts, lengths)
    values = codes[texts.data[first:]]
    values *= powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, starts - first) + (ends - starts).astype(np.uint64))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words; one for each start at which so many words follow."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    total = words[: len(words) - size + 1].copy()
    for ahead in range(1, size):
        total *= _BASE
        total += words[ahead : len(words) - size + 1 + ahead]
    return mix(total)

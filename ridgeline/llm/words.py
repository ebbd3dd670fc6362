"""Words and shingles of whole Arrow text columns as 64-bit codes, without Python strings.

A text column arrives as one byte buffer with offsets.  Words are found and
hashed with array operations over the buffer, block by block, so the cost per
byte is a few machine instructions and the memory is bounded by the block (or
by the longest single text, which is never cut).
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Letters, digits and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

#: Letters a-z and every byte of a non-ASCII character.
LETTERS = ALPHANUMERIC.copy()
LETTERS[48:58] = False

#: Everything but blanks and the control characters 9 to 13.
NON_BLANK = np.ones(256, dtype=bool)
NON_BLANK[[9, 10, 11, 12, 13, 32]] = False

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** i modulo 2**64 for i below ``size``; kept for the next block."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES), base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if size <= 2 * BLOCK_BYTES:
            _powers[base] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_code(word: str | bytes) -> int:
    """The code that ``split_words`` gives this (lower-case) word."""
    raw = np.frombuffer(word.encode() if isinstance(word, str) else word, dtype=np.uint8)
    return int(mix((_BYTE_CODES[raw] * _power_table(_BASE, len(raw))[:len(raw)]).sum(dtype=np.uint64, keepdims=True))[0])


@dataclass
class Words:
    """The words of a run of texts: codes, byte ranges in ``data``, and where each text's words begin."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For each word the row of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    return np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8), offsets


def give_back() -> None:
    """Return freed memory to the system; workers wait for their next task, and each would go on holding it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def row_blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges whose texts together hold at most ``size`` bytes, or one longer text.

    Memory that the blocks took is given back after the last one.
    """
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, min(last, rows)
        first = last
    give_back()


def split_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, prefix: int | None = None) -> Words:
    """Words of the texts at ``offsets``: runs of bytes of ``kind`` after lower-casing A-Z.

    With ``prefix`` the codes are those of each word's first bytes.
    """
    begin, end = int(offsets[0]), int(offsets[-1])
    low = _LOWER[data[begin:end]]
    local = offsets - begin
    rows = len(offsets) - 1
    if not len(low):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(rows + 1, np.int64), low)
    inside = kind[low]
    edge = local[:-1][np.diff(local) > 0]
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    before[edge] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    after[edge[1:] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    sums = np.empty(len(low) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_CODES[low] * _power_table(_BASE, len(low))[:len(low)], out=sums[1:])
    upto = ends if prefix is None else np.minimum(ends, starts + prefix)
    codes = mix((sums[upto] - sums[starts]) * _power_table(_INVERSE, len(low))[starts])
    return Words(codes, starts, ends, np.searchsorted(starts, local), low)


def shingle_codes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of every run of ``size`` words, and where each text's runs begin.

    A text of fewer words has its whole word sequence as its only run; a text
    without words has none.
    """
    counts = words.counts()
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.zeros(len(runs) + 1, dtype=np.int64)
    np.cumsum(runs, out=bounds[1:])
    first = np.repeat(words.bounds[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    padded = np.concatenate([words.codes, np.zeros(size, np.uint64)])
    step = _power_table(_INVERSE, size + 1)
    total = np.zeros(len(first), dtype=np.uint64)
    for j in range(size):
        total += padded[first + j] * step[j + 1]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = words.codes[words.bounds[row]:words.bounds[row + 1]]
        total[bounds[row]] = (own * step[1:len(own) + 1]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(total), bounds

"""Hashing of whole text columns with NumPy, one Arrow batch at a time.

Texts are handled as UTF-8 bytes.  A batch is cut into slices of whole texts of
about ``SLICE_BYTES``, so memory follows the slice (or one very long text), not
the batch.  Hashes are 64-bit polynomials with a final mix; equal sequences
always get equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 17  # the arrays of a slice stay in a processor's cache
#: Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_POSITION_BITS = np.uint64(31)  # a text holds less than 2**31 bytes


class Slice(NamedTuple):
    """Whole texts of a batch: rows ``first`` to ``first + len(offsets) - 1``, their bytes and bounds."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Hash, first byte and end of every word, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The column's texts in slices of about ``limit`` bytes; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Slice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    forward, back = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    forward[0] = back[0] = 1
    return np.cumprod(forward), np.cumprod(back)


class Spans:
    """Hashes of any spans of one token sequence, each in constant time."""

    def __init__(self, tokens: np.ndarray):
        size = 1 << max(20, len(tokens).bit_length())
        forward, self._back = _powers(size)
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum((tokens.astype(np.uint64) + np.uint64(1)) * forward[: len(tokens)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every span of ``length`` tokens."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * self._back[:n])


def words(part: Slice, lower: bool = False) -> Words:
    """Every word of the slice; words never cross texts.  ``lower`` folds A-Z first."""
    data = part.data
    if lower:
        data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    table = np.ones(256, bool)
    table[list(SPACES)] = False
    inside = table[data]
    begins, last = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    bounds = part.offsets[(part.offsets > 0) & (part.offsets < len(data))]
    begins[bounds] = inside[bounds]
    last[bounds - 1] = inside[bounds - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(last) + 1
    return Words(Spans(data).hashes(starts, ends), starts, ends, np.searchsorted(starts, part.offsets))


class Anchors(NamedTuple):
    """Runs of windows that share an anchor: its hash, first and last window start, text row, and the anchor's place."""

    hashes: np.ndarray
    first: np.ndarray
    last: np.ndarray
    rows: np.ndarray
    places: np.ndarray


def anchors(spans: Spans, offsets: np.ndarray, window: int, block: int) -> Anchors:
    """Assign every window of ``window`` tokens to one block of ``block`` tokens inside it.

    The block with the smallest hash is chosen, the leftmost of equals, so equal
    windows have equal anchors wherever they stand.  Neighbouring windows mostly
    share theirs, which leaves one run for about (window - block) / 2 windows.
    """
    grams = spans.windows(block)
    starts = np.arange(max(0, len(grams) - (window - block)), dtype=np.int64)
    rows = np.searchsorted(offsets, starts, "right") - 1
    best = (grams >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width < window - block + 1:  # the minimum over ever wider stretches
        step = min(width, window - block + 1 - width)
        best = np.minimum(best[: len(best) - step], best[step:])
        width += step
    whole = starts + window <= offsets[rows + 1]
    starts, rows = starts[whole], rows[whole]
    owners = (best[starts] & np.uint64((1 << 31) - 1)).astype(np.int64)
    edge = np.flatnonzero(np.r_[True, (owners[1:] != owners[:-1]) | (rows[1:] != rows[:-1])]) if len(starts) else np.zeros(0, np.int64)
    ends = np.r_[edge[1:], len(starts)][: len(edge)] - 1
    return Anchors(grams[owners[edge]], starts[edge], starts[ends], rows[edge], owners[edge])


def listed(rows: np.ndarray, keys: np.ndarray, lists: pa.Array, first: int, count: int) -> np.ndarray:
    """For each (text row of the slice, key): is the key in that row's list?"""
    part = lists.slice(first, count)
    lengths = np.asarray(part.value_lengths().fill_null(0))
    values = np.asarray(part.flatten().cast(pa.int64()))
    values = values.view(np.uint64)

    def own(row: np.ndarray, key: np.ndarray) -> np.ndarray:
        return key ^ mix(row.astype(np.uint64) + np.uint64(1))

    wanted, sought = own(np.repeat(np.arange(count), lengths), values), own(rows, keys)
    table = np.zeros(1 << max(10, (8 * len(wanted)).bit_length()), bool)  # sorts out most keys without a search
    low = np.uint64(len(table) - 1)
    table[wanted & low] = True
    found = table[sought & low]
    found[found] = np.isin(sought[found], wanted)
    return found


def stretched(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All places from each ``first`` to its ``last``, both included, one run after another."""
    sizes = last - first + 1
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum(), dtype=np.int64) + np.repeat(first - before, sizes)


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any span from starts to ends."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0

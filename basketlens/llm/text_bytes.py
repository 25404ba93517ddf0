"""Words, lines and their hashes for whole Arrow text columns.

Scanning a corpus word by word in Python costs about a microsecond a word.
These helpers work on the UTF-8 bytes of many documents at once with numpy, so
the cost is a few nanoseconds a byte, and a hash of any span of bytes comes
from one running sum.  White space is the six ASCII characters tab to carriage
return and blank; A to Z count as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document is a run of its own.
RUN_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_FOLD = np.arange(256)
_FOLD[65:91] += 32
#: A random 64-bit value for each byte, the same for both cases of a letter.
_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)[_FOLD]
_powers: dict[str, np.ndarray] = {}


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each row; null is an empty text."""
    texts = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of about ``run_bytes`` together: first row, bytes, and offsets from 0."""
    data, offsets = column_bytes(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        end = min(n, max(row + 1, int(np.searchsorted(offsets, offsets[row] + run_bytes, "right")) - 1))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        size = max(n, 2 * RUN_BYTES)
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        back = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        back[0] = 1
        _powers.update(up=np.multiply.accumulate(steps), down=np.multiply.accumulate(back))
    return _powers["up"], _powers["down"]


class SpanHashes:
    """64-bit hashes of any spans of ``data``, equal for equal bytes up to letter case."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers_to(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * up[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of each run of bytes without white space; none spans two rows."""
    n = len(data)
    solid = ~SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.empty(n, bool)
    before[:1] = True
    before[1:] = ~solid[:-1]
    after = np.empty(n, bool)
    after[-1:] = True
    after[:-1] = ~solid[1:]
    starts = np.flatnonzero(solid & (before | edge[:-1]))
    ends = np.flatnonzero(solid & (after | edge[1:])) + 1
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of each line, in order; an empty text is one empty line."""
    breaks = np.flatnonzero(data == 10)
    rows = np.searchsorted(offsets, breaks, "right") - 1
    wide = np.int64(1) << 40
    every = np.arange(len(offsets) - 1)
    first = np.sort(np.concatenate([every * wide + offsets[:-1], rows * wide + breaks + 1]))
    last = np.sort(np.concatenate([every * wide + offsets[1:], rows * wide + breaks]))
    return first >> 40, first & (wide - 1), last & (wide - 1)


def strip(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Narrow spans to their first and last byte that is no white space (empty spans stay empty)."""
    solid = np.flatnonzero(~SPACE[data])
    first = np.searchsorted(solid, starts)
    last = np.searchsorted(solid, ends)
    some = first < last
    new_starts, new_ends = starts.copy(), starts.copy()
    new_starts[some] = solid[first[some]]
    new_ends[some] = solid[last[some] - 1] + 1
    return new_starts, new_ends


def code_points(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Characters in each span."""
    count = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=count[1:])
    return count[ends] - count[starts]

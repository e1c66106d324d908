"""Hashes of words, lines and shingles, computed on whole Arrow text columns.

A *run* is a maximal stretch of bytes that a table of byte values marks as
inside.  Runs never cross rows.  UTF-8 keeps every non-ASCII character free of
ASCII bytes, so runs separated by ASCII characters can be found byte-wise.
Hashes are 64-bit and depend on the run's bytes alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4 << 20
_STRETCH = 1 << 20
_RADIX = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(inside: str | None = None, outside: str | None = None, fold_case: bool = True) -> np.ndarray:
    """A value per byte: zero outside runs, a random odd number inside.

    ``inside`` or ``outside`` lists the ASCII characters of that kind; bytes of
    non-ASCII characters are inside.  ``fold_case`` gives A-Z the values of a-z.
    """
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    for code in range(128):
        if (inside is not None and chr(code) not in inside) or (outside and chr(code) in outside):
            values[code] = 0
    return values


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into ``(first row, last row + 1, bytes, bounds)``.

    Row ``first + i`` holds ``bytes[bounds[i]:bounds[i + 1]]``.  A piece has at
    most ``limit`` bytes unless one row alone is longer.  Nulls are empty.
    """
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset :][: len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _power_table(radix: int, size: int) -> np.ndarray:
    table = _powers.get(radix)
    if table is None or len(table) < size:
        table = np.full(max(size, _STRETCH), radix, np.uint64)
        table[0] = 1
        table = _powers[radix] = np.multiply.accumulate(table)
    return table


def runs(data: np.ndarray, bounds: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every run in a piece."""
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + _STRETCH, len(data))
        reach = _STRETCH
        while end < len(data):  # stop behind a separator, so that no run is cut
            gap = np.flatnonzero(values[data[max(at, end - 4096) : end]] == 0)
            if len(gap):
                end = max(at, end - 4096) + int(gap[-1]) + 1
                break
            reach = 4096 if reach == _STRETCH else reach * 2
            end = min(end + reach, len(data))
        inner = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end)] - at
        h, s = _runs(data[at:end], inner, values)
        hashes.append(h)
        starts.append(s + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def _runs(data: np.ndarray, row_starts: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    value = values[data]
    inside = value != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[row_starts] = inside[row_starts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    value *= _power_table(_RADIX, len(data))[: len(data)]
    back = _power_table(pow(_RADIX, -1, 1 << 64), len(data))[starts]
    return mix(np.add.reduceat(value, starts) * back), starts


def row_ranges(starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Index of the first run of each row, and the number of runs at the end."""
    return np.searchsorted(starts, bounds)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive runs, rows not regarded."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_RADIX) + hashes[k : k + n]
    return mix(out)


def shingle_sets(
    column: pa.Array, size: int, values: np.ndarray, weigh: Callable[[np.ndarray], np.ndarray] | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """The sorted distinct shingles of ``size`` words of every row, and their weights.

    A row of fewer words, but not none, is one shingle of all its words.
    ``weigh`` gives each word hash an integer; a shingle weighs the sum of its
    words.  Without it there are no weights.
    """
    for first, last, data, bounds in pieces(column):
        words, starts = runs(data, bounds, values)
        ranges = row_ranges(starts, bounds)
        shingles = windows(words, size)
        sums = np.r_[0, np.cumsum(weigh(words))] if weigh else None
        for low, high in zip(ranges[:-1].tolist(), ranges[1:].tolist(), strict=True):
            width = min(size, high - low)
            if not width:
                yield np.empty(0, np.uint64), None if sums is None else np.empty(0, np.int64)
                continue
            found = shingles[low : high - size + 1] if width == size else windows(words[low:high], width)
            weights = None
            if sums is None:
                found = np.sort(found)
            else:
                order = np.argsort(found)
                found = found[order]
                weights = (sums[low + width : high + 1] - sums[low : high - width + 1])[order]
            fresh = np.ones(len(found), bool)
            fresh[1:] = found[1:] != found[:-1]
            yield found[fresh], None if weights is None else weights[fresh]

"""Vectorised word hashing over Arrow text columns.

Words are maximal runs of characters other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z. A column of millions of words is hashed with a few NumPy passes
over the UTF-8 bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLANKS = b" \t\n\x0b\x0c\r"
_SEGMENT = 1 << 20  # bytes hashed at once; bounds the working memory, never the result
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_is_word = np.ones(256, dtype=bool)
_is_word[list(BLANKS)] = False
_code = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_code[ord("A"):ord("Z") + 1] = _code[ord("a"):ord("z") + 1]


def _powers(base: np.uint64) -> np.ndarray:
    steps = np.full(_SEGMENT + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_tables: dict[str, np.ndarray] = {}


def _table(name: str, base: np.uint64) -> np.ndarray:
    if name not in _tables:
        _tables[name] = _powers(base)
    return _tables[name]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the row boundaries in them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def row_runs(bounds: np.ndarray, size: int = 8 << 20) -> Iterator[tuple[int, int]]:
    """(first row, end row) of runs of whole rows with about ``size`` bytes; a longer row is a run of its own."""
    at = 0
    while at < len(bounds) - 1:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
        yield at, end
        at = end


def gather(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions begin[i] .. begin[i] + length[i] - 1 of every i, one run after the other."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + length, length)


def word_spans(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray = _is_word) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and the index of the first word of each row (one more at the end).

    ``in_word`` tells for each byte whether words hold it.
    """
    inside = in_word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands."""
    out = np.empty(len(starts), np.uint64)
    up, down = _table("up", _BASE), _table("down", _INVERSE)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = int(np.searchsorted(ends, at + _SEGMENT, side="right"))
        if j <= i:  # one word longer than a segment
            h = np.uint64(0)
            for part in range(at, ends[i], _SEGMENT):
                piece = _code[data[part:min(part + _SEGMENT, ends[i])]]
                h = mix(np.array([h + (piece * up[:len(piece)]).sum(dtype=np.uint64)], np.uint64))[0]
            out[i] = h
            i += 1
            continue
        sums = np.zeros(ends[j - 1] - at + 1, np.uint64)
        np.cumsum(_code[data[at:ends[j - 1]]] * up[:len(sums) - 1], out=sums[1:])
        s = starts[i:j] - at
        out[i:j] = (sums[ends[i:j] - at] - sums[s]) * down[s]
        i = j
    return mix(out)

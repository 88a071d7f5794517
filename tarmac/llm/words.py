"""Word splitting and hashing over Arrow batches of texts.

Texts stay UTF-8 bytes in one array, so splitting, folding case and hashing
run as array operations over thousands of texts at a time, inside Spark's
tasks.  Every byte of a non-ASCII character is above 0x7F, so both word rules
below can be decided byte by byte.

* ``SPACED``: a word is a run of anything but blanks and the control
  characters tab to carriage return.
* ``PLAIN``: a word is a run of digits, letters a-z (after A-Z became a-z) and
  non-ASCII characters; everything else separates words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
SEGMENT_BYTES = 1 << 18

_BYTE = np.arange(256)
SPACED = ~((_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D)))
PLAIN = (_BYTE >= 0x80) | ((_BYTE >= 0x30) & (_BYTE <= 0x39)) | ((_BYTE >= 0x61) & (_BYTE <= 0x7A))
LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0xD1342543DE82EF95
_POWER = np.ones(1, np.uint64)
_INVERSE = np.ones(1, np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _POWER, _INVERSE
    if len(_POWER) < n:
        def series(base: int) -> np.ndarray:
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            return np.multiply.accumulate(factors)

        _POWER, _INVERSE = series(_BASE), series(pow(_BASE, -1, 1 << 64))
    return _POWER, _INVERSE


def codes_between(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit code of the bytes in each of some ranges, which are in order and
    do not overlap: a polynomial, from prefix sums.

    Works through the bytes in segments, so a very long text needs no more
    than its own size again.
    """
    out = np.empty(len(begin), np.uint64)
    i = 0
    while i < len(begin):
        j = max(i + 1, int(np.searchsorted(end, begin[i] + SEGMENT_BYTES, side="right")))
        low, high = int(begin[i]), int(end[j - 1])
        power, inverse = _powers(max(high - low, SEGMENT_BYTES))
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_LETTER[data[low:high]] * power[: high - low], out=total[1:])
        b, e = begin[i:j] - low, end[i:j] - low
        out[i:j] = (total[e] - total[b]) * inverse[b] + (e - b).astype(np.uint64)
        i = j
    return mix(out)


class ByteCodes:
    """64-bit codes of any ranges of some bytes, from prefix sums."""

    def __init__(self, data: np.ndarray):
        power, self._inverse = _powers(max(len(data), SEGMENT_BYTES) + 1)
        self._total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTER[data] * power[: len(data)], out=self._total[1:])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._total[end] - self._total[begin]) * self._inverse[begin] + (end - begin).astype(np.uint64))


def totals(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``edges``."""
    running = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return np.diff(running[edges])


class Words:
    """The words of a run of texts.

    ``first[t]`` is the index of text ``t``'s first word (one entry more than
    texts), ``begin``/``end`` are byte offsets into ``data``, ``code`` is the
    word's hash and ``text`` the index of its text.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, rule: np.ndarray = SPACED, lower: bool = False):
        data = LOWER[data] if lower else data
        inside = rule[data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        starts[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        self.data, self.offsets = data, offsets
        self.begin, self.end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.begin, offsets)
        self.count = np.diff(self.first)
        self.text = np.repeat(np.arange(len(offsets) - 1), self.count)
        self.code = codes_between(data, self.begin, self.end)

    def runs(self, length: int, seed: int = 0) -> np.ndarray:
        """A code for the ``length`` words starting at each word.

        Runs that would leave their text are cut by :meth:`fits`.
        """
        n = len(self.code)
        out = np.zeros(n, np.uint64)
        factor = np.uint64(0x9FB21C651E98DF25 + 2 * seed)
        m = max(0, n - length + 1)
        for k in range(length):
            out[:m] = out[:m] * factor + self.code[k : k + m]
        return mix(out + np.uint64(length))

    def run_at(self, start: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
        """The codes of :meth:`runs` at some words only."""
        out = np.zeros(len(start), np.uint64)
        factor = np.uint64(0x9FB21C651E98DF25 + 2 * seed)
        for k in range(length):
            out = out * factor + self.code[start + k]
        return mix(out + np.uint64(length))

    def fits(self, length: int) -> np.ndarray:
        """Whether the ``length`` words starting at each word are all in its text."""
        return np.arange(len(self.code)) + length <= self.first[self.text + 1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets; NULL is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64)


def chunks(column: pa.Array, rule: np.ndarray = SPACED, lower: bool = False) -> Iterator[tuple[slice, Words]]:
    """Words of a string column, a part of the column at a time.

    Yields the rows a chunk covers and their words; a text is never cut.
    """
    data, offsets = text_bytes(column)
    i, n = 0, len(column)
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + CHUNK_BYTES, side="right")) - 1)
        yield slice(i, j), Words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], rule, lower)
        i = j


def signed(codes: np.ndarray) -> pa.Array:
    """Codes as Spark's BIGINT."""
    return pa.array(codes.view(np.int64))


def lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """One list per row from a flat column and the rows' lengths."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)), values)

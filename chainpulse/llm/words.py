"""Words of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a maximal run of characters other than space and the five control
characters from tab to carriage return.  Those are single bytes in UTF-8, so
words are found and hashed on the raw bytes: each word's hash is a difference of
prefix sums, and a batch of texts costs a few numpy passes instead of a Python
loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b" \t\n\x0b\x0c\r"
#: The word pattern as Java and Python regular expressions read it.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Texts handled at a time; their number fits into 12 bits.
SLICE_TEXTS = 4096
_SLICE_BYTES = 1 << 20
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F
_MASK = (1 << 64) - 1

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False
_IS_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))
_LOWER_CODE = _BYTE_CODE.copy()
_LOWER_CODE[65:91] = _BYTE_CODE[97:123]


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, _SLICE_BYTES)
            self.up, self.down = (self._series(b, n) for b in (self.base, self.inverse))
        return self.up, self.down

    @staticmethod
    def _series(base: int, n: int) -> np.ndarray:
        steps = np.full(n, base & _MASK, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def _run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Hash of codes[start:end] for each pair, whatever comes before it."""
    up, down = powers.to(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class WordSlice:
    """Words of some consecutive texts.

    ``first`` is the number of the first text within its batch, ``bounds[i]`` to
    ``bounds[i + 1]`` are the words of text ``i``, ``data[starts[j]:ends[j]]`` are
    the bytes of word ``j``.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), np.diff(self.bounds))

    def run_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the words from each start to before its end."""
        return _run_hashes(self.hashes, starts, ends, _WORD_POWERS)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one text."""
        counts = np.diff(self.bounds)
        fits = np.maximum(counts - size + 1, 0)
        total = int(fits.sum())
        if not total:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        starts = np.arange(total) + np.repeat(self.bounds[:-1] - (np.cumsum(fits) - fits), fits)
        return starts, self.run_hashes(starts, starts + size)


def word_slices(texts: pa.Array, lower: bool = False, terms: bool = False,
                max_bytes: int = _SLICE_BYTES) -> Iterator[WordSlice]:
    """Words of all texts, some texts at a time to bound memory; null counts as empty.

    A text longer than ``max_bytes`` forms a slice of its own and is never cut.
    ``lower`` hashes A-Z as a-z; ``terms`` also separates at ASCII punctuation.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    codes, is_word, row = _LOWER_CODE if lower else _BYTE_CODE, _IS_TERM if terms else _IS_WORD, 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        stop = min(stop, len(texts), row + SLICE_TEXTS)
        data = everything[offsets[row] : offsets[stop]]
        edges = offsets[row : stop + 1] - offsets[row]
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = is_word[data]
        begins, finishes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        firsts = edges[:-1][edges[:-1] < edges[1:]]
        begins[firsts] = inside[1:-1][firsts]
        lasts = firsts[1:] - 1
        finishes[lasts] = inside[1:-1][lasts]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        yield WordSlice(
            row, np.searchsorted(starts, edges), _run_hashes(codes[data], starts, ends, _BYTE_POWERS),
            data, starts, ends)
        row = stop

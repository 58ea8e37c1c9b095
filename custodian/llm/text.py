"""Words and word windows of whole Arrow batches, hashed without a Python loop.

Texts arrive from Spark as one UTF-8 buffer per batch. The functions here find
the words of that buffer, hash each of them to 64 bits and hash every window
of k consecutive words, all with numpy operations over the buffer. A hash is a
polynomial over a byte's (or word's) random number, modulo 2**64, so that any
slice's hash follows from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 500_000
"""Texts are worked on in slices of about this size, so that memory stays bounded."""

U64 = np.uint64
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C17, 0xD1342543DE82EF97

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
"""ASCII white space."""

FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A"):ord("Z") + 1] += 32
"""Lower-cases A-Z and leaves every other byte."""

_B = np.arange(256)
ALNUM = ((_B >= 0x30) & (_B <= 0x39)) | ((_B >= 0x61) & (_B <= 0x7A)) | (_B >= 0x80)
"""Bytes of words made of digits, letters a-z and anything beyond ASCII."""


def quoted(name: str) -> str:
    """A column name as Spark takes it literally, dots and backquotes included."""
    return "`" + name.replace("`", "``") + "`"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(BYTE_BASE))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}
"""The longest table of powers that this process has needed of each base."""


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` modulo 2**64 for every i below ``size``."""
    if base not in _POWERS or len(_POWERS[base][0]) < size:
        out = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(1 << max(16, int(size).bit_length()), factor, dtype=U64)
            steps[0] = 1
            out.append(np.cumprod(steps, dtype=U64))
        _POWERS[base] = out[0], out[1]
    up, down = _POWERS[base]
    return up[:size], down[:size]


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every hash the number of its distinct value, and for every such value its first place."""
    codes, values = pd.factorize(hashes)
    first = np.empty(len(values), np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return codes, first


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hashes of ``values[start:end]`` for every pair of bounds; equal slices hash alike."""
    up, down = powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=U64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64))


@dataclass
class Words:
    """Words of several texts: byte bounds, hashes, and each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``size`` words within one text."""
        last = np.repeat(self.bounds[1:], self.counts) - size
        first = np.flatnonzero(np.arange(len(self.hashes)) <= last)
        return first, slice_hashes(self.hashes, first, first + size, WORD_BASE)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of every window; a shorter text, if it has words, is one window."""
        first, hashes = self.windows(size)
        short = np.flatnonzero((self.counts > 0) & (self.counts < size))
        owner = np.searchsorted(self.bounds, first, side="right") - 1
        if not len(short):
            return owner, hashes
        whole = slice_hashes(self.hashes, self.bounds[short], self.bounds[short + 1], WORD_BASE)
        owner, hashes = np.concatenate([owner, short]), np.concatenate([hashes, whole])
        order = np.argsort(owner, kind="stable")
        return owner[order], hashes[order]


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Maximal runs of the bytes marked in ``inside``, none across two texts."""
    member = inside[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate([[False], member])
    after = np.concatenate([member, [False]])
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    hashes = slice_hashes(BYTE_VALUES[data], starts, ends, BYTE_BASE)
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hashes)


def buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each begins and ends; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return held[offsets[0]:offsets[-1]], offsets - offsets[0]


def release_memory() -> None:
    """Give back what earlier tasks of this process have freed."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with about ``limit`` bytes of text, a whole text at least."""
    release_memory()
    for batch in batches:
        at = batch.schema.get_field_index(column)
        data, offsets = buffers(batch.column(at))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
            yield (batch.slice(row, end - row), data[offsets[row]:offsets[end]],
                   offsets[row:end + 1] - offsets[row])
            row = end


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all ranges ``start .. start + length``, one range after the other."""
    total = np.cumsum(lengths)
    if not len(total) or not total[-1]:
        return np.zeros(0, np.int64)
    return np.arange(total[-1]) + np.repeat(starts - (total - lengths), lengths)

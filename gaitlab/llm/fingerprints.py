"""Word and window fingerprints of whole Arrow text columns, computed with numpy.

Words are runs of bytes other than space and \\x09-\\x0D. Fingerprints are 64-bit
polynomial hashes over random byte codes: equal sequences always get equal values,
and two given different ones agree with a chance of about 2**-64.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240607)
BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
WORD_CODES = BYTE_CODES.copy()
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
WORD_CODES[SPACES] = 0
LOWER_CODES = WORD_CODES.copy()
LOWER_CODES[65:91] = WORD_CODES[97:123]
BASE = np.uint64(0x9E3779B97F4A7C15)
SEGMENT_BYTES = 1 << 21


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    steps = np.full(max(count, 1), base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole value (one-to-one)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(32)
    return values


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after the other, and where each text starts
    (with the end of the last). A null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, ends - ends[0]


class Words(NamedTuple):
    """Fingerprints of all words of a text column in order; first[i] is the index of
    the first word of text i, and first[-1] the number of words."""

    hashes: np.ndarray
    first: np.ndarray

    def room(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.hashes))


def word_starts(raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Byte positions at which words start; a word never reaches into the next text."""
    filled = ~SPACES[raw]
    starts = filled.copy()
    starts[1:] &= ~filled[:-1]
    inner = ends[:-1][ends[:-1] < len(raw)]
    starts[inner] = filled[inner]
    return np.flatnonzero(starts)


def words_of(column: pa.Array | pa.ChunkedArray, codes: np.ndarray = WORD_CODES) -> Words:
    """Fingerprint every word; codes may fold bytes together (LOWER_CODES folds A-Z)."""
    raw, ends = text_bytes(column)
    return words_at(raw, ends, word_starts(raw, ends), codes)


def words_at(raw: np.ndarray, ends: np.ndarray, starts: np.ndarray, codes: np.ndarray = WORD_CODES) -> Words:
    """As words_of, for bytes and word starts that are known already."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # some megabytes at a time bound the memory
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + SEGMENT_BYTES)))
        low, high = starts[at], starts[to] if to < len(starts) else len(raw)
        own = starts[at:to] - low
        part = raw[low:high]
        place = np.arange(high - low, dtype=np.int32)
        place -= np.repeat(own.astype(np.int32), np.diff(own, append=high - low))
        place[SPACES[part]] = 0
        hashes[at:to] = np.add.reduceat(codes[part] * powers(BASE, int(place.max()) + 1)[place], own)
        at = to
    return Words(mixed(hashes), np.searchsorted(starts, ends))


def windows_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of each run of length consecutive values, by its start; runs that
    would pass the end are left out. Callers leave out runs that cross texts."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, span, done = None, hashes, 0
    width, factor = 1, BASE
    while length:  # join runs of 1, 2, 4, ... values
        if length & 1:
            part = span[done : done + count]
            total = part.copy() if total is None else total * factor + part
            done += width
        length >>= 1
        if length:
            span = span[: len(span) - width] * factor + span[width:]
            width, factor = width * 2, np.uint64(int(factor) ** 2 % 2**64)
    return mixed(total)

"""Tokenizing text columns by way of their distinct strings.

Most strings between spaces come again and again. So a batch of texts is cut into
strings, each distinct one is encoded once and remembered, and the ids of all texts are
gathered with numpy. Strings are told apart by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gaitlab.llm.fingerprints import text_bytes
from gaitlab.llm.meetings import contains

REMEMBERED = 500_000
SLICE_BYTES = 4 << 20


class Rows(NamedTuple):
    """Rows of different lengths, one after the other; row i is values[bounds[i]:bounds[i + 1]]."""

    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        """The given rows, in that order."""
        lengths = np.diff(self.bounds)[rows]
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        return Rows(self.values[np.arange(bounds[-1]) + np.repeat(self.bounds[rows] - bounds[:-1], lengths)], bounds)


def text_slices(batch: pa.RecordBatch, most_bytes: int = SLICE_BYTES, text: str = "text") -> Iterator[pa.RecordBatch]:
    """batch in stretches of rows with at most most_bytes of text; a longer text comes alone."""
    ends, at = text_bytes(batch.column(text))[1], 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most_bytes, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def rows_of(lists: list[list[int]]) -> Rows:
    """The given token ids, one list after the other."""
    bounds = np.concatenate([[0], np.cumsum([len(one) for one in lists], dtype=np.int64)])
    return Rows(np.fromiter(chain.from_iterable(lists), np.uint32, bounds[-1]), bounds)


class Distinct(NamedTuple):
    """The distinct ones among strings: their sorted fingerprints, where each occurs first, and
    which of them each string is."""

    keys: np.ndarray
    first: np.ndarray
    which: np.ndarray


def distinct_of(hashes: np.ndarray) -> Distinct:
    return Distinct(*np.unique(hashes, return_index=True, return_inverse=True))


class Remembered:
    """Token ids of strings by their fingerprints, in a few arrays that take some 40 bytes a string.

    When many have been asked for, those not asked for since the last time are forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], Rows]) -> None:
        self.encode = encode
        self.keys = np.empty(0, np.uint64)  # sorted
        self.row = np.empty(0, np.int32)  # of each key
        self.rows = Rows(np.empty(0, np.uint32), np.zeros(1, np.int64))
        self.asked = np.empty(0, bool)  # of each row

    def ids(self, strings: Distinct, string: Callable[[int], bytes]) -> Rows:
        """Token ids of each string; string(i) gives the UTF-8 bytes of string i."""
        if np.count_nonzero(self.asked) > REMEMBERED:
            self._forget()
        new = ~contains(self.keys, strings.keys)
        if new.any():
            found = self.encode([string(at).decode() for at in strings.first[new].tolist()])
            self._add(strings.keys[new], found)
        rows = self.row[np.searchsorted(self.keys, strings.keys)]
        self.asked[rows] = True
        return self.rows.take(rows[strings.which])

    def _add(self, keys: np.ndarray, found: Rows) -> None:
        at = np.searchsorted(self.keys, keys)
        self.row = np.insert(self.row, at, np.arange(len(self.row), len(self.row) + len(keys)))
        self.keys = np.insert(self.keys, at, keys)
        values, bounds = self.rows
        self.rows = Rows(np.concatenate([values, found.values]), np.concatenate([bounds, bounds[-1] + found.bounds[1:]]))
        self.asked = np.append(self.asked, np.zeros(len(keys), bool))

    def _forget(self) -> None:
        kept = self.asked[self.row]
        self.keys, self.rows = self.keys[kept], self.rows.take(self.row[kept])
        self.row = np.arange(len(self.keys), dtype=np.int32)
        self.asked = np.zeros(len(self.keys), bool)

"""Words of Arrow text columns as 64-bit keys, computed for whole batches at once.

A word is a run of bytes other than the six ASCII white-space characters
(space, and 0x09 to 0x0D). Those bytes never occur inside a multi-byte UTF-8
character, so cutting bytes cuts text correctly. Two words get the same key if
they are equal (after folding A-Z, if asked for); different words share a key
with probability 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes handled at a time: bounds a worker's memory whatever the batches and documents hold.
BATCH_BYTES = 8 << 20
PIECE_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Also takes ASCII punctuation as a gap between words.
SPACE_OR_PUNCTUATION = _IS_SPACE.copy()
SPACE_OR_PUNCTUATION[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_UNSPACED = np.zeros(256, bool)
_UNSPACED[0xE3:0xEA] = True
_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUE = _RANDOM.integers(1, 2**64 - 1, 256, dtype=np.uint64)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of a text column: key, first byte and end byte of each, and where each row's words begin."""

    key: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row_start: np.ndarray  # one entry more than rows

    def of(self, row: int) -> slice:
        return slice(self.row_start[row], self.row_start[row + 1])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over all output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each row (one more than rows); null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text",
                  most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, or of one row."""
    for batch in batches:
        _, offsets = utf8(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Where a character begins whose script puts no spaces between words: Chinese and Japanese with their
    punctuation and full-width forms, Thai and Lao. All of them take three bytes."""
    lead = _UNSPACED[data]
    lead[:-1] |= (data[:-1] == 0xE0) & (data[1:] >= 0xB8) & (data[1:] <= 0xBB) | (data[:-1] == 0xEF) & (data[1:] >= 0xBC) & (data[1:] <= 0xBD)
    return lead


def words(column: pa.Array, fold_case: bool = True, gaps: np.ndarray = _IS_SPACE, cut_unspaced: bool = False) -> Words:
    """All words of the column's rows, in order; ``fold_case`` reads A-Z as a-z, ``gaps`` marks the bytes between words.

    With ``cut_unspaced``, each character of a script without spaces is a word.
    """
    data, offsets = utf8(column)
    space = gaps[data]
    inner = offsets[1:-1][offsets[1:-1] < len(data)]
    value = _FOLDED_VALUE if fold_case else _BYTE_VALUE
    starts, ends, keys = [], [], []
    at = 0
    while at < len(data):
        stop = _piece_end(space, offsets, at)
        solid = ~space[at:stop]
        first = solid.copy()
        first[1:] &= space[at:stop - 1]
        cut = inner[np.searchsorted(inner, at):np.searchsorted(inner, stop)] - at
        first[cut] = solid[cut]
        if cut_unspaced and (single := _unspaced(data[at:stop])).any():
            first |= single
            first[3:] |= single[:-3] & solid[3:]
        last = solid.copy()
        last[:-1] &= ~solid[1:] | first[1:]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        if len(start):
            length = end - start
            begin = np.cumsum(length) - length
            place = np.arange(begin[-1] + length[-1]) - np.repeat(begin, length)
            power = np.cumprod(np.full(length.max(), _BASE, np.uint64))
            keys.append(np.add.reduceat(value[data[at:stop][solid]] * power[place], begin))
            starts.append(start + at)
            ends.append(end + at)
        at = stop
    empty = np.zeros(0, np.int64)
    start = np.concatenate([empty, *starts])
    return Words(mix(np.concatenate([np.zeros(0, np.uint64), *keys])), start, np.concatenate([empty, *ends]),
                 np.searchsorted(start, offsets))


def _piece_end(space: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """An end for the piece from ``at`` that cuts no word: after white space or where a row ends."""
    stop = at + PIECE_BYTES
    if stop >= len(space):
        return len(space)
    row_end = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
    if row_end > at:
        return row_end
    gaps = np.flatnonzero(space[at:stop])
    if len(gaps):
        return at + int(gaps[-1]) + 1
    row_end = int(offsets[np.searchsorted(offsets, stop)])
    gaps = np.flatnonzero(space[stop:row_end])
    return stop + int(gaps[0]) + 1 if len(gaps) else row_end


def windows(key: np.ndarray, size: int) -> np.ndarray:
    """One key for each run of ``size`` consecutive words."""
    count = max(0, len(key) - size + 1)
    out = np.full(count, np.uint64(size), np.uint64)
    for i in range(size):
        out = mix(out * _BASE + key[i:i + count])
    return out


def shingle_set(key: np.ndarray, size: int) -> np.ndarray:
    """The distinct ``size``-word shingles of a text's words, sorted; a shorter text is one shingle."""
    if not len(key):
        return key
    return np.unique(windows(key, min(size, len(key))))

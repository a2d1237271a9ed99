"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of ASCII digits and letters and of non-ASCII characters, with
A-Z lower-cased. In UTF-8 every byte of a non-ASCII character is above 0x7F,
so words can be found on the bytes of a whole Arrow text column without a
Python loop over documents. Equal words have equal hashes; two different words
share a 64-bit hash with a chance of about 2**-64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

_CODES = np.arange(256)
IS_WORD = ((_CODES >= 0x30) & (_CODES <= 0x39)) | ((_CODES >= 0x41) & (_CODES <= 0x5A)) \
    | ((_CODES >= 0x61) & (_CODES <= 0x7A)) | (_CODES >= 0x80)
_LOWER = np.where((_CODES >= 0x41) & (_CODES <= 0x5A), _CODES + 32, _CODES).astype(np.uint64) + np.uint64(1)

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, at least n of them."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK + 64), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string column and the n + 1 offsets of its texts (null: empty)."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    buffers = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(buffers[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def runs(data: np.ndarray, offsets: np.ndarray, member: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of the bytes in ``member`` inside the texts that start at ``offsets``: (hash, start, stop) of each.

    ``codes`` gives the value that a byte adds to the hash. Work proceeds in
    blocks of about one megabyte cut between runs, so memory does not depend on
    the length of a text.
    """
    found, at = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while end < len(data) and member[data[end]]:
            end += 1
        block = data[at:end]
        inside = member[block]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, end, "left")] - at
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(codes[block] * _powers_of(_BASE, len(block))[:len(block)], out=sums[1:])
        hashes = mix((sums[stops] - sums[starts]) * _powers_of(_INVERSE, len(block))[starts])
        found.append((hashes, starts + at, stops + at))
        at = end
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, in order, and n + 1 offsets of each text's words."""
    data, offsets = text_buffer(column)
    hashes, starts, _ = runs(data, offsets, IS_WORD, _LOWER)
    return hashes, np.searchsorted(starts, offsets, "left")


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20):
    """Cut a record batch into runs of rows whose texts hold about ``limit`` bytes at most."""
    _, offsets = text_buffer(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end

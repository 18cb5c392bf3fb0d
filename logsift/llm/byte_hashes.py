"""Hashes of words, lines and shingles, computed over whole Arrow text buffers at once.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab to carriage return); in UTF-8 no other character contains those
bytes. Every hash is a 64-bit polynomial over random-looking byte values, so it
depends on nothing but the text: not on the machine, process or batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 17  # so that a block's hashes stay in a core's cache
_BASE = 0x9E3779B97F4A7C15 | 5
_WORD = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; one-to-one."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


EXACT = mix(np.arange(1, 257, dtype=np.uint64))
LOWER = EXACT.copy()
LOWER[65:91] = LOWER[97:123]  # A-Z count as a-z
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64."""
    steps = np.full(BLOCK_BYTES + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWER = _powers(_BASE)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64))


class Block(NamedTuple):
    """Some consecutive rows of a text column."""

    row: int  # index of the first row
    data: np.ndarray  # their bytes, one after the other
    offsets: np.ndarray  # where each row begins, and the end


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Whole rows in blocks of about `size` bytes; a longer row is a block alone. Null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offset_buffer, data_buffer = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, len(column))
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def word_spans(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each row's first word (with the total at the end)."""
    solid = ~_SPACE[block.data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    inner = block.offsets[(block.offsets > 0) & (block.offsets < len(solid))]
    begins[inner] = solid[inner]
    ends[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, block.offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = EXACT) -> np.ndarray:
    """A hash of each span of bytes; spans are in order and don't overlap. Empty spans get equal hashes."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = int(np.searchsorted(ends, base + BLOCK_BYTES, "right"))
        if to <= at:  # one span longer than a block
            total = 0
            for lo in range(int(base), int(ends[at]), BLOCK_BYTES):
                piece = values[data[lo : min(lo + BLOCK_BYTES, int(ends[at]))]]
                part = int((piece * _POWER[: len(piece)]).sum(dtype=np.uint64))
                total = (total + part * pow(_BASE, lo - int(base), 1 << 64)) & _WORD
            out[at] = total
            at += 1
            continue
        piece = values[data[base : ends[to - 1]]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * _POWER[: len(piece)], out=sums[1:])
        lo, hi = starts[at:to] - base, ends[at:to] - base
        out[at:to] = (sums[hi] - sums[lo]) * _INVERSE[lo]
        at = to
    return mix(out)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` words; of all words together if there are fewer, of none if there is none."""
    size = min(size, len(words))
    if not size:
        return words[:0]
    count = len(words) - size + 1
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k : k + count]
    return mix(out)


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of bytes as a text column; spans may overlap."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    picks = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[picks])]
    return pa.Array.from_buffers(pa.string(), len(starts), buffers)

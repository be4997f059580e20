"""Hash the words of many texts at once, straight from an Arrow buffer.

A word is a run of bytes without white space. Its hash is a polynomial in its
bytes, taken from running sums over the whole buffer, so no Python object is
made for a word. Equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15
SPACE, LETTER, MARK = 0, 1, 2


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@lru_cache(maxsize=2)
def _byte_kinds(marks_apart: bool) -> np.ndarray:
    kinds = np.full(256, LETTER, np.uint8)
    if marks_apart:
        kinds[[b for b in range(128) if not chr(b).isalnum()]] = MARK
    kinds[list(b" \t\n\x0b\f\r")] = SPACE
    return kinds


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, base, np.uint64), dtype=np.uint64)])


def hash_words(texts: pa.Array, lower: bool = True, marks_apart: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): text i has the words ``hashes[bounds[i]:bounds[i + 1]]``; null texts have none.

    ``lower`` takes A-Z as a-z. ``marks_apart`` also splits where ASCII letters or
    digits meet other ASCII characters.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    values, kinds = _byte_values(lower), _byte_kinds(marks_apart)
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = _next_gap(data, offsets, at + BLOCK, kinds)
        own = data[at:end]
        kind = kinds[own]
        new = np.ones(len(own) + 1, bool)
        new[1:-1] = kind[1:] != kind[:-1]
        inside = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        new[inside] = True
        first = np.flatnonzero(new[:-1] & (kind != SPACE))
        last = np.flatnonzero(new[1:] & (kind != SPACE)) + 1
        length = BLOCK if len(own) <= BLOCK else 1 << (len(own) - 1).bit_length()
        with np.errstate(over="ignore"):
            sums = np.zeros(len(own) + 1, np.uint64)
            np.cumsum(values[own] * _powers(BASE, length)[: len(own)], out=sums[1:])
            hashes.append(mix((sums[last] - sums[first]) * _powers(pow(BASE, -1, 1 << 64), length)[first]))
        starts.append(first + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def _next_gap(data: np.ndarray, offsets: np.ndarray, at: int, kinds: np.ndarray) -> int:
    """The first place from ``at`` on where no word goes on: white space, a text's start or the end."""
    if at >= len(data):
        return len(data)
    end = int(offsets[np.searchsorted(offsets, at)])
    for low in range(at, end, 4096):
        if len(found := np.flatnonzero(kinds[data[low : min(low + 4096, end)]] == SPACE)):
            return low + int(found[0])
    return end


def hash_runs(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words; ``len(words) - n + 1`` of them."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        total = np.zeros(len(words) - n + 1, np.uint64)
        for i in range(n):
            total = total * np.uint64(BASE) + words[i : i + len(total)]
    return mix(total)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` whose texts have about ``max_bytes`` together, so memory doesn't follow the batch size."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    group = np.cumsum(sizes) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(sizes)] if len(sizes) else [0]
    for low, high in zip(cuts, cuts[1:]):
        yield batch.slice(low, high - low)

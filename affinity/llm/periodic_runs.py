"""Find stretches of a text that repeat the same words over and over, and collapse them.

A run of period q is a stretch in which words q apart are equal. One that holds
at least four periods covers four neighbouring points of the grid 0, q, 2q, ...,
so for every q only grid points are tried: n/1 + n/2 + n/3 + ... places for n
words. How far two places of a text agree is answered at once: the suffixes that
start on a difference cover of the places (three of every seven) are sorted, and
any two places reach the cover after the same few steps. Those few words are
compared one by one, the rest is the least common length between the two sorted
suffixes, looked up in a table of range minima. Most places disagree within the
few words, and only texts where some don't get such an index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from affinity.llm.words import hash_words, slices

#: Places i with i mod 7 in the cover: every difference mod 7 is one between two of them.
MODULUS, COVER = 7, np.array([0, 1, 3])
#: Steps after which places of two residues are both in the cover.
STEPS = np.array([[min(d for d in range(MODULUS) if {(i + d) % MODULUS, (j + d) % MODULUS} <= set(COVER.tolist()))
                   for j in range(MODULUS)] for i in range(MODULUS)])
IN_COVER = np.isin(np.arange(MODULUS), COVER)
BEFORE = np.cumsum(IN_COVER) - IN_COVER
MIN_PERIODS = 4
MIN_WORDS = 6
#: Grid points that are tried at once.
CHUNK = 1 << 20


class CommonLengths:
    """How many words agree from two places of ``words`` on; ``words`` ends in one that occurs nowhere else."""

    def __init__(self, words: np.ndarray):
        last = np.iinfo(np.int64).min
        self.words = np.concatenate([words, np.arange(last, last + 2 * MODULUS)])
        places = np.flatnonzero(IN_COVER[np.arange(len(words) + MODULUS) % MODULUS])
        order = np.lexsort([self.words[places + k] for k in range(MODULUS - 1, -1, -1)])
        blocks = np.stack([self.words[places[order] + k] for k in range(MODULUS)])
        rank = np.empty(len(places), np.int32)
        rank[order] = np.cumsum(np.concatenate([[False], (blocks[:, 1:] != blocks[:, :-1]).any(axis=0)]))
        del blocks
        # Ranks of the samples by their first 7, 14, 28, ... words; three samples further on are seven words.
        levels, step = [rank], len(COVER)
        while int(rank.max()) + 1 < len(rank):
            after = np.zeros(len(rank), np.int64)
            after[:-step] = rank[step:].astype(np.int64) + 1
            rank = np.unique(rank * np.int64(len(rank) + 1) + after, return_inverse=True)[1].astype(np.int32)
            levels.append(rank)
            step *= 2
        self.rank = rank
        order = np.argsort(rank)
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            step = len(COVER) << level
            inside = np.maximum(a, b) < len(rank)
            same = inside & (levels[level][np.where(inside, a, 0)] == levels[level][np.where(inside, b, 0)])
            common[same] += MODULUS << level
            a[same] += step
            b[same] += step
        i, j = places[order[:-1]] + common, places[order[1:]] + common
        common += self._compare(i, j, np.full(len(i), MODULUS))
        self.least = [common.astype(np.int32)]
        while 2 << (len(self.least) - 1) <= len(common):
            half, below = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(below[:-half], below[half:]))

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words that agree from i and j on, ``most`` at most (7 or fewer)."""
        agreed, going = np.zeros(len(i), np.int64), np.ones(len(i), bool)
        top = len(self.words) - 1
        for k in range(int(most.max()) if len(most) else 0):
            going &= (k < most) & (self.words[np.minimum(i + k, top)] == self.words[np.minimum(j + k, top)])
            agreed += going
        return agreed

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For places i != j."""
        steps = STEPS[i % MODULUS, j % MODULUS]
        agreed = self._compare(i, j, steps)
        on = np.flatnonzero(agreed == steps)
        if len(on):
            a, b = (self.rank[p // MODULUS * len(COVER) + BEFORE[p % MODULUS]] for p in (i[on] + steps[on], j[on] + steps[on]))
            low, high = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp((high - low).astype(float))[1] - 1
            for k in np.unique(level):
                at = level == k
                table = self.least[k]
                agreed[on[at]] += np.minimum(table[low[at]], table[high[at] - (1 << int(k))])
        return agreed


def _grid(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, periods): grid points of every period whose next three lie in the same text, about CHUNK at a time."""
    sizes = np.diff(bounds)
    most = sizes // MIN_PERIODS
    text = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    points = -(-sizes[text] // period) - (MIN_PERIODS - 1)
    total = np.cumsum(points)
    low = 0
    while low < len(text):
        done = int(total[low - 1]) if low else 0
        high = max(low + 1, int(np.searchsorted(total, done + CHUNK, side="right")))
        count, own = points[low:high], period[low:high]
        nth = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        q = np.repeat(own, count)
        yield np.repeat(bounds[text[low:high]], count) + nth * q, q
        low = high


def _repeating(words: np.ndarray, places: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Which places can lie in a run: the next words agree with those one period on, as the next grid points do."""
    left = np.arange(len(places))
    for k in range(1, MIN_PERIODS):
        left = left[words[places[left]] == words[places[left] + k * periods[left]]]
    for k in range(1, MODULUS):  # a run goes on for two periods from its first grid point at least
        i, q = places[left], periods[left]
        left = left[(k > 2 * q) | (words[np.minimum(i + k, len(words) - 1)] == words[np.minimum(i + q + k, len(words) - 1)])]
    return left


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of all runs of the texts ``words[bounds[i]:bounds[i + 1]]``, by text, start and period.

    A run is as long as its smallest period allows, and at least four periods and six words.
    """
    found = []
    for places, periods in _grid(bounds):
        left = _repeating(words, places, periods)
        found.append((places[left], periods[left]))
    places, periods = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), ())))
    none = np.zeros(0, np.int64)
    if not len(places):
        return none, none, none, none
    # Only the texts in question are indexed, each ended by a word of its own.
    owner = np.searchsorted(bounds, places, side="right") - 1
    texts, where = np.unique(owner, return_inverse=True)
    sizes = np.diff(bounds)[texts]
    starts = np.cumsum(sizes + 1) - sizes - 1
    own = np.full(int((sizes + 1).sum()), -1, np.int64)
    for k, (text, start, size) in enumerate(zip(texts, starts, sizes)):
        own[start : start + size] = (words[bounds[text] : bounds[text] + size] >> np.uint64(1)).view(np.int64)
        own[start + size] = -1 - k
    common = CommonLengths(own)
    first = starts[where]
    i, q = places - bounds[owner] + first, periods
    # The first grid point of a stretch only: the one before doesn't reach this one.
    leads = np.ones(len(i), bool)
    inner = np.flatnonzero(i - q >= first)
    leads[inner] = common(i[inner] - q[inner], i[inner]) < q[inner]
    i, q, first, where = i[leads], q[leads], first[leads], where[leads]
    end = i + q + common(i, i + q)
    low, high = np.maximum(first, i - q + 1), i.copy()  # the stretch starts in low..high
    while (low < high).any():
        middle = (low + high) // 2
        reaches = (middle == i) | (common(middle, middle + q) >= i - middle)
        low, high = np.where(reaches, low, middle + 1), np.where(reaches, middle, high)
    long = end - low >= np.maximum(MIN_WORDS, MIN_PERIODS * q)
    text, start, length, period = texts[where[long]], (low - first)[long], (end - low)[long], q[long]
    # A stretch also has the multiples of its smallest period.
    order = np.lexsort((period, length, start, text))
    text, start, length, period = text[order], start[order], length[order], period[order]
    least = np.ones(len(text), bool)
    least[1:] = (text[1:] != text[:-1]) | (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    text, start, length, period = text[least], start[least], length[least], period[least]
    order = np.lexsort((period, start, text))
    return text[order], start[order], length[order], period[order]


FIELDS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, runs_sha256 string, collapsed string"


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs, runs_sha256 and collapsed text for every row of ``docs`` (doc_id, text).

    ``runs`` holds (start, length, period) in words by start, then period. A run
    is a stretch of at least six words and four periods that no neighbouring
    word continues; ``collapsed`` leaves the first period of each and joins the
    words by single blanks. ``runs_sha256`` is the digest of one line
    ``start,length,period`` for each run. Words are compared as they are
    written. Null and empty texts and texts of blanks have no runs and
    collapse to an empty text; texts of any length are searched whole; null ids
    and repeated rows are treated row by row; an empty table gives an empty one.
    Other columns are ignored.
    """
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string(FIELDS).fields])
    runs_type = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, *columns = find_runs(*hash_words(part.column("text"), lower=False))
                bounds = np.searchsorted(text, np.arange(len(part) + 1))
                digests, collapsed = [], []
                for k, whole in enumerate(part.column("text").to_pylist()):
                    own = slice(bounds[k], bounds[k + 1])
                    start, length, period = (c[own].tolist() for c in columns)
                    lines = "".join(f"{s},{n},{q}\n" for s, n, q in zip(start, length, period))
                    digests.append(hashlib.sha256(lines.encode()).hexdigest())
                    words = (whole or "").encode().split()
                    if start:
                        kept = np.ones(len(words), bool)
                        for s, n, q in zip(start, length, period):
                            kept[s + q : s + n] = False
                        words = [words[i] for i in np.flatnonzero(kept)]
                    collapsed.append(b" ".join(words).decode())
                runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(runs_type.value_type))
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), runs)
                columns = [part.column("doc_id"), lists, pa.array(digests, pa.string()), pa.array(collapsed, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in schema])

    return docs.select("doc_id", "text").mapInArrow(run, schema)

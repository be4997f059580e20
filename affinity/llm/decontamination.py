"""Find benchmark passages inside a corpus.

An item is represented by windows shorter than itself, placed so that no edit
that leaves a passage similar enough can touch them all. A SimHash fingerprint
is taken of every window of a document in these sizes (they go up in steps of a
fifth), and a multi-index over blocks of the fingerprints' bits finds every one
within the Hamming radius of an item's. Each such candidate is then verified:
the passage of the item's length must share the given part of its weighted
five-word shingles.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.llm.common import free_name, text_key, without
from affinity.llm.words import hash_runs, hash_words, slices

SHINGLE = 5
#: Blocks of 16 bits; two fingerprints within RADIUS agree in some block up to one bit.
BLOCKS, RADIUS = 4, 7
#: Bytes of benchmark text held in the tasks at once; a larger benchmark takes several passes.
BYTES_PER_PASS = 8 << 20
SEGMENT = 1 << 14


def fingerprints(words: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """(size, 64-bit SimHash of each window of that many words) for each size."""
    lane = np.uint8 if max(sizes) < 1 << 8 else np.uint16 if max(sizes) < 1 << 16 else np.uint32
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1).astype(lane, copy=False)
    # Counts of several bits share a 64-bit number. Sums may run over, but the
    # difference of two sums is a window's counts, which fit their lanes.
    sums = np.zeros((len(words) + 1, 8 * bits.itemsize), np.uint64)
    np.cumsum(bits.view(np.uint64), axis=0, out=sums[1:])
    for size in sizes:
        if len(words) >= size:
            most = (sums[size:] - sums[:-size]).view(lane) > size // 2
            yield size, np.packbits(most, axis=1).view(np.uint64).ravel()


def shingle_weights(words: np.ndarray) -> dict[int, int]:
    """How often each run of five words occurs."""
    found, counts = np.unique(hash_runs(words, SHINGLE), return_counts=True)
    return dict(zip(found.tolist(), counts.tolist()))


def weighted_jaccard(a: dict[int, int], b: dict[int, int]) -> float:
    shared = sum(min(n, b[k]) for k, n in a.items() if k in b)
    return shared / max(sum(a.values()) + sum(b.values()) - shared, 1)


def window_places(n: int, min_similarity: float) -> tuple[int, range]:
    """(size, starts) of windows in an item of ``n`` words; every similar passage has one of them unchanged.

    Of the item's shingles a passage may lack ``spare``. A word cut off or changed
    at an end costs one at least. A change further inside costs as many as a
    shingle has words, and as many new ones come in, so it takes ``inner`` of the
    spare ones. Between ``changes`` of them a run of ``intact`` words is left.
    """
    spare = (1 - min_similarity) * (n - SHINGLE + 1) + 1e-9
    inner = SHINGLE * (1 + min_similarity)
    changes, ends = int(spare / inner), int(spare)
    if not changes and n - 2 * ends >= SHINGLE:
        return n - 2 * ends, range(ends, ends + 1)
    intact = min(math.ceil((n - spare + (inner - 1) * q) / (q + 1)) for q in range(changes + 1))
    size = max(SHINGLE, intact * 3 // 5)
    return size, range(0, n - size + 1, max(1, intact - size + 1))


class BlockIndex:
    """The entries within RADIUS of a fingerprint, by tables over blocks of its bits."""

    def __init__(self, prints: np.ndarray) -> None:
        self.prints, self.tables = prints, []
        self._fill()

    def __getstate__(self) -> np.ndarray:
        """Only the fingerprints travel: the tables are many times larger and soon made."""
        return self.prints

    def __setstate__(self, prints: np.ndarray) -> None:
        self.__init__(prints)

    def _fill(self) -> None:
        prints = self.prints
        flips = np.array([0, *(1 << np.arange(16))], np.uint16)
        for block in self._blocks(prints):
            near = (block[:, None] ^ flips).ravel()
            order = np.argsort(near, kind="stable")
            bounds = np.searchsorted(near[order], np.arange((1 << 16) + 1)).astype(np.int32)
            self.tables.append(((order // len(flips)).astype(np.int32), bounds, np.diff(bounds) > 0))

    @staticmethod
    def _blocks(prints: np.ndarray) -> np.ndarray:
        return prints.view(np.uint16).reshape(-1, BLOCKS).T

    def search(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``prints``, entry) of every pair within the radius; a pair may come twice."""
        pairs = []
        for values, (entries, bounds, full) in zip(self._blocks(prints), self.tables):
            at = np.flatnonzero(full.take(values))
            low, count = bounds[values[at]], bounds[values[at].astype(np.int64) + 1] - bounds[values[at]]
            inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            found, at = entries[np.repeat(low, count) + inside], np.repeat(at, count)
            close = np.bitwise_count(prints[at] ^ self.prints[found]) <= RADIUS
            if close.any():
                pairs.append((at[close], found[close]))
        return tuple(map(np.concatenate, zip(*pairs))) if pairs else (np.zeros(0, np.int64),) * 2


class Benchmark:
    """Items of a benchmark, indexed by window size. Items under five words are left out: they single out nothing."""

    def __init__(self, ids: list[object], texts: list[str | None], min_similarity: float) -> None:
        hashes, bounds = hash_words(pa.array(texts, pa.string()))
        items = [(i, hashes[a:b]) for i, a, b in zip(ids, bounds, bounds[1:]) if b - a >= SHINGLE]
        self.ids, self.lengths = [i for i, _ in items], [len(w) for _, w in items]
        self.weights = [shingle_weights(w) for _, w in items]
        ladder = [SHINGLE]
        while self.lengths and ladder[-1] < max(self.lengths):
            ladder.append(ladder[-1] + max(1, ladder[-1] // 5))
        entries: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for k, (_, words) in enumerate(items):
            most, starts = window_places(len(words), min_similarity)
            size = max(s for s in ladder if s <= most)
            prints = next(fingerprints(words, [size]))[1]
            entries[size] += [(k, start, int(prints[start])) for start in starts]
        self.sizes = sorted(entries)
        self.entries = {s: np.array([e[:2] for e in own], np.int64) for s, own in entries.items()}
        self.index = {s: BlockIndex(np.array([e[2] for e in own], np.uint64)) for s, own in entries.items()}

    def search(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first word, last word + 1) of every candidate passage in the texts."""
        found = set()
        step = max(SEGMENT, 8 * self.sizes[-1]) if self.sizes else 1
        for low in range(0, len(words) if self.sizes else 0, step):
            for size, prints in fingerprints(words[low : low + step + self.sizes[-1]], self.sizes):
                at, entry = self.index[size].search(prints[:step])
                if not len(at):
                    continue
                at = at + low
                text = np.searchsorted(bounds, at, side="right") - 1
                whole = at + size <= bounds[text + 1]
                items, starts = self.entries[size][entry[whole]].T
                first = at[whole] - starts
                found.update(zip(text[whole].tolist(), items.tolist(), first.tolist()))
        for text, item, first in sorted(found):
            yield text, item, max(first, int(bounds[text])), min(first + self.lengths[item], int(bounds[text + 1]))


def find_passages(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Each document of ``docs`` (doc_id, text) that holds an item of ``benchmark`` (item_id, text).

    Returns doc_id, item_id, similarity, first_word and n_words of the best
    passage. Words are compared in lower case (A-Z), white space doesn't count.
    Null and empty texts hold nothing and are held by nothing, as are items of
    under five words. Rows with a repeated or null id are searched like any
    other; other columns are ignored.
    """
    schema = T.StructType(
        [
            docs.schema["doc_id"],
            benchmark.schema["item_id"],
            T.StructField("similarity", T.DoubleType()),
            T.StructField("first_word", T.LongType()),
            T.StructField("n_words", T.LongType()),
        ]
    )
    spark, found = docs.sparkSession, docs.sparkSession.createDataFrame([], schema)
    for ids, texts in _passes(benchmark):
        items = spark.sparkContext.broadcast(Benchmark(ids, texts, min_similarity))

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    yield from _search(part, items.value, min_similarity)

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def drop_with_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no item; ids don't matter."""
    name = free_name(docs, "_text")
    found = find_passages(docs.select(text_key().alias("doc_id"), "text"), benchmark)
    return without(docs.withColumn(name, text_key()), found.select(F.col("doc_id").alias(name)), name).drop(name)


def _passes(benchmark: DataFrame) -> Iterator[tuple[list[object], list[str]]]:
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= BYTES_PER_PASS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _search(part: pa.RecordBatch, items: Benchmark, min_similarity: float) -> Iterator[pa.RecordBatch]:
    words, bounds = hash_words(part.column("text"))
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    for text, item, first, last in items.search(words, bounds):
        similarity = weighted_jaccard(items.weights[item], shingle_weights(words[first:last]))
        if similarity >= min_similarity:
            best[text, item] = max(best.get((text, item), (0.0, 0, 0)), (similarity, int(bounds[text] - first), last - first))
    if best:
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id").take(pa.array([t for t, _ in best])),
                pa.array([items.ids[i] for _, i in best]),
                pa.array([s for s, _, _ in best.values()], pa.float64()),
                pa.array([-f for _, f, _ in best.values()], pa.int64()),
                pa.array([n for _, _, n in best.values()], pa.int64()),
            ],
            names=["doc_id", "item_id", "similarity", "first_word", "n_words"],
        )

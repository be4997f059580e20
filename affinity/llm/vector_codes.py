"""Compress vectors to short codes: one byte for each part, the number of the nearest codebook entry.

Components become integers, so every distance, mean and code is exact and the
same on any cluster. Each task lays its vectors out once, part by part, in the
order of a Hilbert curve and in flat blocks that know their bounding box and
sum. A round first compares boxes with entries: an entry that is farther from
the whole box than another one's farthest corner can't be nearest to any point
inside. Blocks that are left with one entry are done, the others compare their
points with the few entries on their shortlist. Only sums for each entry leave
the tasks, and only the codebooks are sent to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.llm.common import settle

SCALE = 256
BLOCK = 64
#: Vectors that are laid out together.
GROUP = 1 << 15
#: Integer components must stay below this, so that no sum of squares leaves 64 bits.
LARGEST = 1 << 26
ARRAYS = ("points", "order", "lows", "highs", "sums")


def is_finite(vector: str) -> Column:
    """Whether the array column has a value and neither null nor non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Indexes of the rows of ``points`` (n, width) along a Hilbert curve through their bounding box."""
    n, width = points.shape
    bits = max(1, min(10, 62 // width))
    low = points.min(axis=0)
    span = np.maximum(points.max(axis=0) - low, 1)
    x = list(((points - low) * ((1 << bits) - 1) // span).T)
    # From coordinates to the curve's transposed index, one bit of all axes after the other (Skilling, 2004).
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(width):
            high = (x[i] >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(high, x[0] ^ below, x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, width):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros(n, np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    place = np.zeros(n, np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(min(width, 62)):
            place = place << 1 | ((x[i] ^ turn) >> bit) & 1
    return np.argsort(place, kind="stable")


def nearest_entries(points: np.ndarray, lows: np.ndarray, highs: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nearest entry of each point, which blocks have but one on the shortlist); ties go to the lower entry."""
    under, over = lows[:, None] - entries, highs[:, None] - entries
    least = (np.maximum(np.maximum(under, -over), 0) ** 2).sum(axis=2)
    most = (np.maximum(np.abs(under), np.abs(over)) ** 2).sum(axis=2)
    listed = least <= most.min(axis=1, keepdims=True)
    sizes = listed.sum(axis=1)
    shortlists = np.argsort(~listed, axis=1, kind="stable")
    out = np.repeat(shortlists[:, 0], BLOCK)[: len(points)]
    # Shortlists of about the same length are compared together; the entries added to shorter ones do no harm.
    rounded = np.minimum(2 ** np.ceil(np.log2(sizes)).astype(int), len(entries))
    for size in np.unique(rounded[sizes > 1]):
        blocks = np.flatnonzero((rounded == size) & (sizes > 1))
        for some in np.array_split(blocks, -(-len(blocks) * size * points.shape[1] // 16384)):
            rows = np.minimum(some[:, None] * BLOCK + np.arange(BLOCK), len(points) - 1)
            short = np.sort(shortlists[some, :size], axis=1)
            distances = ((points[rows][:, :, None] - entries[short][:, None]) ** 2).sum(axis=3)
            out[rows] = np.take_along_axis(short, distances.argmin(axis=2), axis=1)
    return out, sizes == 1


def _lay_out(parts: int, id_name: str, label_name: str):
    def group(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        vectors, n = table["vector"].chunk(0), len(table)
        sizes = np.diff(vectors.offsets.to_numpy())
        if (sizes != sizes[0]).any() or sizes[0] % parts or not sizes[0]:
            raise ValueError(f"the vectors need one length, a multiple of {parts}")
        whole = np.floor(vectors.flatten().to_numpy().astype(np.float64) * SCALE)
        if np.abs(whole).max() >= LARGEST:
            raise ValueError(f"a component is {LARGEST // SCALE} or more")
        whole = whole.astype(np.int32).reshape(n, parts, -1)
        starts = np.arange(0, n, BLOCK)
        made: dict[str, list[np.ndarray]] = {name: [] for name in ARRAYS}
        for part in range(parts):
            order = hilbert_order(whole[:, part].astype(np.int64))
            points = whole[order, part]
            made["points"].append(points)
            made["order"].append(order.astype(np.uint16))
            made["lows"].append(np.minimum.reduceat(points, starts, axis=0))
            made["highs"].append(np.maximum.reduceat(points, starts, axis=0))
            made["sums"].append(np.add.reduceat(points.astype(np.int64), starts, axis=0))
        lists = [pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), table[name].chunk(0)) for name in (id_name, label_name)]
        arrays = [pa.array([np.stack(made[name]).tobytes()], pa.binary()) for name in ARRAYS]
        return pa.RecordBatch.from_arrays([*lists, *arrays], names=["ids", "labels", *ARRAYS])

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            for low in range(0, len(batch), GROUP):
                part = batch.slice(low, GROUP)
                if rows + len(part) > GROUP:
                    yield group(waiting)
                    waiting, rows = [], 0
                waiting.append(part)
                rows += len(part)
        if rows:
            yield group(waiting)

    return lay_out


def _coded(batch: pa.RecordBatch, codebooks: np.ndarray) -> Iterator[tuple]:
    """(part, order, points, blocks' sums, codes, which blocks are settled) for each part of each group of vectors."""
    parts, _, width = codebooks.shape
    types = dict(zip(ARRAYS, (np.int32, np.uint16, np.int32, np.int32, np.int64)))
    for row in range(len(batch)):
        stored = {name: np.frombuffer(batch.column(name)[row].as_buffer(), types[name]).reshape(parts, -1) for name in ARRAYS}
        for part in range(parts):
            points, lows, highs, sums = (stored[n][part].reshape(-1, width).astype(np.int64) for n in ("points", "lows", "highs", "sums"))
            codes, settled = nearest_entries(points, lows, highs, codebooks[part])
            yield part, stored["order"][part], points, sums, codes, settled


def _sum_up(codebooks: np.ndarray):
    parts, entries, width = codebooks.shape

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each entry's number of points and their sum, over all groups of the task."""
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for part, _, points, sums, codes, settled in _coded(batch, codebooks):
                # Settled blocks count by their sums, the others point by point.
                sizes = np.diff(np.append(np.arange(0, len(points), BLOCK), len(points)))
                np.add.at(total[part], codes[::BLOCK][settled], np.column_stack([sizes, sums])[settled])
                left = np.repeat(~settled, sizes)
                np.add.at(total[part], codes[left], np.column_stack([np.ones(left.sum(), np.int64), points[left]]))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total.ravel()[slots])], names=["slot", "total"])

    return sum_up


def _encode(codebooks: np.ndarray, names: list[str]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                own = batch.slice(row, 1)
                ids, labels = own.column("ids").flatten(), own.column("labels").flatten()
                code, error = np.zeros((len(ids), len(codebooks)), np.uint8), np.zeros(len(ids), np.int64)
                for part, order, points, _, codes, _ in _coded(own, codebooks):
                    code[order, part] = codes
                    error[order] += ((points - codebooks[part][codes]) ** 2).sum(axis=1)
                text = pa.array([c.tobytes().hex() for c in code], pa.string())
                yield from pa.Table.from_arrays([ids, labels, text, pa.array(error)], names=names).to_batches(max_chunksize=10_000)

    return encode


def encode_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_name: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> tuple[DataFrame, np.ndarray]:
    """(codes, codebooks): id, label, code and error of every usable row; codebooks are (parts, entries, width) integers.

    A component x counts as floor(256 x). The codebook of each part starts as
    that part of the rows with the smallest ids and is refined ``rounds`` times:
    an entry becomes the floored mean of the parts nearest to it, and stays if
    there are none. ``code`` has two hex digits for each part, ``error`` is the
    squared distance to the entries it names.

    Rows without a vector, or with null or non-finite components, are left out;
    none at all give no codes and empty codebooks. Null labels are kept; null
    ids come last in the order of ids, repeated rows count each, and fewer rows
    than ``entries`` make fewer entries. Vectors of different lengths, or of one
    that the parts don't divide, are an error, as are components of 2**18 or
    more. Other columns are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must be from 1 to 256")
    usable = vectors.where(is_finite(vector)).select(id_name, label, F.col(vector).alias("vector"))
    first = usable.orderBy(F.col(id_name).asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    fields = [vectors.schema[id_name], vectors.schema[label]]
    out = T.StructType([*fields, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    if not first:
        return vectors.sparkSession.createDataFrame([], out), np.zeros((parts, 0, 0), np.int64)
    if len(first[0][0]) % parts or len({len(r[0]) for r in first}) > 1:
        raise ValueError(f"the vectors need one length, a multiple of {parts}")
    seeds = np.floor(np.array([r[0] for r in first], np.float64) * SCALE).astype(np.int64)
    codebooks = seeds.reshape(len(seeds), parts, -1).transpose(1, 0, 2).copy()
    lists = [T.StructField(name, T.ArrayType(f.dataType)) for name, f in zip(("ids", "labels"), fields)]
    layout = T.StructType([*lists, *(T.StructField(name, T.BinaryType()) for name in ARRAYS)])
    groups = settle(usable.mapInArrow(_lay_out(parts, id_name, label), layout))
    for _ in range(rounds):
        sums = groups.mapInArrow(_sum_up(codebooks), "slot bigint, total bigint")
        total = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), object)
        for slot, value in sums.groupBy("slot").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
            total.reshape(-1)[slot] = int(value)
        used = total[:, :, 0] > 0
        codebooks[used] = (total[used][:, 1:] // total[used][:, :1]).astype(np.int64)
    return groups.mapInArrow(_encode(codebooks, out.names), out), codebooks

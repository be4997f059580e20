"""Find near copies among vectors by descending through a graph of their neighbours.

Every vector keeps a short list of the nearest ones met so far. It meets others
in windows of vectors that stand together: at first those on the same side of
many random planes, then those that chose the same neighbour out of their
lists. All choose by one random order, so vectors with like neighbourhoods
choose alike, and neighbours of neighbours become neighbours. A vector travels
once for each choice, however many meet it, and windows have a fixed size.

A list that is full of near copies is saturated: there may be more. The near
copies on the lists tie vectors into groups, and a saturated list is enlarged to
the whole group, which is compared exactly, block by block. Before that, some
vectors are held against the whole table; if too few of their near copies are in
their groups, the descent goes on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.common import broadcast_if_small, settle
from affinity.llm.near_duplicates import components
from affinity.llm.vector_codes import is_finite

#: Unit vectors travel as integers of this length; their products are exact in single precision.
UNIT = 4000
#: Rounding error of a cosine between such vectors, at most.
MARGIN = 0.002
LIST, WINDOW, PLANES, CHOICES = 16, 768, 32, 3
BLOCK, AUDITED = 1000, 1000
NEAR = "array<struct<cosine: int, other: bigint>>"


def _matrix(binary: pa.Array) -> np.ndarray:
    """The rows of short integers that ``binary`` holds."""
    if not len(binary):
        return np.zeros((0, 0), np.float32)
    whole = b"".join(binary.to_pylist())
    return np.frombuffer(whole, np.int16).reshape(len(binary), -1).astype(np.float32)


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            vectors = batch.column("vector")
            values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            if len(values) != len(batch) * len(vectors[0]) or len(np.unique(np.diff(vectors.offsets))) > 1:
                raise ValueError("the vectors need one length")
            values = values.reshape(len(batch), -1)
            values /= np.abs(values).max(axis=1, keepdims=True)
            values *= UNIT / np.linalg.norm(values, axis=1, keepdims=True)
            short = pa.array([row.tobytes() for row in np.trunc(values).astype(np.int16)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("label"), short], names=["key", "label", "short"])


def _place(planes: np.ndarray):
    """Add the sides of random planes that a vector is on, as the bits of one number for each set of planes."""
    weights = 1 << np.arange(planes.shape[1], dtype=np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch.column("short"))
                places = np.stack([(vectors @ own.T > 0) @ weights for own in planes], axis=1)
                lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * len(planes), places.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "places"])

    return place


def _windows(group: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut rows into windows, where a new group begins if possible."""
    starts = np.append(np.flatnonzero(np.diff(group, prepend=group[:1] - 1)), len(group))
    low = 0
    while low < len(group):
        high = int(starts[np.searchsorted(starts, low + WINDOW, side="right") - 1])
        if high <= low:
            high = min(low + WINDOW, len(group))
        yield low, high
        low = high


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nearest ones that each vector meets in its window."""
    for batch in batches:
        if not len(batch):
            continue
        vectors, keys = _matrix(batch.column("short")), batch.column("key").to_numpy()
        labels = batch.column("label").dictionary_encode().indices.to_numpy()
        for low, high in _windows(batch.column("place").to_numpy()):
            own, label = keys[low:high], labels[low:high]
            cosines = vectors[low:high] @ vectors[low:high].T
            cosines[(label[:, None] != label) | (own[:, None] == own)] = 0
            most = min(LIST, high - low)
            best = np.argpartition(-cosines, most - 1, axis=1)[:, :most]
            cosine = np.take_along_axis(cosines, best, axis=1)
            met = cosine > 0
            near = pa.StructArray.from_arrays([pa.array(cosine[met].astype(np.int32)), pa.array(own[best][met])], names=["cosine", "other"])
            offsets = np.concatenate([[0], np.cumsum(met.sum(axis=1))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.ListArray.from_arrays(offsets, near)], names=["key", "near"])


def _neighbours(placed: DataFrame, rows: int, before: DataFrame | None) -> DataFrame:
    """(key, near): the nearest ones out of the lists ``before`` and of those met where ``placed`` puts each vector."""
    tasks = -(-rows // 20_000)
    sorted_rows = placed.repartitionByRange(tasks, "label", "place", "key").sortWithinPartitions("label", "place", "key")
    met = sorted_rows.mapInArrow(_meet, f"key bigint, near {NEAR}")
    lists = met if before is None else before.unionByName(met)
    merged = F.sort_array(F.array_distinct(F.flatten(F.collect_list("near"))), asc=False)
    return settle(lists.groupBy("key").agg(F.slice(merged, 1, LIST).alias("near")))


def _descend(short: DataFrame, rows: int, near: DataFrame | None, seed: int, trees: int = 4, rounds: int = 3) -> DataFrame:
    """Lists of neighbours, started or continued with new planes and refined for some rounds."""
    drawn = short.orderBy(F.xxhash64("key", F.lit(seed)), "key").limit(2 * PLANES * trees).select("short").toArrow()["short"]
    drawn = _matrix(drawn.combine_chunks())
    # Planes lie between two vectors of the table, so they part it wherever it lies.
    sides = np.resize(drawn, (2 * PLANES * trees, drawn.shape[1])).reshape(2, trees, PLANES, -1)
    planes = sides[0] - np.roll(sides[1], 1, axis=1)
    placed = short.mapInArrow(_place(planes), "key bigint, label string, short binary, places array<bigint>")
    near = _neighbours(placed.select("key", "label", "short", F.explode("places").alias("place")), rows * trees, near)
    for turn in range(rounds):
        def choice(k: int):
            order = F.transform("near", lambda x: F.struct(F.xxhash64(x.other, F.lit(f"{seed} {turn} {k}")), x.other.alias("other")))
            own = F.struct(F.xxhash64("key", F.lit(f"{seed} {turn} {k}")), F.col("key").alias("other"))
            return F.least(F.array_min(order), own).other

        chosen = near.select("key", F.array_distinct(F.array(*(choice(k) for k in range(CHOICES)))).alias("places"))
        placed = short.join(chosen, "key").select("key", "label", "short", F.explode("places").alias("place"))
        near = _neighbours(placed, rows * CHOICES, near)
    return near


def _audit(short: DataFrame, groups: DataFrame, threshold: float, seed: int) -> float:
    """Share of the near copies of some vectors that are in the same group; 1 if they have none."""
    grouped = short.join(groups, "key", "left").select("key", "label", "short", F.coalesce("component", "key").alias("component"))
    asked = grouped.orderBy(F.xxhash64("key", F.lit(-seed)), "key").limit(AUDITED).toArrow().combine_chunks()
    vectors, least = _matrix(asked["short"].combine_chunks()), (threshold + MARGIN) * UNIT**2
    keys, component = asked["key"].to_numpy(), asked["component"].to_numpy()
    labels = np.array(asked["label"].to_pylist(), object)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = found = 0
        for batch in batches:
            if len(batch):
                near = _matrix(batch.column("short")) @ vectors.T >= least
                rows, columns = np.nonzero(near)
                own = np.array(batch.column("label").to_pylist(), object)[rows] == labels[columns]
                own &= batch.column("key").to_numpy()[rows] != keys[columns]
                total += int(own.sum())
                found += int((own & (batch.column("component").to_numpy()[rows] == component[columns])).sum())
        yield pa.RecordBatch.from_pydict({"total": [total], "found": [found]})

    total, found = grouped.mapInArrow(count, "total bigint, found bigint").agg(F.sum("total"), F.sum("found")).first()
    return found / total if total else 1.0


def _compare(threshold: float):
    def compare(group: pa.Table) -> pa.Table:
        """Links between the vectors of two blocks, or within one; and the smallest key that each hangs together with."""
        keys, block, copies = (group[n].to_numpy() for n in ("key", "block", "copies"))
        vectors = group["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(group), -1)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        linked = vectors @ vectors.T >= threshold
        if group["first"][0].as_py() != group["second"][0].as_py():
            linked &= block[:, None] != block
        np.fill_diagonal(linked, False)
        root, before = keys, None
        while before is None or (root != before).any():
            before = root
            root = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
        return pa.table({"key": keys, "root": root, "links": (linked @ copies).astype(np.int64)})

    return compare


def _links(points: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """(key, component, n_links) of the vectors of ``groups``, all pairs of a group compared in blocks."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = points.join(groups, "key").join(sizes, "component")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    first, second = F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")
    pairs = dealt.select("component", first, second, "block", "key", "copies", "vector")
    links = settle(pairs.groupBy("component", "first", "second").applyInArrow(_compare(threshold), "key bigint, root bigint, links bigint"))
    counts = links.groupBy("key").agg(F.sum("links").alias("n_links"))
    tied = components(links.where("key != root").select(F.col("key").alias("a"), F.col("root").alias("b")))
    return counts.join(tied, F.col("key") == F.col("node"), "left").select("key", F.coalesce("component", "key").alias("component"), "n_links")


def near_copies(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.995,
    id_name: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """id, n_links, component_id and kept for every row of ``vectors``.

    Rows with the same label link if the cosine of their vectors is
    ``threshold`` or more; links tie rows into components, named by their
    smallest id; ``kept`` is true for rows with that id. ``recall`` is the share
    of links that an audit must find before the search ends.

    Rows link with nothing if the label or the vector is null, if a component
    is null or not finite, or if all are zero. Equal vectors take part as one
    and link with each other, as repeated rows do. A null id names no component
    while there is another; an empty table gives an empty result; vectors of
    different lengths are an error. Other columns are ignored.
    """
    # Adding 0 makes negative zeros positive, so equal vectors have equal keys.
    own = F.transform(vector, lambda x: x + F.lit(0).cast("float"))
    usable = F.col(label).isNotNull() & is_finite(vector) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_name).alias("id"), F.when(usable, F.xxhash64(label, own)).alias("key"), F.col(label).cast("string").alias("label"), F.col(vector).alias("vector")
    )
    alike = rows.where("key is not null").groupBy("key")
    points = settle(alike.agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("id")))
    n = points.count()
    if n:
        short = settle(points.select("key", "label", "vector").mapInArrow(_shorten, "key bigint, label string, short binary"))
        near, seed = None, 0
        while True:
            near = _descend(short, n, near, seed)
            close = near.select("key", F.explode("near").alias("x")).where(F.col("x.cosine") >= (threshold - MARGIN) * UNIT**2)
            groups = settle(components(close.select(F.col("key").alias("a"), F.col("x.other").alias("b"))).withColumnRenamed("node", "key"))
            seed += 1
            if _audit(short, groups, threshold, seed) >= recall:
                break
        linked = _links(points, groups, threshold)
    else:
        linked = vectors.sparkSession.createDataFrame([], "key bigint, component bigint, n_links bigint")
    found = points.join(linked, "key", "left").select(
        "key", "id", F.coalesce("component", "key").alias("component"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    found = settle(found.where("n_links > 0"))
    names = found.groupBy("component").agg(F.min("id").alias("component_id"))
    named = settle(found.join(names, "component").select("key", "n_links", "component_id"))
    out = rows.select("id", "key").join(broadcast_if_small(named), "key", "left")
    component = F.coalesce("component_id", "id")
    return out.select(
        F.col("id").alias(id_name), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )

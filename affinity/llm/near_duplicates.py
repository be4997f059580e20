"""Join documents whose sets of five-word runs have a Jaccard similarity of 0.8 or more.

Each text gets a MinHash signature, cut into bands; texts that agree in a whole
band are candidates. Bands are as long as they can be while a pair just at the
threshold agrees in one with the target probability. Candidates that hang together are
brought to one place once and every pair of them is verified on the texts.
Copies take part as one text, so a text copied a million times costs no more
than another, and large groups are cut into blocks that are compared in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.common import broadcast_if_small, free_name, row_key, settle, text_key, without
from affinity.llm.words import hash_runs, hash_words, mix, slices

SHINGLE = 5
TREES, LONGEST_PREFIX = 20, 16
#: Texts and bytes that a block of a large group has about; a task compares two blocks.
BLOCK_TEXTS, BLOCK_BYTES = 1000, 8 << 20
COLUMNS = 2048


def prefix_length(threshold: float, recall: float, trees: int = TREES) -> int:
    """Shorten the prefix until pairs at ``threshold`` share one in some tree with probability ``recall``."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds) of the texts' five-word runs; a shorter text is one run, an empty one too."""
    words, bounds = hash_words(texts)
    counts = np.diff(bounds)
    runs = np.maximum(counts - SHINGLE + 1, 1)
    ends = np.cumsum(runs)
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    whole = hash_runs(words, SHINGLE)
    starts = np.repeat(bounds[:-1], runs) + np.arange(len(out)) - np.repeat(ends - runs, runs)
    full = np.repeat(counts >= SHINGLE, runs)
    out[full] = whole[starts[full]]
    for i in np.flatnonzero((counts < SHINGLE) & (counts > 0)):
        out[ends[i] - 1] = hash_runs(words[bounds[i] : bounds[i + 1]], int(counts[i]))[0]
    return out, np.concatenate([[0], ends])


def prefixes(texts: pa.Array, length: int, trees: int = TREES) -> np.ndarray:
    """A hash for each text and tree of the first ``length`` values of its signature there."""
    runs, bounds = shingles(texts)
    low = (runs >> np.uint64(32)).astype(np.uint32)
    factors = mix(np.arange(1, trees * length + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    out = np.zeros((len(texts), trees), np.uint64)
    for k, factor in enumerate(factors):
        tree = k // length
        least = np.minimum.reduceat(low * factor, bounds[:-1])
        out[:, tree] = mix(out[:, tree] + least + np.uint64(tree + 1))
    return out


def _sign(length: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                if len(part):
                    own = prefixes(part.column("text"), length).view(np.int64)
                    rows = pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * own.shape[1], own.ravel())
                    yield pa.RecordBatch.from_arrays([part.column("key"), rows], names=["key", "prefixes"])

    return sign


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``edges`` (a, b); a component is named by its smallest node.

    Every round takes the smallest name among a node's neighbours, then that name's own name.
    """
    both = settle(edges.union(edges.select("b", "a")).distinct())
    names = settle(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(names, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        nearest = names.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("name")
        )
        above = names.select(F.col("node").alias("above"), F.col("component").alias("top"))
        moved = nearest.join(above, F.col("name") == F.col("above"), "left")
        found = settle(moved.select("node", "old", F.least("name", F.coalesce("top", "name")).alias("component")))
        names = found.select("node", "component")
        if found.where("old != component").isEmpty():
            return names


def similar_pairs(texts: pa.Array, threshold: float) -> np.ndarray:
    """Square matrix: which texts have at least ``threshold`` of their runs in common."""
    runs, bounds = shingles(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((owner, runs))
    runs, owner = runs[order], owner[order]
    once = np.ones(len(runs), bool)
    once[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    runs, owner = runs[once], owner[once]
    sizes = np.bincount(owner, minlength=len(texts))
    column = np.cumsum(np.concatenate([[False], runs[1:] != runs[:-1]]))
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(texts), len(texts)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        held = np.zeros((len(texts), min(COLUMNS, int(column[-1]) + 1 - low)), np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        common += held @ held.T
    return common >= threshold * (sizes[:, None] + sizes - common) - 1e-6


def _verify(threshold: float):
    def verify(group: pa.Table) -> pa.Table:
        """Links of the texts of two blocks, or of one with itself; and the smallest text that each hangs together with."""
        group = group.combine_chunks()
        keys, block = group["key"].to_numpy(), group["block"].to_numpy()
        linked = similar_pairs(group["text"].chunk(0) if group["text"].num_chunks else pa.array([], pa.string()), threshold)
        if len(np.unique(block)) > 1:
            linked &= block[:, None] != block
        elif group["first"][0].as_py() != group["second"][0].as_py():
            linked[:] = False  # the other block is empty
        np.fill_diagonal(linked, False)
        root, before = keys, None
        while before is None or (root != before).any():
            before = root
            root = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
        return pa.table({"key": keys, "root": root, "links": linked.sum(axis=1).astype(np.int64)})

    return verify


def find_links(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """(key, root, links) of every text that may have a similar one; ``docs`` has key and text.

    A text of a large group has several rows, whose links add up.
    """
    signed = docs.mapInArrow(_sign(prefix_length(threshold, recall)), "key bigint, prefixes array<bigint>")
    nodes = settle(signed.dropDuplicates(["key"])).select("key", F.explode("prefixes").alias("prefix"))
    shared = nodes.groupBy("prefix").agg(F.min("key").alias("leader"), F.count("*").alias("n")).where("n > 1")
    candidates = components(nodes.join(shared, "prefix").where("key != leader").select(F.col("key").alias("a"), F.col("leader").alias("b")))
    candidates = candidates.withColumnRenamed("node", "key")
    texts = settle(docs.join(broadcast_if_small(candidates), "key").dropDuplicates(["key"]))
    size = F.greatest(F.count("*") / BLOCK_TEXTS, F.sum(F.octet_length("text")) / BLOCK_BYTES)
    groups = texts.groupBy("component").agg(F.ceil(size).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = texts.join(groups, "component").withColumn("block", block).withColumn("other", F.explode(others))
    pairs = dealt.select(
        "component", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "key", "text"
    )
    return settle(pairs.groupBy("component", "first", "second").applyInArrow(_verify(threshold), "key bigint, root bigint, links bigint"))


def _classes(docs: DataFrame, threshold: float, recall: float) -> DataFrame:
    """doc_id, key (the text's hash), class and n_links of every row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", text_key().alias("key"), text.alias("text"))
    links = find_links(keyed.select("key", "text"), threshold, recall)
    edges = links.where("key != root").select(F.col("key").alias("a"), F.col("root").alias("b"))
    counts = links.groupBy("key").agg(F.sum("links").alias("n_links"))
    linked = counts.join(components(edges), F.col("key") == F.col("node")).select("key", "component", "n_links")
    rows = keyed.select("doc_id", "key").join(linked, "key", "left")
    return settle(rows.select("doc_id", "key", F.coalesce("component", "key").alias("class"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id, class_id and n_links.

    Documents that similar texts connect form a class, named by its smallest
    doc_id; ``n_links`` counts the other texts of the corpus that are similar
    to the document's own (copies of one text count once). Words are compared
    in lower case (A-Z). A text of under five words is similar only to the
    same words; null and empty texts are copies of each other. Repeated rows
    share a class; a null id gets a class but names none. Other columns are
    ignored.
    """
    rows = _classes(docs, threshold, recall)
    names = rows.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return rows.join(names, "class").select("doc_id", "class_id", "n_links")


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """The rows of ``docs``, with all their columns, less near copies: of each class one row stays.

    It is that of the smallest doc_id; a row without an id stays only if no row of
    its class has one. Rows are told apart by id and text, so different texts may share an id.
    """
    name = free_name(docs, "_row")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    rows = _classes(docs, threshold, recall).select("class", row.alias("row"))
    best = rows.groupBy("class").agg(F.min("row").alias("best"))
    key = lambda r: F.xxhash64(f"{r}.unnamed", f"{r}.doc_id", f"{r}.key").alias(name)
    others = rows.join(best, "class").where(~F.col("row").eqNullSafe(F.col("best"))).select(key("row"))
    kept = without(docs.withColumn(name, row_key()), others, name)
    repeated = settle(rows.groupBy("row").count().where("count > 1").select(key("row")))
    if repeated.isEmpty():
        return kept.drop(name)
    several = kept.join(broadcast_if_small(repeated), name, "left_semi").dropDuplicates([name])
    return without(kept, repeated, name).unionByName(several).drop(name)

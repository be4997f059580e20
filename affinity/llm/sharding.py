"""Deal a corpus into shards of equal bytes by sampled splitters.

Records are ordered by a hash of their text, then by id, so copies of a text
lie side by side. A sample drawn in proportion to record size gives the
splitters of many ranges; a range that turns out overfull is sampled again and
subdivided. Exact byte counts per range then tell every record its position in
the whole order, and the shards are equal slices of it.
"""

from __future__ import annotations

import bisect

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.llm.common import settle

#: Sampled keys for each splitter that is kept; more make the ranges more even.
SAMPLES_PER_RANGE = 16
#: Splitters compared in one step when a record looks for its range.
STRIDE = 32


def record_sizes(docs: DataFrame, overhead: int = 8) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text plus ``overhead``), text_crc32 and the two-part sort key."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(
        F.col("doc_id"),
        (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.struct(F.xxhash64(text).alias("text"), F.xxhash64(F.col("doc_id")).alias("id")).alias("key"),
    )


def _range_of(key: Column, splitters: list[tuple[int, int]]) -> Column:
    """Number of splitters at or below ``key``, found in two short scans."""
    if not splitters:
        return F.lit(0)

    def among(points: list[tuple[int, int]]) -> Column:
        text, number = (F.lit([p[i] for p in points]).cast("array<bigint>") for i in (0, 1))
        return F.arrays_zip(text.alias("text"), number.alias("id"))

    below = lambda points: F.size(F.filter(points, lambda p: F.struct(p["text"].alias("text"), p["id"].alias("id")) <= key))
    coarse = below(among(splitters[::STRIDE]))
    fine = below(F.slice(among(splitters), F.greatest((coarse - 1) * STRIDE + 1, F.lit(1)), STRIDE))
    return F.when(coarse == 0, 0).otherwise((coarse - 1) * STRIDE + fine)


def _sample_keys(records: DataFrame, per_byte: Column, seed: int) -> list[tuple[int, int]]:
    """Keys drawn with probability size x ``per_byte``; the draw depends on the key alone, so a retry repeats it."""
    draw = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(1 << 30)) / float(1 << 30)
    rows = records.where(draw < F.col("size") * per_byte).select("key.text", "key.id").collect()
    return sorted({(r["text"], r["id"]) for r in rows})


def find_splitters(records: DataFrame, total: int, ranges: int, rounds: int = 3) -> list[tuple[int, int]]:
    """Splitters of about ``ranges`` ranges of even bytes; overfull ranges are sampled anew and subdivided."""
    target = max(total / ranges, 1)
    keys = _sample_keys(records, F.lit(SAMPLES_PER_RANGE / target), seed=0)
    splitters = keys[SAMPLES_PER_RANGE :: SAMPLES_PER_RANGE]
    for seed in range(1, rounds):
        found = records.groupBy(_range_of(F.col("key"), splitters).alias("range")).agg(F.sum("size").alias("bytes"))
        overfull = {r["range"] for r in found.where(F.col("bytes") > 2 * target).collect()}
        if not overfull:
            break
        inside = records.where(_range_of(F.col("key"), splitters).isin(*overfull))
        more = _sample_keys(inside, F.lit(SAMPLES_PER_RANGE / target), seed=seed)
        by_range: dict[int, list[tuple[int, int]]] = {}
        for key in more:
            by_range.setdefault(bisect.bisect_right(splitters, key), []).append(key)
        splitters = sorted({*splitters, *(k for own in by_range.values() for k in own[SAMPLES_PER_RANGE :: SAMPLES_PER_RANGE])})
    return splitters


def shard_by_bytes(docs: DataFrame, shards: int = 24, rows_per_range: int = 1_000_000) -> DataFrame:
    """Every record of ``docs`` (doc_id, text) with its shard and its place there.

    Returns doc_id, size, text_crc32, shard (0 to ``shards`` - 1) and slot
    (gapless from 0 in each shard). Shards differ by about one record in bytes.
    Copies of a text share a shard unless a shard ends among them. A null text
    counts as empty; null ids and repeated rows are records like any other; an
    empty table gives an empty result; other columns are ignored.
    """
    records = settle(record_sizes(docs))
    total, rows = records.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    splitters = find_splitters(records, total, ranges=max(8 * shards, rows // rows_per_range))
    records = records.withColumn("range", _range_of(F.col("key"), splitters))
    # One small row for each range: how many bytes and rows stand before it.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = records.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = ranges.select(
        "range",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
    )
    inside = Window.partitionBy("range").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    placed = settle(
        records.join(F.broadcast(starts), "range").select(
            "doc_id",
            "size",
            "text_crc32",
            F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.count("*").over(inside) - 1).alias("place"),
        )
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )

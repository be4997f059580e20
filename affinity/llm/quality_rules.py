"""Reject documents by counts of their own words and by lines that many documents of a source share.

Lines are hashed after normalising. A line found in many different texts of
one source is boilerplate there and is removed; documents that lose most of
their text with such lines are depleted and go.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.llm.common import WHITE_SPACE, broadcast_if_small, free_name, row_key, settle

SYMBOLS = "#*$%&|<>"
WINDOW = 5


def word_hashes(text: Column) -> Column:
    """Hashes of the words between white space, in order."""
    blanks = F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE))
    return F.array_remove(F.transform(F.split(blanks, " "), lambda w: F.xxhash64(w)), F.xxhash64(F.lit("")))


def window_hashes(hashes: Column) -> Column:
    """A hash for each run of five words; none for shorter texts."""
    starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
    return F.when(F.size(hashes) >= WINDOW, windows).otherwise(F.array().cast("array<bigint>"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time."""
    return F.get(F.transform(F.array(value), use), 0)


def repeated_words(windows: Column) -> Column:
    """Words that lie in a window found more than once.

    Only texts with a repeated window pay for the sort that finds its places.
    """
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def places(pairs: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(pairs, j)["h"] == F.get(pairs, i)["h"], F.lit(False))
        marked = F.transform(pairs, lambda p, i: F.when(same(i, i + 1) | ((i > 0) & same(i, i - 1)), p["i"]))
        return F.array_sort(F.filter(marked, lambda i: i.isNotNull()))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda a, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - a, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    unique = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(unique, F.lit(0)).otherwise(_once(placed, lambda p: _once(places(p), covered)))


def line_hash(line: Column) -> Column:
    """Lines are compared in lower case, without white space and with every digit as 0."""
    return F.xxhash64(F.translate(F.lower(line), "123456789" + WHITE_SPACE, "0" * 9))


def without_lines(text: Column, hashes: Column) -> Column:
    """``text`` less the lines whose hashes are given, the others as they were."""
    left = F.filter(F.split(text, "\n", -1), lambda s: ~F.array_contains(hashes, line_hash(s)))
    return F.when(hashes.isNull(), text).otherwise(F.array_join(left, "\n"))


def measure(docs: DataFrame) -> DataFrame:
    """One narrow row for each document: its counts, and ``hashes`` and lengths (``chars``) of its lines."""
    text = F.coalesce(F.col("text"), F.lit(""))
    length_without = lambda value, chars: F.length(F.translate(value, chars, ""))
    lines = F.filter(F.split(text, "\n", -1), lambda s: F.btrim(s, F.lit(WHITE_SPACE)) != "")
    counted = docs.select(
        _key().alias("key"),
        F.col("source").alias("host"),
        F.xxhash64(text).alias("text_hash"),
        length_without(text, WHITE_SPACE).cast("long").alias("word_chars"),
        (F.length(text) - length_without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        word_hashes(text).alias("hashes"),
        lines.alias("lines"),
    )
    return counted.withColumn("windows", window_hashes(F.col("hashes"))).select(
        "key",
        "host",
        "text_hash",
        F.size("hashes").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        F.transform("lines", line_hash).alias("hashes"),
        F.transform("lines", lambda s: length_without(s, WHITE_SPACE)).alias("chars"),
    )


def shared_lines(measured: DataFrame, min_texts: int) -> DataFrame:
    """(host, line) of lines in at least ``min_texts`` different texts of the host, however many it has."""
    own = measured.select("host", "text_hash", F.array_distinct("hashes").alias("hashes"))
    texts = own.groupBy("host", "text_hash").agg(F.first("hashes").alias("hashes"))
    found = texts.select("host", F.explode("hashes").alias("line")).groupBy("host", "line").agg(F.count("*").alias("found"))
    return found.where(F.col("found") >= min_texts).select("host", "line")


def _key() -> Column:
    """Rows with the same key have the same id, source and text, and so the same verdict."""
    return F.xxhash64(F.col("source").isNull(), "source", row_key())


def judge(
    docs: DataFrame,
    min_words: int = 10,
    max_repeated: int = 20,
    min_texts: int = 20,
    max_lost: float = 0.5,
) -> DataFrame:
    """Counts, verdict and ``shared`` (hashes of the lines to remove, or null) for each key of ``docs``."""
    every = settle(measure(docs))
    boilerplate = broadcast_if_small(settle(shared_lines(every, min_texts)))
    measured = every.dropDuplicates(["key"])
    lines = measured.select("key", "host", F.explode(F.arrays_zip("hashes", "chars")).alias("l"))
    lines = lines.select("key", "host", F.col("l.hashes").alias("line"), "l.chars")
    hit = (F.col("l.line") == F.col("b.line")) & F.col("l.host").eqNullSafe(F.col("b.host"))
    found = lines.alias("l").join(boilerplate.alias("b"), hit, "left_semi")
    lost = found.groupBy("key").agg(F.sum("chars").alias("lost_chars"), F.collect_set("line").alias("shared"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    judged = (
        measured.drop("hashes", "chars")
        .join(lost, "key", "left")
        .withColumn("lost_chars", F.coalesce("lost_chars", F.lit(0)).cast("long"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_chars") <= max_lost * F.col("word_chars")))
    )
    return judged.drop("host")


def apply_rules(docs: DataFrame, **limits: float) -> DataFrame:
    """Counts, verdict and remaining text for every row of ``docs`` (doc_id, text, source).

    ``base_failed``: under ``min_words`` words, or over ``max_repeated`` percent
    of them in repeated five-word windows. ``lost_chars``: characters in lines that
    ``min_texts`` different texts of the source share (copies of a text count
    once, so a text isn't lost for being copied). ``kept``: not failed and at
    most ``max_lost`` of the characters lost. ``text``: a kept document's text
    without the shared lines; null for the others.

    A null text counts as empty, a null source as a source of its own. Repeated
    rows and ids are judged row by row; other columns are ignored.
    """
    rows = docs.select(_key().alias("key"), "doc_id", F.col("source").alias("host"), "text")
    text = F.when(F.col("kept"), without_lines(F.col("text"), F.col("shared"))).alias("text")
    judged = judge(docs, **limits)
    counts = [c for c in judged.columns if c not in ("key", "shared")]
    return rows.join(judged, "key").select("doc_id", "host", *counts, text)


def keep_ruled(docs: DataFrame, **limits: float) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns, less the lines that their source's texts share."""
    name, verdict = free_name(docs, "_judged"), free_name(docs, "_verdict")
    changed = judge(docs, **limits).where("NOT kept OR shared IS NOT NULL")
    changed = settle(changed.select(F.col("key").alias(name), F.struct("kept", "shared").alias(verdict)))
    marked = docs.withColumn(name, _key()).join(broadcast_if_small(changed), name, "left")
    kept = marked.where(F.coalesce(F.col(f"{verdict}.kept"), F.lit(True)))
    return kept.withColumn("text", without_lines(F.col("text"), F.col(f"{verdict}.shared"))).select(docs.columns)

"""Score texts with a Katz backoff model of three-word runs learned from the corpus itself.

Seen runs get Good-Turing discounted relative frequencies. What the discounts
take from a context is spread over the words not seen after it, in proportion
to their probability after the context without its first word, and so on down
to the words alone. Each context's probabilities sum to one.

Counts, discounts and weights never meet in one place. Tokens are dealt to
buckets by the word before them, so a bucket has every run with its middle word;
it asks the buckets of the single words for these words' counts, and adds up
what its tokens contribute to each document. Documents then sum their buckets'
parts. A word too frequent for one bucket is cut by the word before it. The
counts of what follows such a word are summed where the single words' are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.llm.common import settle
from affinity.llm.words import hash_words, mix, slices

#: Counts above this are trusted as they are.
LARGEST_DISCOUNTED = 5
#: Bytes of text whose tokens a bucket gets, about: what a task can hold.
BUCKET_BYTES = 12 << 20
#: Bytes of text that are dealt together.
PART_BYTES = 8 << 20
#: A word before more tokens than these is cut into parts of half as many.
MOST_TOKENS = 1_500_000
#: One word in so many is looked at to find the frequent ones.
SAMPLED = 16
#: So many common words are sent as two bytes, others as their hash.
COMMON = 65_000
#: Buckets of tokens for each bucket of single words, which hold less.
TOKENS_TO_WORDS = 8
#: Words are known by this many bits of their hash.
WORD_BITS = 56
START, END = (np.uint64(mark) for mark in mix(np.array([1, 2], np.uint64)) >> np.uint64(64 - WORD_BITS))


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=1)


def to_bytes(values: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second and so on, compressed."""
    return _compressor().compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes())


def from_bytes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def edges(buckets: int) -> np.ndarray:
    """Where each bucket's hashes start."""
    return np.array([(i << WORD_BITS) // buckets for i in range(buckets + 1)], np.uint64)


def frequent_words(docs: DataFrame, most: int) -> tuple[dict[int, int], np.ndarray]:
    """Words that stand before more than ``most`` tokens, about, with the number of parts to cut each into; and 0 and the COMMON words.

    Of the former there is less than one for each ``most`` tokens of the corpus.
    The estimate decides only where and how tokens are sent, never a count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", PART_BYTES):
                if len(part):
                    words = hash_words(part.column("text"))[0] >> np.uint64(64 - WORD_BITS)
                    words = np.concatenate([words, np.full(len(part), START)])
                    chosen = np.random.default_rng(len(words)).integers(0, len(words), -(-len(words) // SAMPLED))
                    found, n = np.unique(words[chosen], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["word", "n"])

    found = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg((F.sum("n") * SAMPLED).alias("n"))
    found = settle(found)
    cuts = {r["word"]: -(-2 * r["n"] // most) for r in found.where(F.col("n") > most).toLocalIterator()}
    common = [r["word"] for r in found.orderBy(F.desc("n"), "word").limit(COMMON).collect()]
    return cuts, np.array(sorted({0, int(START), int(END), *common}), np.uint64)


TOKENS = (
    "bucket int, part string, contexts binary, repeats binary, words binary, rare_words binary, befores binary, rare_befores binary, doc_at binary, "
    "doc_ids array<bigint>, held_out array<boolean>, n_tokens array<bigint>"
)


def _deal(buckets: int, cuts: dict[int, int], common: Broadcast[np.ndarray]):
    """The documents' tokens with two words before each, one row for each bucket and some thousand documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", PART_BYTES):
                if len(part):
                    yield from _deal_part(part, buckets, cuts, common.value)

    return run


def _places(contexts: np.ndarray, befores: np.ndarray, docs: np.ndarray, cuts: dict[int, int]) -> np.ndarray:
    """What decides a token's bucket: its context, and for a frequent one also the word before that or, at a text's start, the text."""
    places = contexts.copy()
    for word, parts in cuts.items():
        at = np.flatnonzero(contexts == np.uint64(word))
        own = mix(docs[at].astype(np.uint64)) if word == int(START) else befores[at]
        places[at] = mix(np.uint64(word) + own % np.uint64(parts)) >> np.uint64(64 - WORD_BITS)
    return places


def _deal_part(part: pa.RecordBatch, buckets: int, cuts: dict[int, int], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    hashes, bounds = hash_words(part.column("text"))
    lengths = np.diff(bounds) + 1
    ends = np.cumsum(lengths) - 1
    words = np.full(ends[-1] + 1, END)
    words[np.delete(np.arange(len(words)), ends)] = hashes >> np.uint64(64 - WORD_BITS)
    codes = np.minimum(np.searchsorted(common, words), len(common) - 1).astype(np.uint16)
    codes[common[codes] != words] = 0

    def before(values: np.ndarray, start: int) -> np.ndarray:
        """Each token's predecessor in its text."""
        moved = np.concatenate([[start], values[:-1]]).astype(values.dtype)
        moved[ends[:-1] + 1] = start
        return moved

    contexts, start = before(words, START), np.searchsorted(common, START)
    befores, before_codes = before(contexts, START), before(before(codes, start), start)
    held_out = part.column("held_out").to_numpy(zero_copy_only=False)
    docs = np.repeat(np.arange(len(lengths)) * 2 + held_out, lengths).astype(np.uint32)  # the last bit says held out
    places = _places(contexts, befores, docs, cuts)
    # Within a place, tokens go by the first bits of the word before, which compresses better.
    order = np.argsort(places << np.uint64(64 - WORD_BITS) | befores >> np.uint64(2 * WORD_BITS - 64))
    bounds = np.searchsorted(places[order], edges(buckets))
    del places
    name, rows = f"{part.column('first')[0].as_py()}-{part.column('row')[0].as_py()}", []
    for bucket, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if a == b and bucket:
            continue
        own = order[a:b]
        after, own_codes, codes_before = contexts[own], codes[own], before_codes[own]
        starts = np.flatnonzero(np.concatenate([[True], after[1:] != after[:-1]])[: b - a])
        rows.append(
            {
                "bucket": bucket,
                "part": name,
                "contexts": to_bytes(after[starts]),
                "repeats": to_bytes(np.diff(starts, append=b - a).astype(np.uint32)),
                "words": to_bytes(own_codes),
                "rare_words": to_bytes(words[own[own_codes == 0]]),
                "befores": to_bytes(codes_before),
                "rare_befores": to_bytes(befores[own[codes_before == 0]]),
                "doc_at": to_bytes(docs[own]),
            }
        )
    rows[0] |= {"doc_ids": part.column("doc_id").to_pylist(), "held_out": held_out.tolist(), "n_tokens": lengths.tolist()}
    for low in range(0, len(rows), 100):
        yield pa.RecordBatch.from_pylist(rows[low : low + 100], TOKEN_SCHEMA)


ARROW = {"int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}


def arrow_schema(ddl: str) -> pa.Schema:
    kinds = [c.split() for c in ddl.split(", ")]
    return pa.schema([(n, pa.list_(ARROW[k[6:-1]]) if k.startswith("array") else ARROW[k]) for n, k in kinds])


TOKEN_SCHEMA = arrow_schema(TOKENS)
COUNTS = (
    "word_bucket int, bucket int, context bigint, words binary, counts binary, "
    "pairs_seen array<bigint>, runs_seen array<bigint>, tokens bigint, types bigint, sums array<bigint>"
)


def number(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different key stands first, and every key's number among them."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    numbers = np.empty(len(order), np.int32)
    numbers[order] = np.cumsum(new, dtype=np.int32) - 1
    return order[new], numbers


def seen_times(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, ... up to one more than the largest discounted."""
    return np.bincount(np.minimum(counts, LARGEST_DISCOUNTED + 2), minlength=LARGEST_DISCOUNTED + 3)[1:-1]


class Runs:
    """All tokens of a bucket with the words before them.

    ``context``, ``word`` and ``counts`` (in the training texts) are of each
    different pair. ``pair``, ``run_context`` and ``run_counts`` are of each
    different run of three words; ``run`` and ``docs`` are of each token.
    """

    def __init__(self, table: pa.Table, common: np.ndarray) -> None:
        rows = self.rows = table.to_pylist()
        column = lambda name, kind: [from_bytes(r.pop(name), kind) for r in rows]
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        docs = column("doc_at", np.uint32)
        self.sizes, self.docs = [len(d) for d in docs], join(docs, np.uint32)
        contexts = join([np.repeat(c, n) for c, n in zip(column("contexts", np.uint64), column("repeats", np.uint32))], np.uint64)

        def hashes(name: str) -> np.ndarray:
            codes = join(column(name, np.uint16), np.uint16)
            found = common[codes]
            found[codes == 0] = join(column(f"rare_{name}", np.uint64), np.uint64)
            return found

        words = hashes("words")
        training = (self.docs & 1) == 0
        with np.errstate(over="ignore"):
            first, pair = number(mix(contexts) + words)
            self.context, self.word = contexts[first], words[first]
            self.counts = np.bincount(pair[training], minlength=len(first))
            del contexts, words
            befores = hashes("befores")
            first, self.run = number(mix(pair.astype(np.uint64)) + befores)
            self.pair = pair[first]
            self.run_context = number(mix(self.context[self.pair]) + befores[first])[1]
        self.run_counts = np.bincount(self.run[training], minlength=len(first))
        self.run_counts[self.context[self.pair] == START] = 0  # a first word has no second word before it


def _wanted_words(buckets: int, cuts: dict[int, int], common: Broadcast[np.ndarray]):
    """A bucket's words with their counts there, for each bucket of words; apart for those after each frequent word.

    Also how many pairs and runs were seen 1, 2, ... times.
    """

    def run(table: pa.Table) -> pa.Table:
        runs, own, rows = Runs(table, common.value), table["bucket"][0].as_py(), []

        def ask(context: int | None, words: np.ndarray, counts: np.ndarray) -> None:
            bounds = np.searchsorted(words, edges(buckets))
            for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                if a < b:
                    rows.append({"word_bucket": i, "bucket": own, "context": context, "words": to_bytes(words[a:b]), "counts": to_bytes(counts[a:b])})

        words, at = np.unique(runs.word, return_inverse=True)
        ask(None, words, np.bincount(at, weights=runs.counts, minlength=len(words)).astype(np.int64))
        whole = np.ones(len(runs.context), bool)
        for word in cuts:
            after = np.flatnonzero(runs.context == np.uint64(word))
            after = after[np.argsort(runs.word[after])]
            ask(word, runs.word[after], runs.counts[after])
            whole[after] = False
        if rows:
            rows[0] |= {"pairs_seen": seen_times(runs.counts[whole]).tolist(), "runs_seen": seen_times(runs.run_counts).tolist()}
        return pa.Table.from_pylist(rows, arrow_schema(COUNTS))

    return run


def _total_counts(table: pa.Table) -> pa.Table:
    """The same rows with the words' counts in the whole training text, alone or after the row's frequent word.

    ``sums`` are of the counts after that word: all, how many are 1, 2, ...,
    those too large for a discount, and the seen words' own counts with one added to each.
    """
    groups: dict[int | None, list[dict]] = defaultdict(list)
    for row in table.to_pylist():
        groups[row["context"]].append(row)

    def add_up(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        words = [from_bytes(r["words"], np.uint64) for r in rows]
        known, at = np.unique(np.concatenate(words), return_inverse=True)
        totals = np.zeros(len(known), np.int64)
        np.add.at(totals, at, np.concatenate([from_bytes(r["counts"], np.int64) for r in rows]))
        low = 0
        for row, own in zip(rows, words):
            row |= {"counts": to_bytes(totals[at[low : low + len(own)]]), "tokens": 0, "types": 0}
            low += len(own)
        return known, totals

    alone = groups.pop(None)
    words, counts = add_up(alone)
    alone[0] |= {"tokens": int(counts.sum()), "types": int((counts > 0).sum())}
    for rows in groups.values():
        after, totals = add_up(rows)
        own = counts[np.searchsorted(words, after[totals > 0])] + 1
        large = totals[totals > LARGEST_DISCOUNTED].sum()
        rows[0]["sums"] = [int(n) for n in (totals.sum(), *seen_times(totals), large, own.sum())]
    return pa.Table.from_pylist([r for rows in (alone, *groups.values()) for r in rows], arrow_schema(COUNTS))


def discounts(seen: list[int]) -> np.ndarray:
    """Good-Turing factor for the counts 0 to 5, from the numbers of pairs seen 1 to 6 times.

    Where these numbers are too few to give factors between 0 and 1, a constant is taken off every count instead.
    """
    n, k = np.array([0, *seen], float), LARGEST_DISCOUNTED
    r = np.arange(1, k + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        last = (k + 1) * n[k + 1] / n[1]
        factors = ((r + 1) * n[r + 1] / n[r] / r - last) / (1 - last)
    if not np.all((factors > 0) & (factors < 1)):
        taken = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
        factors = 1 - taken / r
    return np.concatenate([[1.0], factors])


PARTS = "part string, known array<bigint>, base array<double>, score array<double>, train_tokens bigint, " + TOKENS.partition("doc_at binary, ")[2]


class Sums(NamedTuple):
    """Of each context: its count, its discounted counts' sum, and the shorter context's probability of the words seen after it."""

    total: np.ndarray
    discounted: np.ndarray
    below: np.ndarray


def sum_contexts(context: np.ndarray, counts: np.ndarray, shorter: np.ndarray, factors: np.ndarray) -> Sums:
    kept = factors[np.minimum(counts, LARGEST_DISCOUNTED + 1)] * counts
    return Sums(*(np.bincount(context, weights=w) for w in (counts, kept, np.where(counts > 0, shorter, 0))))


def back_off(context: np.ndarray, counts: np.ndarray, shorter: np.ndarray, factors: np.ndarray, sums: Sums) -> np.ndarray:
    """Each word's probability after its context, from ``shorter``: that after the context less its first word."""
    # A context whose counts are all large has nothing left: it gives up one count.
    total = sums.total + ((sums.total > 0) & (sums.discounted > sums.total * (1 - 1e-9)))
    with np.errstate(divide="ignore", invalid="ignore"):
        weight = np.where(total > 0, (1 - sums.discounted / total) / (1 - sums.below), 1.0)
        seen = factors[np.minimum(counts, LARGEST_DISCOUNTED + 1)] * counts / total[context]
    return np.where(counts > 0, seen, weight[context] * shorter)


def probabilities(runs: Runs, counts: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run: its last word's count, that word's own probability, and that after the two words before."""
    joined = lambda rows, name, kind: np.concatenate([from_bytes(r[name], kind) for r in rows])

    def look_up(rows: list[dict], words: np.ndarray) -> np.ndarray:
        known = joined(rows, "words", np.uint64)
        order = np.argsort(known)
        return joined(rows, "counts", np.int64)[order][np.searchsorted(known[order], words)]

    groups: dict[int | None, list[dict]] = defaultdict(list)
    for row in counts:
        groups[row["context"]].append(row)
    tokens, types, *seen = counts[0]["corpus"]
    found = look_up(groups.pop(None), runs.word)
    alone = (found + 1) / (tokens + types + 1)
    pair_factors, run_factors = (np.append(discounts(s), 1.0) for s in (seen[: LARGEST_DISCOUNTED + 1], seen[LARGEST_DISCOUNTED + 1 :]))
    first, context = number(runs.context)
    sums = sum_contexts(context, runs.counts, alone, pair_factors)
    pair_counts = runs.counts.copy()
    for word, rows in groups.items():
        after = np.flatnonzero(runs.context == np.uint64(word))
        pair_counts[after] = look_up(rows, runs.word[after])
        total, *times, large, own = rows[0]["whole"]
        discounted = large + sum(pair_factors[r] * r * times[r - 1] for r in range(1, LARGEST_DISCOUNTED + 1))
        for column, value in zip(sums, (total, discounted, own / (tokens + types + 1))):
            column[context[after[0]]] = value
    after_one = back_off(context, pair_counts, alone, pair_factors, sums)[runs.pair]
    sums = sum_contexts(runs.run_context, runs.run_counts, after_one, run_factors)
    return found[runs.pair], alone[runs.pair], back_off(runs.run_context, runs.run_counts, after_one, run_factors, sums)


def _score(common: Broadcast[np.ndarray]):
    """What a bucket's tokens add to each document's sums."""

    def run(table: pa.Table, counts: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.Table.from_pylist([], arrow_schema(PARTS))
        runs, asked = Runs(table, common.value), counts.to_pylist()
        if asked:
            found, alone, after = probabilities(runs, asked)
            alone, after = np.log10(alone), np.log10(after)
        else:
            found = alone = after = np.zeros(0)
        out, low = [], 0
        for row, size in zip(runs.rows, runs.sizes):
            own, docs = runs.run[low : low + size], runs.docs[low : low + size] >> 1
            sums = {"known": np.bincount(docs[found[own] > 0]), "base": np.bincount(docs, alone[own]), "score": np.bincount(docs, after[own])}
            more = {k: row[k] for k in ("part", "doc_ids", "held_out", "n_tokens")}
            out.append(more | sums | {"train_tokens": asked[0]["corpus"][0] if asked else 0})
            low += size
        return pa.Table.from_pylist(out, arrow_schema(PARTS))

    return run


SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def _sum_up(table: pa.Table) -> pa.Table:
    rows = table.to_pylist()
    docs = next(r for r in rows if r["doc_ids"] is not None)
    n = len(docs["doc_ids"])
    sums = {k: np.zeros(n) for k in ("known", "base", "score")}
    for row in rows:
        for k, total in sums.items():
            total[: len(row[k])] += row[k]
    tokens = np.full(n, max(r["train_tokens"] for r in rows))
    columns = [docs["doc_ids"], docs["held_out"], docs["n_tokens"], sums["known"].astype(np.int64), tokens, sums["base"], sums["score"]]
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow_schema(SCORES))], schema=arrow_schema(SCORES))


def score_texts(docs: DataFrame, held_out: Column, buckets: int | None = None, most_tokens: int = MOST_TOKENS) -> DataFrame:
    """Log10 probability of every text of ``docs`` (integer doc_id, text), learned from the rows not ``held_out``.

    Words are compared in lower case (A-Z); the end of a text is a word.
    ``base_score`` takes the words one by one with a count added to each,
    ``score`` is that of the backoff model; ``n_known`` counts the words that
    the training texts have and ``train_tokens`` these texts' words. A null
    text counts as empty. Null and repeated ids are scored row by row; other
    columns are ignored.
    """
    spark = docs.sparkSession
    if not buckets:
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))
    rows = docs.select(
        "doc_id",
        "text",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.spark_partition_id().alias("first"),
        F.monotonically_increasing_id().alias("row"),
    )
    cuts, common = frequent_words(docs, most_tokens)
    common = spark.sparkContext.broadcast(common)
    # The plan uses the dealt tokens and the words' counts several times; Spark shuffles each once.
    dealt = rows.mapInArrow(_deal(buckets, cuts, common), TOKENS).repartition(buckets, "bucket")
    wanted = dealt.groupBy("bucket").applyInArrow(_wanted_words(-(-buckets // TOKENS_TO_WORDS), cuts, common), COUNTS)
    counts = wanted.groupBy("word_bucket").applyInArrow(_total_counts, COUNTS).repartition(buckets, "bucket")
    add_up = lambda name, n: [F.sum(F.coalesce(F.get(name, F.lit(i)), F.lit(0))) for i in range(n)]
    whole = counts.where("context IS NOT NULL").groupBy("context").agg(F.array(*add_up("sums", LARGEST_DISCOUNTED + 4)).alias("whole"))
    times = [F.coalesce("pairs_seen", F.slice("sums", 2, LARGEST_DISCOUNTED + 1)).alias("pairs_seen"), "runs_seen", "tokens", "types"]
    seen = add_up("pairs_seen", LARGEST_DISCOUNTED + 1) + add_up("runs_seen", LARGEST_DISCOUNTED + 1)
    corpus = counts.select(*times).agg(F.array(F.sum("tokens"), F.sum("types"), *seen).alias("corpus"))
    known = counts.select("bucket", "context", "words", "counts").withColumn("corpus", corpus.scalar())
    if cuts:
        known = known.join(F.broadcast(whole), "context", "left")
    parts = dealt.groupBy("bucket").cogroup(known.groupBy("bucket")).applyInArrow(_score(common), PARTS)
    return parts.groupBy("part").applyInArrow(_sum_up, SCORES)

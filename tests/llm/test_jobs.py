"""The corpus jobs over whole tables: every row comes back, with the values that its own text or vector gives."""

import base64
import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from affinity.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def table(folder):
    """{id: row} of a table."""
    return lambda name: {next(iter(r.values())): r for r in pq.read_table(f"{folder}/{name}.parquet").to_pylist()}


def crc(value) -> int:
    return zlib.crc32(str(value).encode())


def by_id(df, key="doc_id"):
    rows = [r.asDict() for r in df.collect()]
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def test_shards_hold_every_document_once(spark, folder, table):
    docs, got = table("documents"), by_id(jobs.shard_documents(spark, folder))
    assert got.keys() == docs.keys()
    slots, sizes = collections.defaultdict(list), collections.Counter()
    for i, r in got.items():
        data = (docs[i]["text"] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert slots.keys() <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in got.values())


def test_addresses_follow_the_longest_rule(spark, folder, table):
    pages, got = table("pages"), by_id(jobs.judge_page_urls(spark, folder), "page_id")
    assert got.keys() == pages.keys()
    for i, r in got.items():
        after = (pages[i]["url"] or "").partition("://")[2]
        host = re.split(r"[/?#]", after)[0]
        path = re.split(r"[?#]", after[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [rule for rule in jobs.URL_RULES if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/") :])]
        assert (r["host"], r["path"], r["rule"]) == (host, path, max(fits, key=len, default=None))
        assert r["verdict"] == jobs.URL_RULES[r["rule"]] if r["rule"] else r["verdict"] in ("allow", "block")


def test_counts_of_words_symbols_and_lines(spark, folder, table):
    docs, got = table("documents"), by_id(jobs.rate_documents_by_rules(spark, folder))
    assert got.keys() == docs.keys()
    for i, r in got.items():
        text = docs[i]["text"] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = {w for w, n in collections.Counter(windows).items() if n > 1}
        repeated = len({k + j for k, w in enumerate(windows) if w in often for j in range(5)})
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == want
        assert not (failed and r["kept"])


def test_whole_benchmark_items_are_found(spark, folder, table):
    plain = lambda text: f" {' '.join(WORD.findall((text or '').lower()))} "
    items = {i: plain(r["text"]) for i, r in table("benchmark").items() if len(WORD.findall(r["text"] or "")) >= 5}
    held = {(d, i) for d, r in table("documents").items() for i, item in items.items() if item in plain(r["text"])}
    found = {(r["doc_id"], r["item_id"]) for r in jobs.find_benchmark_passages(spark, folder).collect()}
    assert held and held <= found


def test_copies_share_a_class(spark, folder, table):
    docs, got = table("documents"), by_id(jobs.find_near_duplicates(spark, folder))
    assert got.keys() == docs.keys()
    classes = collections.defaultdict(set)
    for i, r in got.items():
        classes[docs[i]["text"] or ""].add(r["class_id"])
    assert all(len(c) == 1 for c in classes.values())


def test_archives_give_back_every_page(spark, folder, table):
    pages, got = table("pages"), by_id(jobs.archive_pages(spark, folder), "page_id")
    last = {}
    for i in sorted(pages):
        last[pages[i]["html"] or ""] = i
    assert got.keys() == pages.keys()
    for i, r in got.items():
        html = pages[i]["html"] or ""
        first = last[html] == i
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        want = (len(html.encode()), digest, "response" if first else "revisit", None if first else last[html])
        assert (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) == want


def test_sequences_hold_every_token_once(spark, folder, table):
    tokenizer, docs = Tokenizer.from_str(jobs.tokenizer_file()), table("documents")
    ids = {i: [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0] for i, r in docs.items()}
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in jobs.pack_training_sequences(spark, folder).collect():
        own = ids[r["doc_id"]]
        assert r["doc_tokens"] == len(own)
        assert r["ids_crc32"] == zlib.crc32(np.array(own[r["start"] : r["start"] + r["length"]], "<u4").tobytes())
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == docs.keys()
    for parts, total in [(p, len(ids[i])) for i, p in pieces.items()] + [(s, None) for s in sequences.values()]:
        ends = [0, *(start + length for start, length in sorted(parts))]
        assert [start for start, _ in sorted(parts)] == ends[:-1] and ends[-1] == (total or min(ends[-1], 1024))


def test_page_texts_and_their_lengths(spark, folder, table):
    pages, got = table("pages"), by_id(jobs.extract_page_texts(spark, folder), "page_id")
    assert got.keys() == pages.keys()
    assert all(r["n_chars"] == len(r["text"]) and r["text"] == " ".join(r["text"].split(" ")).strip() for r in got.values())
    assert sum(bool(r["text"]) for r in got.values()) > len(pages) / 2


def test_quality_scores_tell_held_out_labels_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = {r["doc_id"]: r["quality"] for r in pq.read_table(f"{folder}/labels.parquet").to_pylist()}
    got = by_id(jobs.score_document_quality(spark, folder))
    assert all(r["held_out"] == (crc(i) % 3 == 1) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for i, r in got.items())
    good, bad = ([r["score"] for i, r in got.items() if r["held_out"] and labels.get(i) == q] for q in (1, 0))
    above = np.mean([[(g > b) + (g == b) / 2 for b in bad] for g in good])
    assert above > 0.8


def test_likelihoods_count_tokens_as_stated(spark, folder, table):
    docs, got = table("documents"), by_id(jobs.score_document_likelihood(spark, folder))
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    tokens = {i: [*WORD.findall(lower(r["text"])), None] for i, r in docs.items()}
    counts = collections.Counter(t for i, own in tokens.items() if crc(i) % 7 != 2 for t in own)
    total, kinds = sum(counts.values()), len(counts)
    assert got.keys() == docs.keys()
    for i, r in got.items():
        base = sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens[i])
        want = (crc(i) % 7 == 2, len(tokens[i]), sum(counts[t] > 0 for t in tokens[i]), total)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == want
        assert r["base_score"] == pytest.approx(base, rel=1e-9) and r["score"] < 0


def test_pipeline_packs_documents_that_every_stage_keeps(spark, folder, table):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, left, folder)
        assert kept.columns == docs.columns
        kept = spark.createDataFrame(kept.collect(), docs.schema)
        assert 0 < kept.count() <= left.count()
        left = kept
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert packed == {r["doc_id"] for r in left.select("doc_id").collect()}

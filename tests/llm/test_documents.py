"""The document operators against brute-force versions, on small invented rows with odd ones among them."""

import collections
import math
import os
import pickle

import numpy as np
import pytest
from corpus import ODD, documents, sentence
from pyspark.sql import functions as F

from affinity.llm import decontamination, language_model, near_duplicates, packing, quality_model, quality_rules, sharding


def tokens(text):
    return (text or "").encode().lower().split()


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_every_operator_takes_an_empty_table(spark, tokenizer):
    docs = documents(spark, ODD[:1]).where("false")
    items = spark.createDataFrame([(1, sentence(1))], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    results = [
        decontamination.find_passages(docs, items),
        language_model.score_texts(docs, F.lit(False)),
        near_duplicates.near_duplicate_classes(docs),
        near_duplicates.keep_one_of_each(docs),
        packing.pack_documents(docs, tokenizer),
        quality_model.score_documents(docs, quality_model.fit(docs, labels)),
        quality_rules.apply_rules(docs),
        sharding.shard_by_bytes(docs),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_passages_are_found_whole_and_with_a_changed_word(spark):
    item = sentence(50, 59).split()
    changed = [*item[:30], "other", *item[31:]]
    rows = [(20, f"{sentence(3)} {' '.join(item).upper()} end"), (21, " ".join(changed)), (22, " ".join(item[:30])), *ODD]
    items = [(1, " ".join(item)), (2, None), (3, ""), (4, "too short"), (5, sentence(7))]
    found = decontamination.find_passages(documents(spark, rows), spark.createDataFrame(items, "item_id bigint, text string"))
    got = sorted((r["doc_id"], r["item_id"], round(r["similarity"], 3), r["first_word"], r["n_words"]) for r in found.collect())
    assert got == [(7, 5, 1.0, 0, 60), (7, 5, 1.0, 0, 60), (20, 1, 1.0, 60, 59), (21, 1, round(50 / 60, 3), 0, 59)]


def test_similar_passages_are_found_for_items_of_every_length(spark):
    def changed(words, places):
        return ["new" if i in places else w for i, w in enumerate(words)]

    def similarity(a, b):
        a, b = ({tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (a, b))
        return len(a & b) / len(a | b)

    items, rows, want = [], [], set()
    for n in range(5, 150):
        words = [f"{w}{i}" for i, w in enumerate(sentence(6000 + n, n).split())]
        items.append((n, " ".join(words)))
        edits = [changed(words, {*range(k), *range(n - m, n)}) for k in range(4) for m in range(4)]
        edits += [changed(words, {n * i // (q + 1) for i in range(1, q + 1)}) for q in (1, 2, 3)]
        edits += [words[n // 10 : n - n // 11], words[: n - n // 6], words[n // 6 :]]
        for edit in edits:
            whole = len(edit) == n
            rows.append((len(rows), " ".join(["before", *edit, "after"] if whole else edit)))
            if len(edit) > 4 and similarity(words, edit) >= 0.8:
                want.add((rows[-1][0], n))
    found = decontamination.find_passages(documents(spark, rows), spark.createDataFrame(items, "item_id bigint, text string"))
    assert want <= {(r["doc_id"], r["item_id"]) for r in found.collect()}


@pytest.mark.parametrize("block_texts", [1000, 5])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block_texts):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts)
    base = sentence(70, 120).split()
    near = [(100 + i, " ".join([*base[: 5 * i], f"new{i}", *base[5 * i + 1 :]])) for i in range(24)]
    rows = [*ODD, *near, (200, near[0][1]), (201, sentence(1).upper())]
    runs = {t or "": {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for _, t in rows for w in [tokens(t)]}
    linked = lambda a, b: a != b and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b])
    links = {t: {u for u in runs if linked(t, u)} for t in runs}
    classes = {}
    for text in runs:
        reached, rest = {text}, [text]
        while rest:
            new = links[rest.pop()] - reached
            reached |= new
            rest += new
        classes[text] = min((i for i, t in rows if i is not None and (t or "") in reached), default=None)
    got = near_duplicates.near_duplicate_classes(documents(spark, rows)).collect()
    want = [(i, classes[t or ""], len(links[t or ""])) for i, t in rows]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    kept = near_duplicates.keep_one_of_each(documents(spark, rows))
    assert kept.columns == documents(spark).columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 5, 6, 7, 10, 100]


def test_near_copies_go_by_text_where_ids_repeat_or_lack(spark):
    a, b = sentence(80, 100), sentence(81, 100)
    rows = [(5, a), (9, a + " more"), (3, b), (5, b + " more"), (None, sentence(82)), (None, sentence(82)), (None, a)]
    kept = near_duplicates.keep_one_of_each(documents(spark, rows))
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, sentence(82)), (3, b), (5, a)]


def test_documents_with_passages_go_by_text_where_ids_repeat_or_lack(spark):
    item = sentence(83, 30)
    rows = [(1, f"so {item}"), (1, "clean"), (None, item), (None, "clean too"), (2, None)]
    kept = decontamination.drop_with_passages(documents(spark, rows), spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    assert kept.columns == documents(spark).columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, "clean too"), (1, "clean"), (2, None)]


@pytest.mark.parametrize("most_tokens", [language_model.MOST_TOKENS, 30])
def test_backoff_model_equals_a_plain_one_and_sums_to_one(spark, monkeypatch, most_tokens):
    monkeypatch.setattr(language_model, "COMMON", most_tokens // 6)  # leaves rare words in one of the cases
    rows = [*ODD[:5], *[(k, " ".join("abcde"[(k * i * i) % 5] for i in range(k))) for k in range(20, 40)], (41, "a b zz a"), (43, "Zz a b c")]
    held_out = {i: i is not None and i % 7 == 2 for i, _ in rows} | {41: True}
    docs = documents(spark, rows)
    got = language_model.score_texts(docs, F.expr("doc_id % 7 = 2 OR doc_id = 41"), buckets=5, most_tokens=most_tokens).collect()
    texts = {i: [*tokens(t), b"\n"] for i, t in rows}
    training = [t for i, t in texts.items() if not held_out[i]]
    single = collections.Counter(w for t in training for w in t)
    after = collections.defaultdict(collections.Counter)
    for t in training:
        for i, w in enumerate(t):
            after[tuple([b" ", *t][i : i + 1])][w] += 1
            if i:
                after[tuple([b" ", *t][i - 1 : i + 1])][w] += 1
    total = sum(single.values())
    factors = {}
    for n in (1, 2):
        times = collections.Counter(k for context, own in after.items() if len(context) == n for k in own.values())
        factors[n] = language_model.discounts([times[i] for i in range(1, 7)])

    def chance(context, w):
        if not context:
            return (single[w] + 1) / (total + len(single) + 1)
        own, n = after[context], sum(after[context].values())
        if not n:
            return chance(context[1:], w)
        seen = {v: (factors[len(context)][c] if c <= 5 else 1) * c / n for v, c in own.items()}
        if sum(seen.values()) > 1 - 1e-9:
            seen = {v: p * n / (n + 1) for v, p in seen.items()}
        if w in seen:
            return seen[w]
        return (1 - sum(seen.values())) / (1 - sum(chance(context[1:], v) for v in own)) * chance(context[1:], w)

    for context in list(after):
        assert sum(chance(context, w) for w in [*single, b"never seen"]) == pytest.approx(1)
    assert len(got) == len(rows)
    for r in got:
        t = texts[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(t), sum(single[w] > 0 for w in t), total)
        assert r["base_score"] == pytest.approx(sum(math.log10(chance((), w)) for w in t))
        assert r["score"] == pytest.approx(sum(math.log10(chance(tuple([b" ", *t][max(i - 1, 0) : i + 1]), w)) for i, w in enumerate(t)))


def test_backoff_model_spreads_a_word_that_is_a_third_of_the_corpus(spark):
    text = " ".join(f"{a} {b} the" for a, b in zip(sentence(60, 9_000).split(), sentence(61, 9_000).split()))
    docs = documents(spark, [(1, text), (2, text[:50_000])])
    cuts, common = language_model.frequent_words(docs, 2_000)
    assert len(cuts) == 1 and 10 <= max(cuts.values()) <= 20
    rows = docs.selectExpr("doc_id", "text", "false AS held_out", "0 AS first", "doc_id AS row")
    dealt = rows.mapInArrow(language_model._deal(16, cuts, spark.sparkContext.broadcast(common)), language_model.TOKENS)
    sizes = collections.Counter()
    for r in dealt.select("bucket", F.octet_length("doc_at").alias("n")).collect():
        sizes[r["bucket"]] += r["n"] // 4
    assert max(sizes.values()) < sum(sizes.values()) / 5
    assert docs.count() == language_model.score_texts(docs, F.lit(False), buckets=16, most_tokens=2_000).where("score > base_score").count()


def test_packing_places_every_token_once(spark, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer)
    rows = [(100 + i, sentence(i, 5 * i)) for i in range(60)] + [r for r in ODD if r[0] not in (None, 7)] + [(500, "é <|x|> don't\n\n  日本 1234"), (501, "one <|endoftext|> two<|endoftext|>")]
    pieces = packing.pack_documents(documents(spark, rows, parts=1), tokenizer).collect()
    whole, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"]
        whole[p["doc_id"]].append((p["start"], ids))
        sequences[p["sequence_id"]].append((p["offset"], p["length"], p["window"]))
    for i, text in rows:
        got = [t for _, ids in sorted(whole[i]) for t in ids]
        assert got == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    padded = 0
    for own in sequences.values():
        end = 0
        for offset, length, window in sorted(own):
            assert offset == end
            end += length
        assert end <= window
        padded += end < window
    assert padded <= 1


def test_long_runs_of_white_space_are_encoded(tokenizer):
    plain = packing.Tokenizer.from_str(tokenizer)
    for text in (" " * 2_000_000, "a" + "\n" * 2_000_000 + "b"):
        assert packing.token_ids(text, tokenizer).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_stages_keep_columns_of_any_name(spark):
    rows = [(i, sentence(i), "en", f"a{i}", f"b{i}", f"c{i}") for i in range(5)] + [(9, sentence(50), "en", "a", "b", "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, _row string, _text string, _judged string")
    items = spark.createDataFrame([(1, sentence(50))], "item_id bigint, text string")
    assert sorted(map(tuple, quality_rules.keep_ruled(docs).collect())) == rows
    assert sorted(map(tuple, near_duplicates.keep_one_of_each(docs).collect())) == rows
    assert sorted(map(tuple, decontamination.drop_with_passages(docs, items).collect())) == rows[:-1]


def test_packing_balances_steps():
    steps = packing.balance([1024] * 10 + [256] * 8, step_tokens=4096)
    sums = collections.Counter()
    for size, step in zip([1024] * 10 + [256] * 8, steps):
        sums[step] += size
    assert len(sums) == 3 and max(sums.values()) - min(sums.values()) <= 1024


def test_quality_model_tells_unseen_texts_apart(spark):
    # Invented good and bad texts: bad ones have marks after their words.
    rows = [(i, sentence(i, 40) if i % 2 else sentence(i, 40).replace(" ", "!! ")) for i in range(400)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (301, None), (1, 1)], "doc_id bigint, quality int")
    model = quality_model.fit(docs.where("doc_id < 300"), labels)
    scores = {r["doc_id"]: r["score"] for r in quality_model.score_documents(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == i % 2 for i in range(300, 400)) >= 98
    odd = quality_model.score_documents(documents(spark), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r["score"] <= 1 for r in odd)
    kept = quality_model.keep_good(docs, model)
    assert kept.columns == docs.columns and 190 <= kept.count() <= 210


def test_rules_equal_plain_counts(spark):
    twice = sentence(30, 12)
    rows = [*ODD, (11, f"{twice} x {twice} y"), (12, "a b\n\na b\n \na b \n#$"), (13, "one two " * 40)]
    got = quality_rules.apply_rules(documents(spark, rows)).collect()
    texts = dict(rows)
    for r in got:
        text = texts[r["doc_id"]] or ""
        words = text.encode().split()
        windows = collections.defaultdict(list)
        for i in range(len(words) - 4):
            windows[tuple(words[i : i + 5])].append(i)
        repeated = {i + k for own in windows.values() if len(own) > 1 for i in own for k in range(5)}
        lines = [s for s in text.split("\n") if s.encode().split()]
        assert r["n_words"] == len(words) and r["word_chars"] == sum(len(w.decode()) for w in words)
        assert r["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert r["n_dup_lines"] == len(lines) - len(set(lines)) and r["n_repeat_words"] == len(repeated)
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert len(got) == len(rows)


def test_documents_of_shared_lines_go_but_copies_stay(spark):
    banner = sentence(40, 30)
    rows = [(i, f"{banner} {i % 10}\n{sentence(1000 + i, 10)}") for i in range(30)] + [(100 + i, sentence(41, 50)) for i in range(40)]
    docs = documents(spark, rows + [(200, sentence(42, 50))])
    kept = quality_rules.keep_ruled(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {*range(100, 140), 200}


def test_kept_documents_lose_their_shared_lines(spark):
    banner = sentence(44, 8)
    own = {i: (sentence(4000 + i, 15), sentence(5000 + i, 15)) for i in range(25)}
    rows = [(i, f"{a}\n\n {banner.upper()} {i % 10}\n{b}\n") for i, (a, b) in own.items()]
    want = {i: f"{a}\n\n{b}\n" for i, (a, b) in own.items()} | {100: sentence(45, 20) + "\n"}
    docs = documents(spark, [*rows, (100, want[100]), (101, "short")])
    assert {r["doc_id"]: r["text"] for r in quality_rules.keep_ruled(docs).collect()} == want
    assert {r["doc_id"]: r["text"] for r in quality_rules.apply_rules(docs).collect()} == want | {101: None}


def test_shared_lines_are_found_in_sources_of_any_size(spark):
    banner = sentence(43, 30)
    rows = [(i, f"{banner}\n{sentence(2000 + i, 10)}") for i in range(20)] + [(100 + i, sentence(3000 + i, 12)) for i in range(500)]
    kept = quality_rules.keep_ruled(documents(spark, rows))
    assert {r["doc_id"] for r in kept.collect()} == {*range(100, 600)}


def test_shards_are_even_and_slots_gapless(spark):
    rows = [*[r for r in ODD if r[0] != 6], *[(1000 + i, sentence(i % 50, 20 + i % 50)) for i in range(900)], *[(5000 + i, sentence(77, 30)) for i in range(600)]]
    got = sharding.shard_by_bytes(documents(spark, rows), shards=4).collect()
    assert len(got) == len(rows)
    sizes = collections.Counter()
    for r in got:
        sizes[r["shard"]] += r["size"]
    largest = max(len((t or "").encode()) + 8 for _, t in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest
    for shard in sizes:
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in got)))


def test_an_index_travels_as_its_fingerprints():
    prints = np.random.default_rng(4).integers(0, 2**63, 50).astype(np.uint64)
    sent = pickle.dumps(decontamination.BlockIndex(prints))
    assert len(sent) < 1000 + prints.nbytes
    near = prints ^ np.uint64(0b1011)
    at, entry = pickle.loads(sent).search(near)
    assert set(zip(at.tolist(), entry.tolist())) == {(i, i) for i in range(50)}

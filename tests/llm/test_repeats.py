"""Periodic runs of words against a search through every period, on small invented texts."""

import hashlib
import random

import pyarrow as pa
from corpus import ODD, documents

from affinity.llm.periodic_runs import collapse_runs, find_runs
from affinity.llm.words import hash_words


def plain_runs(words):
    """(start, length, period) of all runs, found by walking through the text once for each period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            if at + q - start >= max(6, 4 * q):
                found.setdefault((start, at + q - start), q)
            at += at == start
    return sorted((start, length, q) for (start, length), q in found.items())


def repetitive(rng, n, letters):
    """Random words, some stretches of which repeat."""
    words = [rng.choice("abcdefghijklmnopqrstuvwxyz"[:letters]) for _ in range(n)]
    for _ in range(rng.randint(0, 3) if n > 10 else 0):
        start, q = rng.randrange(n), rng.randint(1, n // 5)
        for i in range(start, rng.randrange(start, n) + 1):
            words[i] = words[start + (i - start) % q]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(4)
    for _ in range(150):
        texts = [repetitive(rng, rng.choice([0, 1, 5, 6, 7, 30, 250]), rng.choice([1, 2, 3, 20])) for _ in range(rng.randint(1, 5))]
        text, *columns = find_runs(*hash_words(pa.array([" ".join(t) for t in texts]), lower=False))
        got = [[tuple(map(int, row)) for k, *row in zip(text, *columns) if k == i] for i in range(len(texts))]
        assert got == [plain_runs(t) for t in texts]


def test_runs_collapse_to_their_first_period(spark):
    rng = random.Random(8)
    made = [(100 + i, " ".join(repetitive(rng, 200, 3))) for i in range(20)]
    long = " ".join(["start", *["one", "two", "three"] * 100_000, "end"])
    rows = [*ODD, *made, (200, long), (201, "Ha ha Ha ha Ha ha"), (202, "ha\tha\n\nha ha\x0bha  ha")]
    got = {(r["doc_id"], r["collapsed"]): r for r in collapse_runs(documents(spark, rows)).collect()}
    for i, whole in rows:
        words = [w.decode() for w in (whole or "").encode().split()]
        runs = plain_runs(words) if len(words) < 1000 else [(1, 300_000, 3)] if i == 200 else []
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        row = got[i, " ".join(w for k, w in enumerate(words) if k not in dropped)]
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
    assert got[200, "start one two three end"] and got[202, "ha"]
    assert collapse_runs(documents(spark).where("false")).count() == 0

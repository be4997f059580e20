"""Vector codes and near copies of vectors against brute-force versions, on small invented vectors with odd ones among them."""

import numpy as np
import pytest

from affinity.llm import neighbour_graph, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, vector string, key int, error string"


def table(spark, rows):
    """Rows of (vec_id, embedding, label) with further columns, whose names the operators use too."""
    return spark.createDataFrame([(i, v, k, "x", 1, "y") for i, v, k in rows], SCHEMA).repartition(3)


def invented(n=400, seed=3):
    """Vectors of three labels, half of them near copies of a few, and odd rows."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(12, 32))
    rows = []
    for i in range(n):
        v = base[i % 12] + rng.normal(size=32) * rng.choice([0.05, 0.3, 0.45]) if i % 2 else rng.normal(size=32)
        rows.append((i, np.float32(v).tolist(), None if i % 50 == 7 else i % 3))
    same = rows[1][1]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan"), *same[1:]], 1), (903, [None, *same[1:]], 1), (None, same, 1)]
    return [*rows, *odd, (904, same, 1), (905, same, 1), (905, same, 1), (906, [float("inf"), *same[1:]], 1), (907, [2 * x for x in same], 1)]


def usable(v):
    return v is not None and all(x is not None and np.isfinite(x) for x in v)


def test_codes_equal_plain_rounds_of_nearest_entries(spark):
    rows = [r for r in invented() if r[0] is not None]
    got, books = vector_codes.encode_vectors(table(spark, rows), parts=8, entries=20, rounds=3)
    kept = sorted(r for r in rows if usable(r[1]))
    whole = np.floor(256 * np.array([r[1] for r in kept], float)).astype(int).reshape(len(kept), 8, 4)
    want = whole[:20].transpose(1, 0, 2).copy()

    def nearest():
        return np.stack([((whole[:, p, None] - want[p]) ** 2).sum(axis=2).argmin(axis=1) for p in range(8)], axis=1)

    for _ in range(3):
        codes = nearest()
        for p in range(8):
            for k in set(codes[:, p]):
                want[p, k] = whole[codes[:, p] == k, p].sum(axis=0) // (codes[:, p] == k).sum()
    codes = nearest()
    errors = sum(((whole[:, p] - want[p][codes[:, p]]) ** 2).sum(axis=1) for p in range(8))
    expected = [(r[0], r[2], bytes(c.astype(np.uint8)).hex(), int(e)) for r, c, e in zip(kept, codes, errors)]
    assert (books == want).all()
    order = lambda r: (r[0], str(r[1:]))
    assert sorted(map(tuple, got.collect()), key=order) == sorted(expected, key=order)


def test_shortlists_hold_the_nearest_entry_of_every_point():
    rng = np.random.default_rng(5)
    for n, width, entries in ((3000, 4, 64), (130, 2, 5), (1, 3, 1), (700, 1, 64)):
        points = rng.integers(-60, 60, (n, width))
        points = points[vector_codes.hilbert_order(points)]
        starts = np.arange(0, n, vector_codes.BLOCK)
        books = points[rng.integers(0, n, entries)]  # with repeated entries, so with ties
        lows, highs = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
        codes, _ = vector_codes.nearest_entries(points, lows, highs, books)
        assert (codes == ((points[:, None] - books) ** 2).sum(axis=2).argmin(axis=1)).all()


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    grid = np.array([(i, j, k) for i in range(8) for j in range(8) for k in range(8)])
    assert (np.abs(np.diff(grid[vector_codes.hilbert_order(grid)], axis=0)).sum(axis=1) == 1).all()


def test_vectors_of_unlike_lengths_and_large_components_are_errors(spark):
    with pytest.raises(ValueError, match="one length"):
        vector_codes.encode_vectors(table(spark, [(1, [1.0] * 16, 0), (2, [1.0] * 32, 0)]))
    with pytest.raises(ValueError, match="one length"):
        vector_codes.encode_vectors(table(spark, [(1, [1.0] * 15, 0)]))
    with pytest.raises(Exception, match="a component is"):
        vector_codes.encode_vectors(table(spark, [(1, [1e9] * 16, 0)]))[0].collect()


def brute_force(rows, threshold):
    """{row number: (links, component)} by comparing all pairs."""
    n = len(rows)
    good = [usable(v) and any(v) and k is not None for _, v, k in rows]
    unit = np.array([np.array(v, float) / np.linalg.norm(v) if g else np.zeros(32) for (_, v, _), g in zip(rows, good)])
    linked = (unit @ unit.T >= threshold) & np.array([[a[2] == b[2] for b in rows] for a in rows])
    np.fill_diagonal(linked, False)
    root = np.arange(n)
    for _ in range(n):
        root = np.array([min(root[i], *root[linked[i]]) if linked[i].any() else root[i] for i in range(n)])
    ids = {r: min((rows[i][0] for i in range(n) if root[i] == r and rows[i][0] is not None), default=None) for r in set(root)}
    return [(int(linked[i].sum()), ids[root[i]]) for i in range(n)]


def test_near_copies_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "BLOCK", 20)  # so that groups are compared in several blocks
    rows = invented(900)
    want = sorted((str(r[0]), *w) for r, w in zip(rows, brute_force(rows, 0.93)))
    got = neighbour_graph.near_copies(table(spark, rows)).collect()
    assert sorted((str(r["vec_id"]), r["n_links"], r["component_id"]) for r in got) == want
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
    assert sum(r["n_links"] > 0 for r in got) > 100


def test_empty_tables_give_empty_results(spark):
    none = table(spark, invented(10)).where("false")
    codes, books = vector_codes.encode_vectors(none)
    assert codes.count() == 0 and books.size == 0
    assert neighbour_graph.near_copies(none).count() == 0
    unusable = table(spark, [(1, None, 1), (2, [0.0] * 32, 1)])
    assert sorted(map(tuple, neighbour_graph.near_copies(unusable).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]

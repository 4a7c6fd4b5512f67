"""Whitening and hard negatives against brute force on small tables, odd rows included."""

import numpy as np
import pytest

from gavel.llm.negatives import Block, hard_negatives
from gavel.llm.whitening import whitened

SCHEMA = "vec_id long, label int, embedding array<float>, x string, dims string, rank int"


def table(spark, rows):
    return spark.createDataFrame([(i, label, v, None, "a", 3) for i, label, v in rows], SCHEMA)


def vectors(n: int, dims: int, seed: int) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    spread = rng.uniform(0.1, 2, dims)
    return np.round(rng.normal(size=(n, dims)) * spread, 2).astype(np.float32).tolist()


ODD = [None, [], [1.0, None, 2.0, 0.5, 1.0], [float("nan")] * 5, [float("inf"), 0.0, 0.0, 0.0, 0.0]]


def test_whitened_equals_numpy(spark):
    found = vectors(80, 5, 1)
    rows = [(i, 1, v) for i, v in enumerate(found + found[:30] + [found[3]] * 40)]
    got = whitened(table(spark, rows + [(500 + i, 1, v) for i, v in enumerate(ODD)])).toPandas()
    x = np.floor(256 * np.array([v for _, _, v in rows], dtype=np.float64))
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert set(got.vec_id) == set(range(len(rows))) and (got.n == len(fit)).all()
    assert got.identity_error.max() < 1e-9
    for k in range(1, 5):
        part = got[got.component == k].sort_values("vec_id")
        want = (x - fit.mean(0)) @ axes[:, -k] / np.sqrt(values[-k])
        assert min(np.abs(part.whitened - want).max(), np.abs(part.whitened + want).max()) < 1e-9
        assert np.allclose(part.explained, values[-k] / values.sum())
        exact = [sum((len(fit) * int(c) - int(s)) ** 2 for c, s in zip(row, fit.sum(0))) for row in x]
        assert part.deviation.tolist() == exact


def test_whitening_of_huge_numbers_few_dimensions_and_constant_vectors(spark):
    rows = [(1, 1, [1e14, 0.0]), (2, 1, [-1e14, 1.0]), (3, 1, [3e13, 5.0]), (None, 1, [2.0]), (5, 1, [2.0])]
    got = {(r.vec_id, r.component): r for r in whitened(table(spark, rows)).collect()}
    assert set(got) == {(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 2), (None, 1), (5, 1)}
    assert got[1, 1].deviation is None and got[1, 1].distance > 0 and got[1, 1].identity_error < 1e-4
    assert got[5, 1].whitened is None and got[5, 1].deviation == 0 and got[5, 1].n == 1


def test_nothing_to_whiten(spark):
    assert whitened(table(spark, [])).count() == 0
    assert whitened(table(spark, [(i, 1, v) for i, v in enumerate(ODD)])).count() == 0


def brute_force(rows: list, anchors: set) -> set:
    rows = [(i, label, [int(np.floor(256 * np.float64(np.float32(c)))) for c in v]) for i, label, v in rows]
    want = set()
    for a, own, q in rows:
        if a not in anchors:
            continue
        scored = sorted((-sum(c * d for c, d in zip(q, v)), i, label) for i, label, v in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == own][:5]:
            near = [s for s in scored if s[2] != own and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            want |= {(a, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(near, 1)}
    return want


def test_hard_negatives_equal_brute_force(spark):
    # copies give ties, one label holds half of the rows and another only two
    found = vectors(90, 6, 2)
    found += found[:25] + [found[0]] * 20
    labels = [0 if i % 2 else i % 5 for i in range(len(found))]
    labels[10] = labels[11] = 9
    rows = list(zip(range(len(found)), labels, found))
    odd = [(900 + i, 1, v) for i, v in enumerate(ODD)] + [(950, None, found[0]), (None, 1, found[0]), (960, 1, [1.0])]
    anchors = {*range(0, len(found), 3), 10}
    all_rows = table(spark, rows + odd)
    got = hard_negatives(all_rows, all_rows.where(all_rows.vec_id.isin(anchors) | (all_rows.vec_id >= 900))).collect()
    assert {tuple(r) for r in got} == brute_force(rows, anchors)
    assert len(got) > 100


def test_hard_negatives_of_nothing(spark):
    empty, some = table(spark, []), table(spark, [(1, 1, [1.0, 0.0]), (2, 2, [1.0, 0.0])])
    assert hard_negatives(empty, empty).count() == 0
    assert hard_negatives(some, empty).count() == 0
    assert hard_negatives(some, some).count() == 0  # nobody has a positive


@pytest.mark.parametrize("share", [-0.5, 0.0, 0.1, 0.4, 0.9])
def test_index_finds_every_pair_above_its_threshold(share):
    rng = np.random.default_rng(7)
    for dims in (1, 3, 8, 33):
        x = (rng.normal(size=(200, dims)) * rng.uniform(0, 100, dims)).astype(np.int64)
        x[::9, 1:] = 0
        q = x[:20]
        exact = q @ x.T
        least = share * np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max()
        at, row, scores = Block(np.arange(200), x).reaching(q, least)
        want = {(i, j) for i, j in zip(*np.nonzero(exact >= least[:, None]))}
        assert set(zip(at, row)) == want and (exact[at, row] == scores).all()

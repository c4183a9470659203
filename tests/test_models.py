"""Distributed fits against short NumPy versions on the stored tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortlens.operators import classification, dbscan, kmeans, regression, tree, ward
from cohortlens.sources.tables import (BIOPSY_FEATURES, BLOOM_FEATURES, DISTRICT_FEATURES,
                                       read_table)
from tests import brute

PAIR = ["mean_radius", "mean_smoothness"]


def _blooms(spark, d):
    b = read_table(spark, d, "blooms")
    pdf = b.toPandas().sort_values("id")
    return b, pdf[BLOOM_FEATURES].to_numpy(float), pdf["id"].to_numpy()


def test_ols_matches_lstsq(spark, sf001):
    d = read_table(spark, sf001, "districts")
    pdf = d.toPandas()
    X = np.column_stack([np.ones(len(pdf)), pdf[DISTRICT_FEATURES].to_numpy()])
    y = pdf["med_house_value"].to_numpy()
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    m = regression.ols_fit(d, DISTRICT_FEATURES, "med_house_value")
    assert np.allclose([m.intercept, *m.coefficients], beta, rtol=1e-7, atol=1e-9)
    res = y - X @ beta
    assert math.isclose(m.r2, 1 - (res ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel_tol=1e-9)
    singles = {r["feature"]: r["r2"] for r in
               regression.simple_fits(d, DISTRICT_FEATURES, "med_house_value").collect()}
    assert all(m.r2 >= v - 1e-12 for v in singles.values())


def test_logistic_matches_newton(spark, sf001):
    b = read_table(spark, sf001, "biopsies")
    pdf = b.toPandas()
    X = np.column_stack([np.ones(len(pdf)), pdf[PAIR].to_numpy()])
    y = pdf["diagnosis"].to_numpy(float)
    beta = np.zeros(3)
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ beta))
        step = np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]), X.T @ (y - p))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    m = classification.logistic_fit(b, PAIR, "diagnosis")
    assert np.allclose([m.intercept, *m.coefficients], beta, rtol=1e-8)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tree_matches_brute_force(spark, data_root, folder):
    b = read_table(spark, f"{data_root}/{folder}", "biopsies")
    pdf = b.toPandas()
    want = brute.exact_tree(pdf[PAIR].to_numpy(float), pdf["diagnosis"].to_numpy())
    got = tree.tree_fit(b, PAIR, "diagnosis", 3).nodes
    assert set(got) == set(want)
    for k, (depth, n0, n1, f, t) in want.items():
        g = got[k]
        assert (g.depth, g.n0, g.n1, g.feature) == (depth, n0, n1, f)
        assert (g.threshold is None and t is None) or math.isclose(g.threshold, t)


def test_lloyd_matches_numpy(spark, sf001):
    b, X, _ = _blooms(spark, sf001)
    init = kmeans.first_distinct_rows(b, BLOOM_FEATURES, 3)
    C = np.array(init, float)
    assign = None
    while True:
        new = np.argmin(((X[:, None, :] - C[None]) ** 2).sum(-1), axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        C = np.array([X[assign == i].mean(0) if (assign == i).any() else C[i] for i in range(3)])
    res = kmeans.lloyd(b, BLOOM_FEATURES, init)
    assert np.allclose(np.array(res.centres), C)
    assert list(res.sizes) == [int((assign == i).sum()) for i in range(3)]


@pytest.mark.parametrize("finish", [256, 6])
def test_ward_matches_greedy(spark, sf0001, finish):
    b, X, _ = _blooms(spark, sf0001)
    want = brute.greedy_ward(X)
    got = sorted(tuple(r) for r in ward.ward_linkage(b, BLOOM_FEATURES, local_finish=finish).collect())
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want])
    assert [g[4] for g in got] == [w[4] for w in want]
    heights = [g[3] for g in got]
    assert all(a <= b + 1e-12 for a, b in zip(heights, heights[1:]))


@pytest.mark.parametrize("finish", [256, 1])
def test_ward_makes_children_before_parents(spark, finish):
    # the second merge's height is rounded to slightly less than the first one's
    points = spark.createDataFrame([(0, 0.1, 0.0, 0.0), (1, 0.0, 0.1, 0.0), (2, 0.0, 0.0, 0.1)],
                                   "id long, x double, y double, z double")
    first, last = sorted(tuple(r) for r in
                         ward.ward_linkage(points, ["x", "y", "z"], local_finish=finish).collect())
    assert first[:3] == (0, 0, 1) and last[:3] == (1, 3, 2) and last[3] >= first[3]


def test_dbscan_matches_brute_force(spark, sf001):
    b, X, ids = _blooms(spark, sf001)
    lab, core = brute.dbscan(X, 0.6, 5)
    got = {r["id"]: (r["cluster"], r["is_core"]) for r in
           dbscan.dbscan(b, BLOOM_FEATURES, 0.6, 5).collect()}
    assert all(got[i] == (int(l), bool(c)) for i, l, c in zip(ids, lab, core))


def test_dbscan_with_dense_regions_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    blob = lambda x, y, n, r: np.c_[x + r * rng.random(n), y + r * rng.random(n)]
    # two slabs closer than eps at one corner only, two just out of reach, and stray points
    X = np.concatenate([blob(0, 0, 150, 1), blob(1.45, 1.45, 150, 1), blob(5, 0, 120, .5),
                        blob(6.05, 0, 120, .5), rng.random((60, 2)) * 9])
    X = X[rng.permutation(len(X))]
    lab, core = brute.dbscan(X, 0.5, 6)
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(X)] + [(9999, None, 1.0)]
    got = {r["id"]: (r["cluster"], r["is_core"]) for r in dbscan.dbscan(
        spark.createDataFrame(rows, "id long, x double, y double"), ["x", "y"], 0.5, 6).collect()}
    assert got == {i: (int(l), bool(c)) for i, (l, c) in enumerate(zip(lab, core))}


def test_umap_layout_keeps_neighbours(spark, sf001):
    from cohortlens.plans.unsupervised import umap_embed
    b, X, ids = _blooms(spark, sf001)
    emb = umap_embed(spark, sf001, epochs=10).toPandas().set_index("id").loc[ids]
    Y = emb[["x", "y"]].to_numpy()
    assert np.isfinite(Y).all()
    rng = np.random.default_rng(0)
    R = rng.uniform(0, 10, Y.shape)

    def kept(E):
        DX = ((X[:, None] - X[None]) ** 2).sum(-1)
        DE = ((E[:, None] - E[None]) ** 2).sum(-1)
        a = np.argsort(DX, 1)[:, 1:11]
        e = np.argsort(DE, 1)[:, 1:11]
        return np.mean([len(set(a[i]) & set(e[i])) for i in range(len(X))])

    assert kept(Y) > kept(R)


def test_distinct_vectors_keeps_lowest_ids(spark):
    from cohortlens.operators.neighbors import distinct_vectors
    rows = [(i, [1.0, 2.0]) for i in range(500, 0, -1)] + [(1000, [3.0, 4.0])]
    got = {tuple(r["v"]): (r["vid"], r["w"], r["ids"]) for r in
           distinct_vectors(spark.createDataFrame(rows, "id bigint, v array<double>"), 4).collect()}
    assert got == {(1.0, 2.0): (1, 500, [1, 2, 3, 4]), (3.0, 4.0): (1000, 1, [1000])}


def _cut(merges, n, k):
    parent = list(range(n))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    node = {i: i for i in range(n)}
    for s, left, right, _, _ in merges[:n - k]:
        a, b = root(node[left]), root(node[right])
        parent[b] = a
        node[n + s] = a
    groups = {}
    for i in range(n):
        groups.setdefault(root(i), set()).add(i)
    return {frozenset(g) for g in groups.values()}


def test_ward_clusters_match_brute_cut(spark, sf0001):
    from cohortlens.plans.unsupervised import ward_clusters
    _, X, ids = _blooms(spark, sf0001)
    want = {frozenset(int(ids[i]) for i in g) for g in _cut(brute.greedy_ward(X), len(X), 3)}
    got = {}
    for r in ward_clusters(spark, sf0001, 3).collect():
        got.setdefault(r["cluster"], set()).add(r["id"])
    assert {frozenset(g) for g in got.values()} == want
    assert sorted(got) == [0, 1, 2]


def test_dbscan_summary_matches_brute(spark, sf001):
    from cohortlens.plans.unsupervised import dbscan_summary
    _, X, _ = _blooms(spark, sf001)
    lab, core = brute.dbscan(X, 0.6, 5)
    want = {int(c): (int((lab == c).sum()), int((core & (lab == c)).sum()),
                     int((~core & (lab == c)).sum()) if c >= 0 else 0) for c in set(lab)}
    got = {r["cluster"]: (r["rows"], r["core"], r["border"])
           for r in dbscan_summary(spark, sf001).collect()}
    assert got == want

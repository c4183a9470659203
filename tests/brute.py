"""Short NumPy reference implementations used to check the distributed versions."""

from __future__ import annotations

import math

import numpy as np


def greedy_ward(X: np.ndarray) -> list[tuple]:
    n = len(X)
    cl = {i: (X[i].astype(float), 1, i) for i in range(n)}
    out = []
    for s in range(n - 1):
        best = None
        keys = list(cl)
        for ai in range(len(keys)):
            for bi in range(ai + 1, len(keys)):
                a, b = keys[ai], keys[bi]
                ca, na, la = cl[a]
                cb, nb, lb = cl[b]
                h = math.sqrt(2 * na * nb / (na + nb)) * math.sqrt(((ca - cb) ** 2).sum())
                k = (h, min(la, lb), max(la, lb))
                if best is None or k < best[0]:
                    best = (k, a, b)
        (h, _, _), a, b = best
        ca, na, la = cl.pop(a)
        cb, nb, lb = cl.pop(b)
        left, right = (a, b) if la < lb else (b, a)
        cl[n + s] = ((ca * na + cb * nb) / (na + nb), na + nb, min(la, lb))
        out.append((s, left, right, h, na + nb))
    return out


def dbscan(X: np.ndarray, eps: float, min_samples: int) -> tuple[np.ndarray, np.ndarray]:
    D = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))
    N = D <= eps
    core = N.sum(1) >= min_samples
    lab = -np.ones(len(X), int)
    c = 0
    for i in range(len(X)):
        if core[i] and lab[i] < 0:
            stack, lab[i] = [i], c
            while stack:
                j = stack.pop()
                for k in np.where(N[j] & core)[0]:
                    if lab[k] < 0:
                        lab[k] = c
                        stack.append(k)
            c += 1
    for i in range(len(X)):
        if not core[i]:
            cs = [lab[k] for k in np.where(N[i] & core)[0]]
            lab[i] = min(cs) if cs else -1
    return lab, core


def fuzzy_graph(Z: np.ndarray, ids: np.ndarray, k: int = 15) -> dict:
    D = np.sqrt(((Z[:, None, :] - Z[None, :, :]) ** 2).sum(-1))
    n, W = len(Z), {}
    for i in range(n):
        nn = sorted(set(range(n)) - {i}, key=lambda j: (D[i, j], ids[j]))[:k - 1]
        ds = np.array([D[i, j] for j in nn])
        pos = ds[ds > 0]
        rho = pos.min() if len(pos) else 0.0
        target = math.log2(k)
        sigma = None
        if (ds <= rho).sum() < target:
            lo, hi = 0.0, 1e9
            for _ in range(200):
                mid = (lo + hi) / 2
                p = np.where(ds - rho > 0, np.exp(-(ds - rho) / mid), 1.0).sum()
                lo, hi = (lo, mid) if p > target else (mid, hi)
            sigma = (lo + hi) / 2
        for j, d in zip(nn, ds):
            W[(ids[i], ids[j])] = 1.0 if d - rho <= 0 else (
                0.0 if sigma is None else math.exp(-(d - rho) / sigma))
    out = {}
    for (i, j) in W:
        a, b = min(i, j), max(i, j)
        x, y = W.get((a, b), 0.0), W.get((b, a), 0.0)
        if x + y - x * y >= 1e-6:
            out[(a, b)] = x + y - x * y
    return out


def exact_tree(X: np.ndarray, y: np.ndarray, depth: int = 3) -> dict:
    nodes = {}

    def grow(k, idx, d):
        n0, n1 = int((y[idx] == 0).sum()), int((y[idx] == 1).sum())
        nodes[k] = (d, n0, n1, None, None)
        if d == depth or n0 == 0 or n1 == 0:
            return
        best = None
        for f in range(X.shape[1]):
            vals = np.unique(X[idx, f])
            for a, b in zip(vals[:-1], vals[1:]):
                t = (a + b) / 2
                left = idx[X[idx, f] <= t]
                right = idx[X[idx, f] > t]
                g = 0.0
                for part in (left, right):
                    p1 = (y[part] == 1).mean()
                    g += len(part) * (1 - p1 ** 2 - (1 - p1) ** 2)
                key = (round(g / len(idx), 12), f, t)
                if best is None or key < best:
                    best = key
        if best is None:
            return
        _, f, t = best
        nodes[k] = (d, n0, n1, f, t)
        grow(2 * k, idx[X[idx, f] <= t], d + 1)
        grow(2 * k + 1, idx[X[idx, f] > t], d + 1)

    grow(1, np.arange(len(y)), 0)
    return nodes

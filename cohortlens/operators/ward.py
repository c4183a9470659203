"""Exact bottom-up Ward hierarchy by rounds of reciprocal nearest neighbours.

Leaves are rows numbered 0..n-1 in key order. The merge height of clusters A
and B is ``sqrt(2 nA nB / (nA + nB)) * |cA - cB|``; ties between pairs go to
the pair whose smaller lowest-leaf number is least, then the other one.

1. Identical points merge first at height 0. For a group of identical leaves
   l0 < l1 < ... the merges are (l0, l1), then (that, l2), and so on; the step
   numbers follow from global positions (a dense index over (l0, leaf)), so a
   group holding a large share of all rows needs no per-group window.
2. Each round, every live cluster finds its nearest neighbour under the order
   (height, lower low leaf, other low leaf), and all reciprocal pairs merge.
   Ward's distance is reducible, so this yields the same merges as the greedy
   one-at-a-time algorithm; sorting merges by that order recovers the steps.
3. The neighbour search looks in a cluster's own tile first, and then in those
   tiles that could hold a cluster to merge at a lower height.

Live clusters are checkpointed every round; only counts, a small sample and the
corners of the tiles reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.numbering import dense_index
from cohortlens.operators.tiles import nearest, tile_cuts, tile_of
from cohortlens.session import checkpoint, join_large

MERGE_COLUMNS = ["step", "left", "right", "distance", "size"]


def _leaves(df: DataFrame, cols: list[str], key: str) -> DataFrame:
    pts = df.select(F.col(key).alias("_key"),
                    F.array(*[F.col(c).cast("double") for c in cols]).alias("v"))
    return dense_index(pts, ["_key"], "leaf").drop("_key")


def zero_merges(leaves: DataFrame, n: int) -> tuple[DataFrame, DataFrame, int]:
    """Height-0 merges of identical points, and the clusters they leave.

    Returns ``(merges, clusters, z)`` with merges in final step numbering
    ``0..z-1`` and clusters ``(cid, low, size, v)`` (one per distinct point).
    """
    groups = checkpoint(leaves.groupBy("v").agg(F.min("leaf").alias("low"),
                                                F.count("*").alias("gsize")))
    multi = groups.where(F.col("gsize") > 1)
    members = join_large(leaves, multi, "v").select("leaf", "low", "gsize")
    pos = dense_index(members, ["low", "leaf"], "pos")
    heads = dense_index(multi.select("low"), ["low"], "hrank")
    starts = pos.where(F.col("leaf") == F.col("low")).select("low", F.col("pos").alias("hpos"))
    info = checkpoint(join_large(join_large(pos, heads, "low"), starts, "low"))
    zstep = F.col("pos") - F.col("hrank") - 1
    k = F.col("pos") - F.col("hpos")
    merges = info.where(F.col("leaf") != F.col("low")).select(
        zstep.alias("step"),
        F.when(k == 1, F.col("low")).otherwise(F.lit(n) + zstep - 1).alias("left"),
        F.col("leaf").alias("right"), F.lit(0.0).alias("distance"), (k + 1).alias("size"))
    last = info.where(F.col("leaf") == F.col("low")).select(
        "low", (F.lit(n) + F.col("hpos") + F.col("gsize") - 2 - F.col("hrank")).alias("zcid"))
    clusters = join_large(groups, last, "low", "left").select(
        F.coalesce("zcid", "low").alias("cid"), "low", F.col("gsize").alias("size"), "v")
    z = n - groups.count()
    return merges, clusters, z


def greedy_ward(clusters: list[tuple]) -> list[tuple]:
    """Greedy Ward merges of a few clusters ``(cid, low, size, centroid)``.

    Returns ``(left, right, h, size, k1, k2, new_index)`` in merge order, with
    new clusters referred to as ``("new", index)``. Used once the live set is
    small; the arithmetic matches the distributed rounds.
    """
    import numpy as np
    ids = [c[0] for c in clusters]
    low = np.array([c[1] for c in clusters], dtype=np.int64)
    size = np.array([c[2] for c in clusters], dtype=np.float64)
    cen = np.array([c[3] for c in clusters], dtype=np.float64)
    alive = np.ones(len(ids), dtype=bool)
    out = []
    for step in range(len(ids) - 1):
        idx = np.flatnonzero(alive)
        c = cen[idx]
        diff = c[:, None, :] - c[None, :, :]
        sq = np.zeros((len(idx), len(idx)))
        for j in range(c.shape[1]):
            sq = sq + diff[:, :, j] * diff[:, :, j]
        sa, sb = size[idx][:, None], size[idx][None, :]
        h = np.sqrt(2.0 * sa * sb / (sa + sb)) * np.sqrt(sq)
        k1 = np.minimum(low[idx][:, None], low[idx][None, :])
        k2 = np.maximum(low[idx][:, None], low[idx][None, :])
        iu = np.triu_indices(len(idx), 1)
        order = np.lexsort((k2[iu], k1[iu], h[iu]))[0]
        a, b = idx[iu[0][order]], idx[iu[1][order]]
        if low[b] < low[a]:
            a, b = b, a
        na, nb = size[a], size[b]
        merged = (cen[a] * na + cen[b] * nb) / (na + nb)
        out.append((ids[a], ids[b], float(h[iu][order]), int(na + nb),
                    int(low[a]), int(low[b])))
        alive[b] = False
        ids[a] = ("new", step)
        cen[a], size[a] = merged, na + nb
    return out


def ward_linkage(df: DataFrame, cols: list[str], key: str = "id",
                 local_finish: int = 256) -> DataFrame:
    """``(step, left, right, distance, size)``: the n-1 merges of the full tree.

    Distributed rounds run while more than ``local_finish`` clusters are live;
    the last few (a number fixed independently of the data) are merged
    greedily on the Spark driver.
    """
    spark = df.sparkSession
    leaves = checkpoint(_leaves(df, cols, key))
    n = leaves.count()
    if n < 2:
        return spark.createDataFrame(
            [], "step bigint, left bigint, right bigint, distance double, size bigint")
    zmerges, live, z = zero_merges(leaves, n)
    zmerges = checkpoint(zmerges)
    live = checkpoint(live.select("cid", "low", "size", "v"))
    out = ward_rounds(live, n, z, len(cols), local_finish)
    return zmerges.select(*MERGE_COLUMNS).unionByName(out)


def ward_rounds(live: DataFrame, n: int, z: int, d: int, local_finish: int = 256) -> DataFrame:
    """Ward merges of weighted clusters ``(cid, low, size, v)``, numbered from step ``z``.

    ``n`` is the number of leaves; new clusters get ids ``n + step``.
    """
    spark = live.sparkSession
    tmp_base = 4 * n
    nlive = live.count()
    # Of each cluster, the largest (h, k1, k2) of the merges in it. Merges are ordered by it and by
    # size, so a parent follows its children even where rounding makes its own height smaller.
    top = "struct<h: double, k1: bigint, k2: bigint>"
    live = live.withColumn("top", F.lit(None).cast(top))
    rnd = 0
    rounds = []
    cut_for = None
    while nlive > max(local_finish, 1):
        rnd += 1
        if cut_for is None or nlive < cut_for / 2:
            cuts, cut_for = tile_cuts(live.select(F.col("low").alias("id"), "v"), nlive), nlive
            live = checkpoint(live.withColumn("tile", tile_of(cuts)))
        # Clusters go by their lowest leaf: among equal heights the nearest is the one with the
        # lower such leaf. A pair that is found from both sides is reciprocal.
        nn = nearest(live.withColumn("id", F.col("low")), 1, d, weighted=True) \
            .groupBy("qid").agg(F.min(F.struct("d", "pid")).alias("b"))
        pairs = nn.groupBy(F.least("qid", "b.pid").alias("k1"), F.greatest("qid", "b.pid").alias("k2")) \
            .agg(F.min("b.d").alias("h"), F.count("*").alias("sides")).where("sides = 2")
        one = lambda k, x: live.select(F.col("low").alias(k), F.col("cid").alias(f"c{x}"), F.col("size").alias(f"s{x}"),
                                       F.col("v").alias(f"v{x}"), F.col("top").alias(f"t{x}"))
        tmp = F.lit(tmp_base + (rnd << 50)) + F.monotonically_increasing_id()
        merged = checkpoint(join_large(join_large(pairs, one("k1", "a"), "k1"), one("k2", "b"), "k2").select(
            tmp.alias("cid"), F.col("ca").alias("left"), F.col("cb").alias("right"),
            F.greatest(F.struct("h", "k1", "k2").cast(top), "ta", "tb").alias("top"),
            F.col("k1").alias("low"), (F.col("sa") + F.col("sb")).alias("size"),
            F.zip_with("va", "vb", lambda x, y: (x * F.col("sa") + y * F.col("sb")) /
                       (F.col("sa") + F.col("sb"))).alias("v")))
        m = merged.count()
        if m == 0:
            raise RuntimeError("no reciprocal pair found; the neighbour search is inconsistent")
        rounds.append(merged.select("cid", "left", "right", "size", "top.*"))
        gone = merged.select(F.col("left").alias("cid")).unionByName(
            merged.select(F.col("right").alias("cid")))
        live = checkpoint(join_large(live, gone, "cid", "left_anti")
                          .unionByName(merged.select("cid", "low", "size", "v", "top", tile_of(cuts).alias("tile"))))
        nlive -= m
    if nlive > 1:
        rest = live.collect()
        tops = {r["cid"]: tuple(r["top"] or ()) for r in rest}
        local = greedy_ward([(r["cid"], r["low"], r["size"], list(r["v"])) for r in rest])
        base = tmp_base + ((rnd + 1) << 50)
        resolve = lambda c: base + c[1] if isinstance(c, tuple) else c
        rows = []
        for i, (left, right, h, size, k1, k2) in enumerate(local):
            left, right = resolve(left), resolve(right)
            tops[base + i] = max((h, k1, k2), tops[left], tops[right])
            rows.append((base + i, left, right, size, *tops[base + i]))
        rounds.append(spark.createDataFrame(
            rows, "cid bigint, left bigint, right bigint, size bigint, h double, k1 bigint, "
                  "k2 bigint"))
    allm = rounds[0]
    for r in rounds[1:]:
        allm = allm.unionByName(r)
    ordered = checkpoint(dense_index(allm, ["h", "k1", "k2", "size"], "rank"))
    child = ordered.select(F.col("cid").alias("child"),
                           (F.lit(n + z) + F.col("rank")).alias("fid"))
    known = join_large(ordered, child.withColumnRenamed("child", "left").withColumnRenamed("fid", "lf"),
                       "left", "left")
    out = join_large(known, child.withColumnRenamed("child", "right").withColumnRenamed("fid", "rf"),
                     "right", "left") \
        .select((F.lit(z) + F.col("rank")).alias("step"),
                F.coalesce("lf", "left").alias("left"), F.coalesce("rf", "right").alias("right"),
                F.col("h").alias("distance"), F.col("size").cast("long").alias("size"))
    return out


def ward_microclusters(df: DataFrame, cols: list[str], k: int = 64, seed: int = 0,
                       local_finish: int = 256) -> tuple[DataFrame, DataFrame]:
    """Approximate Ward for large inputs: Ward over weighted k-means micro-clusters.

    Returns ``(merges, members)``: merges over micro-clusters numbered 0..m-1
    (sizes count points), and ``(id, micro)`` for every row. Exact when every
    micro-cluster holds identical points.
    """
    from cohortlens.operators.kmeans import mllib_kmeans
    _, assigned = mllib_kmeans(df, cols, k=k, seed=seed)
    members = checkpoint(assigned.select(F.col("id"), F.col("cluster").alias("raw")), "ward")
    centres = df.join(members, "id").groupBy("raw").agg(
        F.count("*").alias("size"), F.min("id").alias("first"),
        *[F.avg(c).alias(f"m{j}") for j, c in enumerate(cols)])
    centres = checkpoint(dense_index(centres, ["first"], "micro"), "ward")
    m = centres.count()
    live = centres.select(F.col("micro").alias("cid"), F.col("micro").alias("low"), "size",
                          F.array(*[F.col(f"m{j}") for j in range(len(cols))]).alias("v"))
    merges = ward_rounds(checkpoint(live, "ward"), m, 0, len(cols), local_finish) if m > 1 else \
        df.sparkSession.createDataFrame([], "step bigint, left bigint, right bigint, "
                                            "distance double, size bigint")
    return merges, members.join(centres.select("raw", "micro"), "raw").select("id", "micro")

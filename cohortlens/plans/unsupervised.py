"""Unsupervised jobs on the flower measurements: scaling, projection and clustering."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.operators import frames, kmeans, plotdata, reduction
from cohortlens.sources.tables import BLOOM_FEATURES, read_table


def _blooms(spark, data_dir):
    return read_table(spark, data_dir, "blooms")


def standardize(spark, data_dir):
    return reduction.standardize(_blooms(spark, data_dir), BLOOM_FEATURES)


def pca_fit(spark, data_dir, k: int = 2):
    model = reduction.pca_fit(_blooms(spark, data_dir), BLOOM_FEATURES, k)
    return reduction.pca_frame(spark, model)


def pca_project(spark, data_dir, k: int = 2):
    b = _blooms(spark, data_dir)
    model = reduction.pca_fit(b, BLOOM_FEATURES, k)
    s = reduction.pca_scores(model)
    return b.select("id", s[0].alias("pc1"), s[1].alias("pc2"))


def species_centres(b):
    return kmeans.class_means(b, BLOOM_FEATURES, "species")


def kmeans_assign(spark, data_dir):
    b = _blooms(spark, data_dir)
    return kmeans.assign(b, BLOOM_FEATURES, species_centres(b)).select("id", "cluster", "distance")


def cluster_agreement(spark, data_dir, a: int = 0, b: int = 1):
    bl = _blooms(spark, data_dir)
    assigned = kmeans.assign(bl, BLOOM_FEATURES, species_centres(bl))
    swapped = frames.swap_labels(assigned, "cluster", a, b, "swapped")
    agg = swapped.agg(F.count_if(F.col("swapped") == F.col("species")).alias("correct"),
                      F.count("*").alias("_n"))
    return agg.select("correct", (F.col("_n") - F.col("correct")).alias("incorrect"),
                      F.try_divide(F.col("correct"), F.col("_n")).cast("double")
                      .alias("accuracy"))


def kmeans_fit(spark, data_dir, k: int = 3):
    b = _blooms(spark, data_dir)
    init = kmeans.first_distinct_rows(b, BLOOM_FEATURES, k)
    return kmeans.kmeans_frame(spark, kmeans.lloyd(b, BLOOM_FEATURES, init))


def kmeans_default_fit(spark, data_dir, k: int = 8, seed: int = 0):
    """MLlib k-means with eight clusters, k-means|| seeding and up to 300 rounds."""
    b = _blooms(spark, data_dir)
    model, assigned = kmeans.mllib_kmeans(b, BLOOM_FEATURES, k=k, seed=seed)
    centres = model.clusterCenters()
    stats = kmeans.assign(assigned.drop("cluster"), BLOOM_FEATURES, centres) \
        .groupBy("cluster").agg(F.count("*").alias("size"),
                                F.sum(F.col("distance") * F.col("distance")).alias("inertia"))
    rows = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)],
                                 "cluster int, centre array<double>")
    return rows.join(stats, "cluster", "left").select(
        "cluster", "centre", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        F.coalesce("inertia", F.lit(0.0)).alias("inertia"))


def pair_bins(spark, data_dir, bins: int = 20):
    return plotdata.pair_bins(_blooms(spark, data_dir), BLOOM_FEATURES, "species", bins)


def dbscan(spark, data_dir, eps: float = 0.6, min_samples: int = 5):
    from cohortlens.operators.dbscan import dbscan as run
    return run(_blooms(spark, data_dir), BLOOM_FEATURES, eps, min_samples)


def ward_linkage(spark, data_dir):
    from cohortlens.operators.ward import ward_linkage as run
    return run(_blooms(spark, data_dir), BLOOM_FEATURES)


def linkage_sizes(spark, data_dir):
    """Leaf counts recomputed from the bare structure of the Ward tree."""
    from cohortlens.operators.dendrogram import leaf_counts
    from cohortlens.session import checkpoint
    merges = checkpoint(ward_linkage(spark, data_dir).select("step", "left", "right"), "ward")
    return leaf_counts(merges, merges.count() + 1)


def dendrogram_layout(spark, data_dir):
    from cohortlens.operators.dendrogram import dendrogram_layout as layout
    from cohortlens.session import checkpoint
    merges = checkpoint(ward_linkage(spark, data_dir), "ward")
    return layout(merges, merges.count() + 1)


def _scaled_points(spark, data_dir):
    return reduction.standardize(_blooms(spark, data_dir), BLOOM_FEATURES, out="v")


def umap_graph(spark, data_dir, k: int = 15):
    from cohortlens.operators.umap import fuzzy_graph
    from cohortlens.session import checkpoint
    # written once: points computed twice could differ in the last digit and not meet again
    return fuzzy_graph(checkpoint(_scaled_points(spark, data_dir), "umap"), k)


def _pca_init(points):
    """Two leading principal components of the points, each scaled to [0, 10]."""
    from cohortlens.operators.reduction import pca_fit, pca_scores
    d = len(points.select("v").first()["v"])
    cols = [f"c{j}" for j in range(d)]
    flat = points.select("id", *[F.col("v")[j].alias(c) for j, c in enumerate(cols)])
    model = pca_fit(flat, cols, 2)
    s = pca_scores(model, cols)
    sc = flat.select("id", s[0].alias("p"), s[1].alias("q"))
    r = sc.agg(F.min("p").alias("lp"), F.max("p").alias("hp"), F.min("q").alias("lq"),
               F.max("q").alias("hq"))
    lp, hp, lq, hq = (r.select(c).scalar() for c in ("lp", "hp", "lq", "hq"))
    scale = lambda v, lo, hi: F.when(hi > lo, F.lit(10.0) * (v - lo) / (hi - lo)).otherwise(0.0)
    return sc.select("id", scale(F.col("p"), lp, hp).alias("x"), scale(F.col("q"), lq, hq).alias("y"))


def umap_embed(spark, data_dir, k: int = 15, epochs: int | None = None):
    from cohortlens.operators.umap import embed, fuzzy_graph
    from cohortlens.session import checkpoint
    pts = checkpoint(_scaled_points(spark, data_dir), "umap")
    graph = checkpoint(fuzzy_graph(pts, k), "umap")
    return embed(graph, _pca_init(pts), epochs)


def umap_trustworthiness(spark, data_dir, k: int = 14, epochs: int | None = None):
    """Per flower, the share of its 14 nearest neighbours in the standardized
    measurements that stay among its 14 nearest in the 2-D layout."""
    from cohortlens.operators.umap import embed, fuzzy_graph, neighbour_retention
    from cohortlens.session import checkpoint
    pts = checkpoint(_scaled_points(spark, data_dir), "umap")
    layout = checkpoint(embed(checkpoint(fuzzy_graph(pts), "umap"), _pca_init(pts), epochs),
                        "umap")
    return neighbour_retention(pts, layout.select("id", F.array("x", "y").alias("v")), k)


def ward_clusters(spark, data_dir, k: int = 3):
    """Flat Ward clusters: the k clusters left by undoing the top k-1 merges, per flower."""
    from cohortlens.operators.dendrogram import cut_tree
    from cohortlens.operators.numbering import dense_index
    from cohortlens.operators.ward import ward_linkage as run_ward
    from cohortlens.session import checkpoint, join_large
    b = _blooms(spark, data_dir)
    merges = checkpoint(run_ward(b, BLOOM_FEATURES), "ward")
    leaves = dense_index(b.select("id"), ["id"], "leaf")
    return join_large(cut_tree(merges, merges.count() + 1, k), leaves, "leaf").select("id", "cluster")


def dbscan_summary(spark, data_dir, eps: float = 0.6, min_samples: int = 5):
    """Per DBSCAN cluster (-1 is noise): rows, core rows and border rows."""
    labels = dbscan(spark, data_dir, eps, min_samples)
    return labels.groupBy("cluster").agg(
        F.count("*").alias("rows"), F.count_if("is_core").alias("core"),
        F.count_if(~F.col("is_core") & (F.col("cluster") >= 0)).alias("border"))


def ward_approx_microclusters(spark, data_dir, k: int = 64):
    """Ward over k-means micro-clusters: merges among micro-clusters, sizes in rows."""
    from cohortlens.operators.ward import ward_microclusters
    merges, _ = ward_microclusters(_blooms(spark, data_dir), BLOOM_FEATURES, k)
    return merges


def clustering_workflow(spark, data_dir, ward_k: int = 3, umap_epochs: int | None = None):
    """The whole unsupervised flow, one row per flower: principal-component scores,
    k-means (eight clusters) label, Ward cluster at ``ward_k`` clusters, DBSCAN
    label and core flag, and the 2-D layout."""
    from cohortlens.operators.dbscan import dbscan as run_dbscan
    from cohortlens.operators.dendrogram import cut_tree
    from cohortlens.operators.numbering import dense_index
    from cohortlens.operators.umap import embed, fuzzy_graph
    from cohortlens.operators.ward import ward_linkage as run_ward
    from cohortlens.session import checkpoint
    b = checkpoint(_blooms(spark, data_dir), "flow")
    model = reduction.pca_fit(b, BLOOM_FEATURES, 2)
    s = reduction.pca_scores(model)
    out = b.select("id", "species", s[0].alias("pc1"), s[1].alias("pc2"))
    _, km = kmeans.mllib_kmeans(b, BLOOM_FEATURES, k=8, seed=0)
    out = out.join(km.select("id", F.col("cluster").alias("kmeans")), "id")
    merges = checkpoint(run_ward(b, BLOOM_FEATURES), "flow")
    n = merges.count() + 1
    leaves = dense_index(b.select("id"), ["id"], "leaf")
    wc = cut_tree(merges, n, ward_k).join(leaves, "leaf").select("id", F.col("cluster").alias("ward"))
    out = out.join(wc, "id")
    db = run_dbscan(b, BLOOM_FEATURES).select("id", F.col("cluster").alias("dbscan"),
                                              F.col("is_core").alias("dbscan_core"))
    out = out.join(db, "id")
    pts = checkpoint(reduction.standardize(b, BLOOM_FEATURES, out="v"), "flow")
    layout = embed(checkpoint(fuzzy_graph(pts), "flow"), _pca_init(pts), umap_epochs)
    return out.join(layout.select("id", F.col("x").alias("umap_x"), F.col("y").alias("umap_y")),
                    "id")

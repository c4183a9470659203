"""k-means: nearest-centre assignment and Lloyd rounds driven from the Spark driver.

Centres are k small vectors passed as literals, so each round is one map plus
one grouped aggregate over the rows with partial aggregation; nothing but the
k new centres returns to the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sq_distance(cols: list[str], centre) -> Column:
    e = F.lit(0.0)
    for c, v in zip(cols, centre):
        diff = F.col(c) - F.lit(float(v))
        e = e + diff * diff
    return e


def nearest(cols: list[str], centres) -> Column:
    """struct(d2, cluster) of the nearest centre; ties go to the lower index."""
    cands = [F.struct(sq_distance(cols, c).alias("d2"), F.lit(i).alias("cluster"))
             for i, c in enumerate(centres)]
    return F.array_min(F.array(*cands))


def assign(df: DataFrame, cols: list[str], centres, out: str = "cluster") -> DataFrame:
    """Adds the nearest centre's index and the Euclidean ``distance`` to it."""
    nn = nearest(cols, centres)
    return df.withColumn("_nn", nn).withColumn(out, F.col("_nn.cluster")) \
        .withColumn("distance", F.sqrt(F.col("_nn.d2"))).drop("_nn")


def class_means(df: DataFrame, cols: list[str], label: str) -> list[list[float]]:
    """Mean vector of each class, in class order (k small rows)."""
    rows = df.groupBy(label).agg(*[F.avg(c).alias(c) for c in cols]).orderBy(label).collect()
    return [[float(r[c]) for c in cols] for r in rows]


def first_distinct_rows(df: DataFrame, cols: list[str], k: int, key: str = "id"):
    """Vectors of the k rows with the smallest key that have distinct vectors."""
    rows = df.groupBy(*cols).agg(F.min(key).alias("_k")).orderBy("_k").limit(k).collect()
    return [[float(r[c]) for c in cols] for r in rows]


@dataclass(frozen=True)
class KMeansResult:
    centres: tuple[tuple[float, ...], ...]
    sizes: tuple[int, ...]
    inertia: tuple[float, ...]
    rounds: int


def lloyd(df: DataFrame, cols: list[str], init) -> KMeansResult:
    """Lloyd rounds from given centres until no assignment changes.

    A centre that loses all its rows stays where it is.
    """
    data = df.select(*cols).persist()
    try:
        centres = [list(map(float, c)) for c in init]
        prev = None
        for rnd in count(1):
            cur = nearest(cols, centres)
            frame = data.withColumn("_a", cur)
            aggs = [F.count("*").alias("n"), F.sum("_a.d2").alias("inertia")]
            aggs += [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
            if prev is not None:
                aggs.append(F.sum((F.col("_a.cluster") != F.col("_p.cluster")).cast("long"))
                            .alias("changed"))
                frame = frame.withColumn("_p", nearest(cols, prev))
            rows = {r["c"]: r for r in frame.groupBy(F.col("_a.cluster").alias("c"))
                    .agg(*aggs).collect()}
            changed = sum(int(r["changed"]) for r in rows.values()) if prev is not None else None
            new = [[float(rows[i][f"m{j}"]) for j in range(len(cols))] if i in rows else centres[i]
                   for i in range(len(centres))]
            if changed == 0:
                return KMeansResult(tuple(tuple(c) for c in new),
                                    tuple(int(rows[i]["n"]) if i in rows else 0
                                          for i in range(len(centres))),
                                    tuple(float(rows[i]["inertia"]) if i in rows else 0.0
                                          for i in range(len(centres))), rnd)
            prev, centres = centres, new
    finally:
        data.unpersist()


def kmeans_frame(spark, res: KMeansResult) -> DataFrame:
    rows = [(i, list(c), s, w) for i, (c, s, w) in enumerate(zip(res.centres, res.sizes,
                                                                 res.inertia))]
    return spark.createDataFrame(rows, "cluster int, centre array<double>, size bigint, "
                                       "inertia double")


def mllib_kmeans(df: DataFrame, cols: list[str], k: int = 8, max_iter: int = 300,
                 seed: int = 0, tol: float = 1e-4):
    """MLlib k-means with k-means|| seeding (the parallel form of careful seeding)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    vec = VectorAssembler(inputCols=cols, outputCol="_features").transform(df)
    model = KMeans(k=k, maxIter=max_iter, seed=seed, tol=tol, initMode="k-means||",
                   featuresCol="_features", predictionCol="cluster").fit(vec)
    return model, model.transform(vec).drop("_features")

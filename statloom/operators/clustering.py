"""K-means segmentation with checks for convergence and empty clusters."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from statloom.functions.expressions import collection_literal, quoted
from statloom.sources.scratch import checkpointed

Point = Sequence[float]

ROWS_PER_TASK = 1_000_000
MAX_REFINEMENTS = 100


def fit_kmeans_segments(
    df: DataFrame,
    id_col: str,
    feature_cols: Sequence[str],
    k: int,
    max_unstable_fraction: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``segment`` and its ``distance`` to that segment's centroid.

    MLlib fits centroids on all rows. They are then refined until at most ``max_unstable_fraction``
    of the rows are closer to another segment's centroid and there are ``k`` segments, given enough
    distinct points. Segments are numbered from 0 by descending size, then by minimum id. The
    result is independent of input partitioning and row order.
    """
    n_rows = df.count()
    if n_rows == 0:
        return df.selectExpr("*", "0L AS segment", "0D AS distance")

    cols = [quoted(name) for name in feature_cols]
    # MLlib samples initial centroids per partition, so repartition by id for deterministic results.
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK
    )
    df = checkpointed(df.repartition(n_partitions, id_col).sortWithinPartitions(id_col))
    vectors = df.select(array_to_vector(F.array(*cols)).alias("features"))
    centroids = (
        KMeans(k=k, seed=seed, maxIter=100, tol=0.01).fit(vectors).clusterCenters()
    )
    for _ in range(MAX_REFINEMENTS):
        nearest_cluster = F.expr(
            "int(array_position(_distances, array_min(_distances)) - 1)"
        )
        assigned = _with_distances(df, cols, centroids).withColumn(
            "_cluster", nearest_cluster
        )
        clusters = _summarise_clusters(assigned, id_col, cols)
        centroids = [cluster.mean for cluster in clusters]
        if len(clusters) < k and (
            new_centroid := _find_new_centre(assigned, cols, centroids)
        ):
            centroids.append(new_centroid)
            continue

        segment_ids = {cluster["_cluster"]: i for i, cluster in enumerate(clusters)}
        segment = collection_literal(
            [*map(segment_ids.get, range(k))], "array<bigint>"
        )[F.col("_cluster")]
        segmented = (
            _with_distances(assigned, cols, centroids)
            .withColumn("segment", segment)
            .withColumn("distance", F.expr("_distances[segment]"))
        )
        (n_unstable,) = segmented.selectExpr(
            "count_if(distance > array_min(_distances))"
        ).first()
        if n_unstable <= max_unstable_fraction * n_rows:
            return segmented.drop("_cluster", "_distances")
    raise RuntimeError(
        f"the segments were not stable after {MAX_REFINEMENTS} refinements"
    )


def _with_distances(
    df: DataFrame, cols: Sequence[str], centroids: Sequence[Point]
) -> DataFrame:
    def distance_sql(centroid: Point) -> str:
        deltas = (f"({col} - {float(value)!r}D)" for col, value in zip(cols, centroid))
        return f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})"

    return df.withColumn(
        "_distances", F.expr(f"array({', '.join(map(distance_sql, centroids))})")
    )


def _summarise_clusters(
    assigned: DataFrame, id_col: str, cols: Sequence[str]
) -> list[Row]:
    """Collect one summary row per non-empty cluster, sorted in segment order."""
    clusters = assigned.groupBy("_cluster").agg(
        F.count("*").alias("size"),
        F.min(id_col).alias("first_id"),
        F.array(*map(F.avg, cols)).alias("mean"),
    )
    return sorted(
        clusters.collect(), key=lambda cluster: (-cluster.size, cluster.first_id)
    )


def _find_new_centre(
    assigned: DataFrame, cols: Sequence[str], centroids: list[Point]
) -> Point | None:
    """Pick an additional centroid from a cluster with at least two distinct points, if any."""
    point = F.array(*cols)
    bounds = assigned.groupBy("_cluster").agg(
        F.min(point).alias("low"), F.max(point).alias("high")
    )
    splittable = bounds.filter("low <> high").select("low", "high").collect()
    return min(
        (bound for row in splittable for bound in row if bound not in centroids),
        default=None,
    )

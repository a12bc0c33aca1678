"""Customer segmentation by income, purchases and age.

Clusters are fitted with MLlib's k-means, which is not guaranteed to outperform the fixed purchase
bands or to produce four non-empty clusters. Its result is therefore evaluated and, if needed,
refined with further iterations that each collect one row per cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, stddev_pop

from dimwright.functions.sql import Sql, array, literal
from dimwright.model.customer import PURCHASE_BANDS
from dimwright.sources.scratch import materialize_measured

CONVERGENCE_FRACTION = 0.98
"""Iteration stops once this fraction of customers is already assigned to the nearest centroid."""

_FEATURES = {
    "income": "log1p(annual_income)",
    "purchases": "log1p(total_purchase_amount)",
    "age": "CAST(age AS DOUBLE)",
}


class Cluster(NamedTuple):
    """A segment's size and the mean z-score of each feature."""

    size: int
    income: float
    purchases: float
    age: float

    @property
    def centre(self) -> tuple[float, ...]:
        return self[1:]


class Segmentation(NamedTuple):
    """Each customer's ``cluster_no`` (1-based, by ascending purchases) and the ordered clusters."""

    assignments: DataFrame
    clusters: list[Cluster]


def _standardised_points(dimension: DataFrame) -> DataFrame:
    band = PURCHASE_BANDS.label("total_purchase_amount")
    valid_rows = dimension.filter(
        "annual_income >= 0 AND total_purchase_amount >= 0 AND age >= 0"
    )
    points, stats = materialize_measured(
        valid_rows.selectExpr(
            "customer_key",
            f"array_position({literal(PURCHASE_BANDS.labels)}, {band}) AS band",
            *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        ),
        **{f"mean_{name}": avg(name) for name in _FEATURES},
        **{f"spread_{name}": stddev_pop(name) for name in _FEATURES},
    )

    def standardise(name: str) -> Sql:
        mean = stats[f"mean_{name}"]
        stddev = stats[f"spread_{name}"]
        return f"({name} - ({literal(mean)})) / {literal(stddev)}" if stddev else "0D"

    return points.withColumns({name: F.expr(standardise(name)) for name in _FEATURES})


def _squared_distances(centroids: Sequence[Sequence[float]]) -> Sql:
    def squared_distance(centroid: Sequence[float]) -> Sql:
        diffs = (
            f"({name} - ({literal(x)}))"
            for name, x in zip(_FEATURES, centroid, strict=True)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return array(map(squared_distance, centroids))


def _nearest_centre(centroids: Sequence[Sequence[float]]) -> Sql:
    """Build an expression for the 1-based index of the centroid nearest to each point."""
    distances = _squared_distances(centroids)
    return f"array_position({distances}, array_min({distances}))"


def _evaluate_assignment(
    points: DataFrame, assignment: Sql, previous: Sql
) -> tuple[dict[int, Cluster], int]:
    """Return an assignment's clusters and the number of points reassigned from ``previous``."""
    rows = (
        points.withColumn("cluster", F.expr(assignment))
        .groupBy("cluster")
        .agg(
            F.expr(f"count_if(cluster <> {previous})"), count("*"), *map(avg, _FEATURES)
        )
        .collect()
    )
    clusters = {cluster_id: Cluster(*stats) for cluster_id, _, *stats in sorted(rows)}
    return clusters, sum(reassigned for _, reassigned, *_ in rows)


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Sequence[float]]
) -> list[Sequence[float]]:
    """Reseed each empty cluster at the point farthest from its nearest centroid.

    Stops early if every point coincides with a centroid.
    """
    while len(centroids) < len(PURCHASE_BANDS.labels):
        sq_dist = f"array_min({_squared_distances(centroids)})"
        max_sq_dist, *point = points.selectExpr(
            f"max(struct({sq_dist}, {', '.join(_FEATURES)}))"
        ).first()[0]
        if max_sq_dist < 1e-20:
            break
        centroids = [*centroids, point]
    return centroids


def _fit_centres(points: DataFrame) -> list[list[float]]:
    vectors = points.select(array_to_vector(F.array(*_FEATURES)).alias("features"))
    model = KMeans(k=len(PURCHASE_BANDS.labels), seed=0, tol=0.01, maxIter=50).fit(
        vectors
    )
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _explained_variance_ratio(clusters: Mapping[int, Cluster]) -> float:
    """Return the between-cluster sum of squares. Higher values mean tighter clusters."""
    return sum(c.size * sum(mean**2 for mean in c.centre) for c in clusters.values())


def learn_segments(
    dimension: DataFrame, convergence_fraction: float = CONVERGENCE_FRACTION
) -> Segmentation:
    """Cluster customers whose income, purchases and age are all non-null and non-negative."""
    points = _standardised_points(dimension)
    assignment = "band"
    clusters, _ = _evaluate_assignment(points, assignment, assignment)
    if clusters:
        kmeans_assignment = _nearest_centre(_fit_centres(points))
        kmeans_clusters, _ = _evaluate_assignment(points, kmeans_assignment, assignment)
        if _explained_variance_ratio(kmeans_clusters) > _explained_variance_ratio(
            clusters
        ):
            assignment, clusters = kmeans_assignment, kmeans_clusters

    max_reassigned = (1 - convergence_fraction) * sum(
        cluster.size for cluster in clusters.values()
    )
    while clusters:
        centroids = _reseed_empty_clusters(
            points, [cluster.centre for cluster in clusters.values()]
        )
        new_clusters, reassigned = _evaluate_assignment(
            points, _nearest_centre(centroids), assignment
        )
        if reassigned <= max_reassigned and len(centroids) == len(clusters):
            break
        assignment, clusters = _nearest_centre(centroids), new_clusters

    order = sorted(clusters, key=lambda cluster_id: clusters[cluster_id].purchases)
    cluster_no = (
        f"CAST(array_position({literal(order)}, {assignment}) AS INT) AS cluster_no"
    )
    return Segmentation(
        points.selectExpr("customer_key", cluster_no), [clusters[n] for n in order]
    )

"""K-means clustering of tickers by risk profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    expr,
    lit,
    sqrt,
    struct,
    transform,
    var_pop,
)

from quotemill.operators.groups import with_rows_below
from quotemill.operators.risk import RISK_METRICS
from quotemill.session import materialize

SCORES = dict(zip(RISK_METRICS, ("volatility_score", "return_score", "drawdown_score")))

# Convergence criteria: the maximum fraction of tickers closer to another cluster's mean than to their own, and
# the maximum ratio of within-cluster variance to total variance.
MOST_MISPLACED, MOST_UNEXPLAINED = 0.02, 0.5

_FIRST_ITERATIONS = 20

Centroids = list[list[float]]


def risk_scores(risk_metrics: DataFrame) -> DataFrame:
    """Score each risk metric as the fraction of tickers with a lower value, so that outliers do not dominate."""
    unpivoted = risk_metrics.dropna(subset=list(SCORES)).unpivot(
        "ticker", list(SCORES), "figure", "value"
    )
    return (
        with_rows_below(materialize(unpivoted), ["figure"], "value")
        .groupBy("ticker")
        .agg(
            *(
                expr(
                    f"max(rows_below / group_rows) FILTER (WHERE figure = '{metric}') AS {score}"
                )
                for metric, score in SCORES.items()
            )
        )
    )


def risk_groups(
    risk_metrics: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Return each ticker's scores, k-means ``cluster`` and ``distance`` to the cluster mean.

    Raises:
        ArithmeticError: If k-means converges to clusters that explain too little of the variance.
    """
    scores = materialize(
        risk_scores(risk_metrics).withColumn("point", array(*SCORES.values()))
    )
    assignments = scores.withColumn(
        "cluster",
        _nearest_centroid(_fit_centroids(scores, num_clusters, seed))["cluster"],
    )
    means = assignments.groupBy("cluster").agg(
        array(*map(avg, SCORES.values())).alias("centre")
    )
    return assignments.join(broadcast(means), "cluster").select(
        "ticker",
        *SCORES.values(),
        "cluster",
        sqrt(_squared_distance(col("centre"))).alias("distance"),
    )


def _fit_centroids(scores: DataFrame, num_clusters: int, seed: int) -> Centroids:
    """Fit ``num_clusters`` centroids to convergence, or fewer if there are not enough distinct points."""
    distinct_points = (
        scores.select("point").distinct().limit(num_clusters + 1).collect()
    )
    if len(distinct_points) <= num_clusters:
        return sorted(row.point for row in distinct_points)
    features = scores.select(array_to_vector(col("point")).alias("features"))
    model = KMeans(k=num_clusters, seed=seed, maxIter=_FIRST_ITERATIONS, tol=1e-3).fit(
        features
    )
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    while True:
        assignments = scores.withColumn("nearest", _nearest_centroid(centroids))
        mean = array(*map(avg, SCORES.values()))
        farthest = expr("max(struct(nearest.gap, point)) AS worst")
        clusters = sorted(
            assignments.groupBy("nearest.cluster")
            .agg(mean.alias("mean"), farthest)
            .collect()
        )
        means = [row.mean for row in clusters]
        if len(clusters) < num_clusters:
            # K-means can leave a cluster empty. Reseed it with the point farthest from its assigned centroid.
            centroids = [
                *(centroids[row.cluster] for row in clusters),
                max(row.worst for row in clusters).point,
            ]
            continue
        misassigned_ratio, unexplained_ratio = assignments.agg(
            avg(
                (_nearest_centroid(means)["cluster"] != col("nearest.cluster")).cast(
                    "int"
                )
            ),
            avg(_squared_distance(lit(means)[col("nearest.cluster")]))
            / sum(map(var_pop, SCORES.values())),
        ).first()
        if (
            misassigned_ratio <= MOST_MISPLACED
            and unexplained_ratio <= MOST_UNEXPLAINED
        ):
            return centroids
        if not misassigned_ratio:
            raise ArithmeticError(
                f"{num_clusters} groups leave {unexplained_ratio:.0%} of the spread unexplained"
            )
        centroids = means


def _squared_distance(centroid: Column) -> Column:
    return sum(
        (col(score) - centroid[axis]) ** 2 for axis, score in enumerate(SCORES.values())
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared distance to the nearest centroid (``gap``) and its index (``cluster``)."""
    return array_min(
        transform(
            lit(centroids).cast("array<array<double>>"),
            lambda centroid, index: struct(
                _squared_distance(centroid).alias("gap"), index.alias("cluster")
            ),
        )
    )

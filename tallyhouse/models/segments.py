"""Customer segmentation using k-means on recency, frequency and spend (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize

# K-means can converge to a poor local optimum. Restart it, up to `MAX_STARTS` runs in total,
# until the explained variance ratio reaches `GOOD_FIT_THRESHOLD`.
MAX_STARTS = 5
GOOD_FIT_THRESHOLD = 0.75
MAX_STEPS = 60
# Convergence tolerance for centroid movement, in standard deviations.
TOLERANCE = 0.005


def segment(customer_metrics: DataFrame, num_segments: int) -> DataFrame:
    """Add a `segment` from 1 to `num_segments` to each customer's RFM metrics.

    Order counts and spend are heavy-tailed, so they are log-transformed. All three features are
    then standardized. Segments are numbered in ascending order of spend.
    """
    customer_metrics = materialize(customer_metrics)
    features = [
        F.log1p(F.greatest(F.col("spend").cast("double"), F.lit(0.0))),
        F.ln("order_count"),
        F.col("recency_days").cast("double"),
    ]
    row_count, *stats = customer_metrics.agg(
        F.count("*"),
        *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    scaled = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats)
        if stddev
    ]
    if not scaled:
        return customer_metrics.withColumn("segment", F.lit(1))

    centroids = _fit_centroids(
        customer_metrics.select(F.array(*scaled).alias("point")),
        num_segments,
        row_count * len(scaled),
    )
    distances = F.array(
        *[
            sum((feature - coord) ** 2 for feature, coord in zip(scaled, centroid))
            for centroid in sorted(centroids)
        ]
    )
    nearest = F.array_position(distances, F.array_min(distances))
    return customer_metrics.withColumn("segment", nearest.cast("int"))


def _fit_centroids(
    points: DataFrame, k: int, total_sum_of_squares: float
) -> list[list[float]]:
    """Fit up to `k` centroids. `total_sum_of_squares` is the summed squared distance to the mean."""
    # Spark's k-means fails unless it has `k` distinct points to initialize from.
    distinct_points = points.distinct().take(k + 1)
    if len(distinct_points) <= k:
        return [row.point for row in distinct_points]

    features = points.select(array_to_vector("point").alias("features"))
    kmeans = KMeans(k=k, initSteps=k, maxIter=MAX_STEPS, tol=TOLERANCE)
    models = []
    for seed in range(MAX_STARTS):
        models.append(kmeans.setSeed(seed).fit(features))
        if (
            models[-1].summary.trainingCost
            <= (1 - GOOD_FIT_THRESHOLD) * total_sum_of_squares
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]

"""Customer segmentation using k-means on recency, frequency and spend (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.customers import days_before
from tallyhouse.operators.frames import create_small_df
from tallyhouse.plans.gold import filter_known_customers
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse

SEGMENT_CENTRES = "customer_segment_centres"
FEATURES = ("recency_log", "orders_log", "spend_log")

# Each initialization can converge to a different local optimum. Random initialization always gives
# k centroids, whereas k-means|| may give fewer on very small inputs.
_INIT_MODES = ("k-means||", "k-means||", "k-means||", "random")


def build_segment_features(customers: DataFrame, as_of: date) -> DataFrame:
    """Return log-transformed recency, order count and spend for each known customer."""
    metrics = (days_before(as_of, "last_order_date"), "total_orders", "lifetime_spend")
    log_features = (
        F.log1p(metric).alias(name) for name, metric in zip(FEATURES, metrics)
    )
    return filter_known_customers(customers).select("customer_id", *log_features)


def train_segments(
    warehouse: Warehouse, features: DataFrame, num_segments: int = 5
) -> None:
    """Fit k-means and publish each segment's scaled ``centre`` and the feature ``scaling``.

    K-means runs on all distinct points, weighted by customer count. Segments are numbered in
    ascending order of spend.
    """
    stddevs = (
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in FEATURES
    )
    scaling = [
        1 / stddev if stddev else 0.0 for stddev in features.agg(*stddevs).first()
    ]
    scaled_cols = [F.col(name) * factor for name, factor in zip(FEATURES, scaling)]
    point_counts = features.groupBy(F.array(*scaled_cols).alias("features")).count()
    with Scratch(warehouse.spark) as scratch:
        points = scratch.checkpoint(
            point_counts.withColumn("features", array_to_vector("features"))
        )

        def fit(seed: int) -> KMeansModel:
            kmeans = KMeans(
                k=num_segments,
                initMode=_INIT_MODES[seed],
                seed=seed,
                maxIter=100,
                tol=0.002,
            )
            return kmeans.setWeightCol("count").fit(points)

        if points.count() > num_segments:
            models = run_concurrently(warehouse.spark, fit, range(len(_INIT_MODES)))
            centres = min(
                models, key=lambda model: model.summary.trainingCost
            ).clusterCenters()
        else:
            centres = [row.features.toArray() for row in points.collect()]

    centres_by_spend = sorted(
        (centre.tolist() for centre in centres), key=lambda centre: centre[::-1]
    )
    rows = [
        (segment, centre, scaling) for segment, centre in enumerate(centres_by_spend)
    ]
    schema = "segment int, centre array<double>, scaling array<double>"
    warehouse.publish(SEGMENT_CENTRES, create_small_df(warehouse.spark, rows, schema))


def assign_segments(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Assign each customer to the ``segment`` with the nearest saved cluster centre."""
    distances = [
        sum(
            F.pow(F.col(name) * factor - coordinate, 2)
            for name, coordinate, factor in zip(FEATURES, centre, scaling)
        )
        for _, centre, scaling in sorted(warehouse.read(SEGMENT_CENTRES).collect())
    ]
    distances = F.array(*distances).cast("array<double>")
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return features.withColumn("segment", nearest.cast("int"))

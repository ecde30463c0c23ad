"""K-means clustering of assets into peer segments by size, trading activity and price movement."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.dedupe import keep_last
from quotelake.operators.parallel import run_concurrently
from quotelake.operators.scratch import checkpoint
from quotelake.silver.keys import SNAPSHOT_KEY, quotes

logger = logging.getLogger(__name__)

FEATURES = ("log_cap", "log_turnover", "log_move")
# A single initialisation often converges to a poor local optimum, such as a cluster containing only one outlier.
NUM_INITIALIZATIONS = 4
MAX_ITERATIONS = 200
# Features with a smaller standard deviation are treated as constant; standardising would amplify rounding errors.
ROUNDING_TOLERANCE = 1e-12


def segment_assets(silver: DataFrame, segments: int = 4) -> DataFrame:
    """Return each asset's three features and its ``segment``, numbered by descending mean log market cap."""
    assets = _with_standardized_features(checkpoint(_asset_features(silver)))
    num_clusters = assets.select("point").distinct().limit(segments).count()
    if num_clusters < 2:
        return assets.select("id", *FEATURES, F.lit(0).alias("segment"))

    points = assets.withColumn("point", array_to_vector("point"))
    kmeans = KMeans(
        featuresCol="point",
        k=num_clusters,
        initSteps=5,
        maxIter=MAX_ITERATIONS,
        tol=1e-3,
    )
    fit_jobs = [
        partial(kmeans.fit, points, {kmeans.seed: seed})
        for seed in range(NUM_INITIALIZATIONS)
    ]
    model = min(
        run_concurrently(silver.sparkSession, *fit_jobs),
        key=lambda candidate: candidate.summary.trainingCost,
    )
    if model.summary.numIter >= MAX_ITERATIONS:
        logger.warning(
            "The segments were still moving after %d iterations", MAX_ITERATIONS
        )

    centroid_caps = [center[0] for center in model.clusterCenters()]
    clusters_by_cap = sorted(
        range(len(centroid_caps)), key=lambda cluster: -centroid_caps[cluster]
    )
    segment = F.array_position(F.lit(clusters_by_cap), F.col("prediction")) - 1
    return model.transform(points).select(
        "id", *FEATURES, segment.cast("int").alias("segment")
    )


def _asset_features(silver: DataFrame) -> DataFrame:
    cap, volume, change = measures = [
        "market_cap",
        "total_volume",
        "price_change_percentage_24h",
    ]
    valid_quotes = quotes(silver).where(
        (F.col(cap) > 0) & (F.col(volume) > 0) & F.col(change).isNotNull()
    )
    return (
        keep_last(valid_quotes, SNAPSHOT_KEY, ["row_id"], measures)
        .groupBy("id")
        .agg(
            F.avg(F.ln(cap)).alias("log_cap"),
            F.avg(F.ln(volume) - F.ln(cap)).alias("log_turnover"),
            F.avg(F.log1p(F.abs(change))).alias("log_move"),
        )
    )


def _with_standardized_features(assets: DataFrame) -> DataFrame:
    moments = assets.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    z_scores = [
        (
            (F.col(name) - mean) / stddev
            if stddev and stddev > ROUNDING_TOLERANCE
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURES, moments, strict=True)
    ]
    return assets.withColumn("point", F.array(*z_scores))

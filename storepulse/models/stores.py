"""Store tiering and segmentation with k-means."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.anomalies import is_flagged
from storepulse.functions.labels import DEFAULT_TIER, SALES_TIERS
from storepulse.operators.relational import drop_null_rows
from storepulse.reports.sales import filter_stores_with_sales
from storepulse.session import materialize

TIERS_ASCENDING = (DEFAULT_TIER, *(name for _, name in sorted(SALES_TIERS)))
SEGMENT_FEATURES = ("log_orders", "avg_quantity", "flag_rate", "temp_rate")


def refit_tiers(store_performance: DataFrame, max_iterations: int = 20) -> DataFrame:
    """Reassign store tiers with k-means on log sales, initialised from the fixed tiers.

    Each iteration is a single aggregation over the stores that returns three centroids.
    """
    stores_df = materialize(
        filter_stores_with_sales(store_performance).withColumn(
            "size", F.log("total_sales")
        )
    )

    def compute_centroids(
        tier: Column, previous_tier: Column
    ) -> tuple[dict[str, float], int]:
        assigned_df = stores_df.select(
            "size", tier.alias("now"), previous_tier.alias("before")
        )
        means = (
            F.expr(f"avg(size) FILTER (WHERE now = '{name}')")
            for name in TIERS_ASCENDING
        )
        num_reassigned, *centroids = assigned_df.agg(
            F.expr("count_if(now != before)"), *means
        ).first()
        return {
            name: mean
            for name, mean in zip(TIERS_ASCENDING, centroids)
            if mean is not None
        }, num_reassigned

    tier = F.col("tier")
    centroids, _ = compute_centroids(tier, tier)
    for _ in range(max_iterations if centroids else 0):
        tier, previous_tier = _nearest_tier(centroids), tier
        centroids, num_reassigned = compute_centroids(tier, previous_tier)
        if not num_reassigned:
            break
    tier_centre = F.lit(None).cast("double")
    for name, log_sales in centroids.items():
        tier_centre = F.when(
            F.col("fitted_tier") == name, math.exp(log_sales)
        ).otherwise(tier_centre)
    return stores_df.select(
        "store_id",
        "total_sales",
        F.col("tier").alias("fixed_tier"),
        tier.alias("fitted_tier"),
    ).withColumn("tier_centre", tier_centre)


def _nearest_tier(centroids: Mapping[str, float]) -> Column:
    """Return the tier whose centroid is nearest to a store's log sales; ties go to the first listed."""
    candidates = (
        f"named_struct('distance', abs(size - {centroid!r}D), 'place', {index}, 'tier', '{name}')"
        for index, (name, centroid) in enumerate(centroids.items())
    )
    return F.expr(f"array_min(array({', '.join(candidates)})).tier")


def segment_stores(
    silver: DataFrame, num_segments: int = 4, min_orders: int = 30, seed: int = 0
) -> DataFrame:
    """Cluster stores by order volume, basket size and anomaly rates.

    Segments are numbered in ascending order of volume.
    """
    stores_df = materialize(
        drop_null_rows(silver, "store_id")
        .groupBy("store_id")
        .agg(
            F.count("*").alias("orders"),
            F.coalesce(F.avg("quantity"), F.lit(0.0)).alias("avg_quantity"),
            F.avg(is_flagged().cast("int")).alias("flag_rate"),
            F.avg("is_temp_anomaly").alias("temp_rate"),
        )
        .filter(F.col("orders") >= min_orders)
        .select("store_id", F.log("orders").alias("log_orders"), *SEGMENT_FEATURES[1:])
    )
    num_distinct, *feature_stats = stores_df.agg(
        F.approx_count_distinct(F.xxhash64(*SEGMENT_FEATURES)),
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in SEGMENT_FEATURES),
    ).first()
    if num_distinct < 2:
        return stores_df.withColumn("segment", F.lit(0))
    standardised = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(SEGMENT_FEATURES, feature_stats)
    )
    features_df = stores_df.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    # Fitting fails unless initialisation finds k distinct points; one step per centroid ensures that.
    k_means = KMeans(
        k=min(num_segments, num_distinct),
        initSteps=num_segments,
        seed=seed,
        maxIter=100,
        tol=1e-3,
    )
    model = k_means.fit(features_df)
    volumes = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_volume = sorted(range(len(volumes)), key=volumes.__getitem__)
    segment = (
        F.array_position(F.lit(clusters_by_volume), F.col("prediction")).cast("int") - 1
    )
    return model.transform(features_df).select(
        *stores_df.columns, segment.alias("segment")
    )

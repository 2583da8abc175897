"""Approximate reports that use sketches and sampling to keep memory usage bounded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from storepulse.functions.anomalies import anomaly_detected
from storepulse.functions.labels import upper_case
from storepulse.functions.numbers import finite_or_null
from storepulse.functions.times import day_bucket, month_bucket
from storepulse.operators.relational import (
    null_safe_join,
    union_by_name,
    drop_null_rows,
)
from storepulse.plans.silver import parse_order_times
from storepulse.session import create_local_df

DAILY_SKETCHES = "gold.daily_sketches"
# 2^13 registers: at most 4 kB per sketch, and a standard error of 1.2%.
SKETCH_LOG_SIZE = 13
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Bounds the count error to 0.03% of the total row count.
MAX_TRACKED_STORES = 10_000
# Per-task sketches are first merged into this many groups, so no single task receives them all.
NUM_MERGE_GROUPS = 256


def build_daily_sketches(bronze: DataFrame) -> DataFrame:
    """Build row counts and mergeable HLL sketches of order and store IDs per region and day."""

    def build_hll_sketch(col_name: str) -> Column:
        hashed = F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
        return F.hll_sketch_agg(hashed, SKETCH_LOG_SIZE)

    return (
        parse_order_times(bronze)
        .groupBy(
            upper_case("region").alias("region"), day_bucket("order_time").alias("day")
        )
        .agg(
            F.count("*").alias("row_count"),
            build_hll_sketch("order_id").alias("orders"),
            build_hll_sketch("store_id").alias("stores"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and stores per region and month, per region and overall.

    Filter `sketches` by day first to get estimates for any other period.
    """
    sketches_with_month = sketches.withColumn("month", month_bucket("day"))
    measures = [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("est_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("stores")).alias("est_stores"),
    ]
    grouping_sets = {"month": ["region", "month"], "region": ["region"], "total": []}
    return union_by_name(
        sketches_with_month.groupBy(*keys).agg(F.lit(level).alias("level"), *measures)
        for level, keys in grouping_sets.items()
    ).select("level", "region", "month", "row_count", "est_orders", "est_stores")


def estimate_quantiles(
    silver: DataFrame,
    measures: Sequence[str] = ("sales_amount", "temperature"),
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate percentiles of each measure's finite values per region and month."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(finite_or_null(name)).alias("value_count"),
            F.percentile_approx(
                finite_or_null(name).cast("double"), fractions, QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for name in measures
    ]
    return (
        silver.groupBy("region", month_bucket("order_time").alias("month"))
        .agg(F.array(*summaries).alias("summaries"))
        .select("region", "month", F.inline("summaries"))
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .withColumn("percentile", F.get(F.lit(list(percentiles)), "index"))
        .select("region", "month", "measure", "percentile", "value_count", "estimate")
    )


def find_heavy_hitter_stores(bronze: DataFrame, top_n: int = 10) -> DataFrame:
    """Find the stores with the most raw rows in a single pass, using a frequent-items sketch.

    The sketch only returns heavy hitters; any other store has fewer rows than its error bound.
    The same pass collects arbitrary fallback stores, which pad the result with a count of 1.
    """
    df = drop_null_rows(bronze, "store_id")
    total_rows, heavy_hitters, fallback_stores = (
        (0, [], []) if df.isEmpty() else _sketch_heavy_hitters(df, top_n)
    )
    counts = dict.fromkeys(fallback_stores, 1) | dict(heavy_hitters)
    top_stores = sorted(counts, key=lambda store: (-counts[store], store))[:top_n]
    return create_local_df(
        bronze.sparkSession,
        [
            (rank, store, counts[store], total_rows)
            for rank, store in enumerate(top_stores, start=1)
        ],
        "heavy_rank int, store_id string, est_rows bigint, total_rows bigint",
    )


def _sketch_heavy_hitters(df: DataFrame, top_n: int) -> Row:
    """Return the row count, up to `top_n` stores with counts, and one store per hash bucket."""
    bucket_cols = [f"lane_{bucket}" for bucket in range(top_n)]
    bucketed = df.select(
        "store_id", F.pmod(F.hash("store_id"), F.lit(top_n)).alias("lane")
    )
    bucket_store_ids = (
        F.when(F.col("lane") == bucket, F.col("store_id")) for bucket in range(top_n)
    )
    partial_aggs = bucketed.groupBy(F.spark_partition_id() % NUM_MERGE_GROUPS).agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(store_id, {MAX_TRACKED_STORES})").alias(
            "sketch"
        ),
        *(
            F.min(store).alias(name)
            for store, name in zip(bucket_store_ids, bucket_cols)
        ),
    )
    merged_sketch = f"approx_top_k_combine(sketch, {MAX_TRACKED_STORES})"
    heavy_hitters = F.expr(f"approx_top_k_estimate({merged_sketch}, {top_n:d})")
    return partial_aggs.agg(
        F.sum("rows"), heavy_hitters, F.array_compact(F.array(*map(F.min, bucket_cols)))
    ).first()


def draw_stratified_sample(
    silver: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` orders per region and anomaly state, with sampling weights.

    Orders are selected by a hash of their ID, so the sample is deterministic and independent of
    row order. Each task shuffles only the rows with its lowest hashes.
    """
    strata_keys = ["region", "anomaly_detected"]
    orders = drop_null_rows(silver, "order_id").select(
        "region",
        anomaly_detected().alias("anomaly_detected"),
        "order_id",
        "sales_amount",
    )
    stratum_sizes = orders.groupBy(*strata_keys).agg(F.count("*").alias("stratum_rows"))
    stratum_window = Window.partitionBy(*strata_keys)
    hash_rank = F.row_number().over(
        stratum_window.orderBy(F.xxhash64(F.lit(seed), "order_id"), "order_id")
    )
    sampled = (
        orders.withColumn("lot", hash_rank)
        .filter(F.col("lot") <= sample_size)
        .withColumn("draw_no", F.row_number().over(stratum_window.orderBy("order_id")))
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(sample_size))
    return null_safe_join(sampled, stratum_sizes, strata_keys, "inner").select(
        *strata_keys,
        "draw_no",
        "order_id",
        "sales_amount",
        "stratum_rows",
        weight.alias("weight"),
    )

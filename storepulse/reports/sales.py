"""Sales reports by day, month, region and store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.anomalies import (
    anomaly_detected,
    is_flagged,
    is_plausible_reading,
)
from storepulse.functions.labels import assign_tier
from storepulse.functions.numbers import (
    finite_or_null,
    is_finite,
    is_positive_amount,
    round_to_cents,
)
from storepulse.functions.times import day_bucket, month_bucket
from storepulse.operators.ordered import running_sums, values_at_positions
from storepulse.operators.relational import (
    join_aggregate,
    union_by_name,
    weighted_mean,
    drop_null_rows,
)


def compute_daily_sales(silver: DataFrame) -> DataFrame:
    """Aggregate orders, sales and units by region and day, with trailing 7-day sales."""
    daily_totals = (
        drop_null_rows(silver, "order_time")
        .groupBy("region", day_bucket("order_time").alias("day"))
        .agg(
            F.count("*").alias("orders"),
            F.sum("sales_amount").alias("total_sales"),
            F.sum("quantity").alias("units_sold"),
        )
    )
    window_7d = (
        Window.partitionBy("region").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    return daily_totals.withColumn("sales_7d", F.sum("total_sales").over(window_7d))


def compute_sales_rollup(silver: DataFrame) -> DataFrame:
    """Roll up totals per store and month, per region and month, per region, and overall.

    Orders are aggregated once at store-month grain, and the higher levels reuse that shuffle.
    """
    store_month_totals = silver.groupBy(
        "region", month_bucket("order_time").alias("month"), "store_id"
    ).agg(
        F.count("*").alias("orders"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("units_sold"),
        F.sum("anomaly_flag").alias("system_anomalies"),
    )
    sum_cols = ["total_sales", "units_sold", "system_anomalies"]

    def aggregate_level(level: str, keys: list[str], store_count: Column) -> DataFrame:
        return store_month_totals.groupBy(*keys).agg(
            F.lit(level).alias("level"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
            store_count.alias("stores"),
            *(F.sum(column).alias(column) for column in sum_cols),
        )

    levels = [
        aggregate_level("store", ["region", "month", "store_id"], F.count("store_id")),
        aggregate_level("month", ["region", "month"], F.count("store_id")),
        aggregate_level("region", ["region"], F.count_distinct("store_id")),
        aggregate_level("total", [], F.count_distinct("store_id")),
    ]
    return union_by_name(levels).select(
        "level", "region", "month", "store_id", "orders", "stores", *sum_cols
    )


def compute_monthly_growth(monthly_sales: DataFrame) -> DataFrame:
    """Compute month-over-month growth, year-to-date sales and regional share from the gold table."""
    month_index = F.year("month") * 12 + F.month("month")
    prev_month_window = (
        Window.partitionBy("region").orderBy(month_index).rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy("region", F.year("month")).orderBy("month")
    sales_sum = F.sum("total_sales")

    def divide_sales_by(divisor: Column) -> Column:
        return F.when(
            round_to_cents(divisor) != 0, F.try_divide("total_sales", divisor)
        )

    return monthly_sales.filter(F.col("month").isNotNull()).select(
        "region",
        "month",
        "total_sales",
        sales_sum.over(prev_month_window).alias("previous_sales"),
        divide_sales_by(sales_sum.over(prev_month_window)).alias("growth_factor"),
        sales_sum.over(ytd_window).alias("year_to_date"),
        divide_sales_by(sales_sum.over(Window.partitionBy("month"))).alias(
            "month_share"
        ),
    )


def get_top_stores(silver: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top stores by sales per region and month. Tasks shuffle only their local top N."""
    totals = (
        drop_null_rows(silver, "store_id", "order_time")
        .groupBy("region", month_bucket("order_time").alias("month"), "store_id")
        .agg(
            F.sum(finite_or_null("sales_amount")).alias("total_sales"),
            F.sum("anomaly_flag").alias("system_anomalies"),
        )
        .filter(F.col("total_sales").isNotNull())
    )
    rank_window = Window.partitionBy("region", "month").orderBy(*_sales_desc_order())
    return (
        totals.withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= top_n)
        .select(
            "region",
            "month",
            "sales_rank",
            "store_id",
            "total_sales",
            "system_anomalies",
        )
    )


def _sales_desc_order() -> list[Column]:
    return [round_to_cents("total_sales").desc(), F.col("store_id")]


def filter_stores_with_sales(store_performance: DataFrame) -> DataFrame:
    """Filter the gold store table to rows with a non-null `store_id` and positive, finite sales."""
    return drop_null_rows(store_performance, "store_id").filter(
        is_positive_amount("total_sales")
    )


def compute_sales_concentration(store_performance: DataFrame) -> DataFrame:
    """Rank stores with positive sales and compute their individual and cumulative sales shares."""
    ranked = running_sums(
        filter_stores_with_sales(store_performance),
        keys=[],
        order=_sales_desc_order(),
        sums={"sales_rank": F.lit(1), "sales": F.col("total_sales")},
    )
    return ranked.select(
        "store_id",
        "total_sales",
        "tier",
        "sales_rank",
        (F.col("total_sales") / F.col("sales_total")).alias("sales_share"),
        (F.col("sales") / F.col("sales_total")).alias("cumulative_share"),
    )


def summarise_tiers(silver: DataFrame) -> DataFrame:
    """Compute the anomaly rate and anomaly-weighted average sales for each store tier."""
    store_totals = silver.groupBy("store_id").agg(
        F.count("*").alias("orders"),
        F.sum("sales_amount").alias("sales"),
        F.count_if(anomaly_detected()).alias("anomalous"),
        F.sum("anomaly_flag").alias("anomaly_count"),
    )
    weight = F.when(F.col("anomaly_count") > 0, F.col("anomaly_count"))
    return store_totals.groupBy(assign_tier("sales").alias("tier")).agg(
        F.count("*").alias("stores"),
        F.sum("orders").alias("orders"),
        F.sum("sales").alias("total_sales"),
        F.sum("anomalous").alias("anomalous_orders"),
        (F.sum("anomalous") / F.sum("orders")).alias("anomaly_rate"),
        F.count(weight).alias("stores_with_anomalies"),
        weighted_mean("sales", weight).alias("weighted_avg_sales"),
    )


def find_amount_outliers(
    silver: DataFrame, min_orders: int = 20, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Find orders more than `iqr_multiplier` IQRs outside their store's exact quartiles."""
    orders = drop_null_rows(silver, "store_id").filter(is_finite("sales_amount"))
    positions = {"q1": lambda n: F.ceil(n / 4), "q3": lambda n: F.ceil(3 * n / 4)}
    quartiles = values_at_positions(orders, ["store_id"], "sales_amount", positions)
    amount = F.col("sales_amount")
    q1 = F.col("q1")
    q3 = F.col("q3")
    # The 0.001 tolerance stops rounding errors from flagging an amount exactly on the threshold.
    margin = iqr_multiplier * (q3 - q1) + 0.001
    outlier_side = F.when(amount > q3 + margin, "high").when(
        amount < q1 - margin, "low"
    )
    return (
        join_aggregate(
            orders, quartiles.filter(F.col("value_count") >= min_orders), ["store_id"]
        )
        .select("order_id", "store_id", amount, q1, q3, outlier_side.alias("side"))
        .filter(F.col("side").isNotNull())
    )


def aggregate_by_temperature_band(silver: DataFrame, width: int = 5) -> DataFrame:
    """Aggregate orders, flagged orders and sales by region and `width`-degree temperature band."""
    temperature = F.col("temperature")
    is_valid = is_plausible_reading()
    reading_status = (
        F.when(temperature.isNull(), "missing")
        .when(is_valid, "valid")
        .otherwise("invalid")
    )
    band_low = F.when(is_valid, F.floor(F.floor(temperature) / width) * width).cast(
        "int"
    )
    return silver.groupBy(
        "region", reading_status.alias("reading"), band_low.alias("band_low")
    ).agg(
        F.count("*").alias("orders"),
        F.count_if(is_flagged()).alias("flagged_orders"),
        F.sum("sales_amount").alias("total_sales"),
        F.avg("sales_amount").alias("avg_sale"),
    )

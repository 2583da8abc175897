"""Models for expected sales, sales forecasts and the effect of anomalies on sales."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.anomalies import is_anomalous_day, is_flagged, is_temp_anomaly
from storepulse.functions.numbers import finite_or_null, is_finite, is_positive_amount
from storepulse.functions.times import day_bucket, is_in_date_range
from storepulse.operators.relational import drop_null_rows
from storepulse.session import materialize, create_local_df


def estimate_expected_sales(
    anomaly_trend: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Estimate expected sales for each anomalous store-day as a store factor times a day factor.

    The factors are fitted alternately on non-anomalous days. A store's factor needs only its total
    and the list of those days, so each iteration shuffles only one partial sum per day.
    """
    sales_df = drop_null_rows(anomaly_trend, "store_id", "day").filter(
        is_positive_amount("sales")
    )
    sales_df = materialize(sales_df.withColumn("day_no", F.unix_date("day")))
    normal_df = sales_df.filter(~is_anomalous_day())
    day_totals = sorted(normal_df.groupBy("day_no").agg(F.sum("sales")).collect())
    day_indices = ((day_no, index) for index, (day_no, _) in enumerate(day_totals))
    calendar_df = F.broadcast(
        create_local_df(sales_df.sparkSession, day_indices, "day_no int, slot int")
    )
    stores_df = materialize(
        normal_df.join(calendar_df, "day_no")
        .groupBy("store_id")
        .agg(F.sum("sales").alias("total"), F.collect_list("slot").alias("slots"))
    )
    totals = np.array([total for _, total in day_totals], dtype=float)
    day_factors = np.ones(len(totals))
    for _ in range(num_iterations):
        store_factors_df = stores_df.withColumn(
            "factor", F.col("total") / _sum_at_indices("slots", day_factors)
        )
        exposure_df = store_factors_df.select(
            "factor", F.explode("slots").alias("slot")
        )
        factor_sums = sorted(exposure_df.groupBy("slot").agg(F.sum("factor")).collect())
        day_factors = totals / np.array(
            [total for _, total in factor_sums], dtype=float
        )
    expected = F.col("factor") * F.get(F.lit(day_factors), "slot")
    return (
        sales_df.filter(is_anomalous_day())
        .join(calendar_df, "day_no", "left")
        .join(store_factors_df.select("store_id", "factor"), "store_id", "left")
        .select("store_id", "day", "sales", expected.alias("expected_sales"))
    )


def _sum_at_indices(indices_col: str, values: np.ndarray) -> Column:
    lookup = F.lit(values)
    return F.aggregate(
        indices_col, F.lit(0.0), lambda acc, index: acc + F.get(lookup, index)
    )


def forecast_daily_sales(
    silver: DataFrame,
    cutoff: date,
    days: int = 28,
    active_days: int = 28,
    history_weeks: int = 8,
) -> DataFrame:
    """Return forecast and actual daily sales for each recently active store, starting at `cutoff`.

    The forecast is the store's median for that weekday in the weeks before `cutoff`. Once a store
    has opened, days without orders count as 0. The median minimises absolute error and is robust
    to occasional bulk orders or faults.
    """
    start_date = cutoff - timedelta(weeks=history_weeks)
    end_date = cutoff + timedelta(days=days - 1)
    order_time = F.col("order_time")
    offset = F.col("offset")
    stores_df = (
        drop_null_rows(silver, "store_id")
        .filter(is_in_date_range(order_time, start_date, end_date))
        .groupBy(
            "store_id",
            F.datediff(day_bucket(order_time), F.lit(cutoff)).alias("offset"),
        )
        .agg(F.sum(finite_or_null("sales_amount")).alias("sales"))
        .groupBy("store_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("offset", "sales"))).alias(
                "by_day"
            ),
            F.least(F.min(offset), F.lit(-7)).alias("opened"),
            F.bool_or(offset.between(-active_days, -1)).alias("is_active"),
        )
    )
    calendar_df = (
        stores_df.filter("is_active")
        .withColumn("offset", F.explode(F.sequence("opened", F.lit(days - 1))))
        .select(
            "store_id",
            "offset",
            F.date_add(F.lit(cutoff), offset).alias("day"),
            F.coalesce(F.try_element_at("by_day", offset), F.lit(0.0)).alias(
                "actual_sales"
            ),
        )
    )
    weekday_window = Window.partitionBy("store_id", F.dayofweek("day"))
    weekday_median = F.median(F.when(offset < 0, F.col("actual_sales"))).over(
        weekday_window
    )
    forecast_df = calendar_df.withColumn(
        "forecast_sales", F.greatest(weekday_median, F.lit(0.0))
    )
    return forecast_df.filter(offset >= 0).drop("offset")


def estimate_anomaly_effects(silver: DataFrame) -> DataFrame:
    """Estimate the effects of system and temperature anomalies on order value, per region.

    Uses least squares with store fixed effects. Demeaning within each store eliminates the
    intercepts, so a few aggregates per store suffice and two normal equations remain per region.
    """
    orders_df = drop_null_rows(silver, "store_id", "anomaly_flag").filter(
        is_finite("sales_amount")
    )
    flag = is_flagged()
    temp = is_temp_anomaly()
    amount = F.col("sales_amount")
    store_stats_df = orders_df.groupBy("region", "store_id").agg(
        F.count("*").alias("n"),
        F.count_if(~flag & ~temp).cast("double").alias("neither"),
        F.count_if(flag & ~temp).cast("double").alias("flag_only"),
        F.count_if(~flag & temp).cast("double").alias("temp_only"),
        F.count_if(flag & temp).cast("double").alias("both"),
        F.covar_pop(flag.cast("double"), amount).alias("flag_covariance"),
        F.covar_pop(temp.cast("double"), amount).alias("temp_covariance"),
    )
    # Two orders from a store can differ in the system flag, the temperature flag, or both, in the
    # same (`alike`) or opposite (`opposed`) direction. In terms of these four weights, the
    # determinant has no negative term, so it is zero exactly when the effects are not identifiable.
    region_stats_df = store_stats_df.groupBy("region").agg(
        F.sum("n").alias("orders"),
        F.count("*").alias("stores"),
        F.expr("sum((neither * flag_only + temp_only * `both`) / n) AS flag"),
        F.expr("sum((neither * temp_only + flag_only * `both`) / n) AS temp"),
        F.expr("sum(neither * `both` / n) AS alike"),
        F.expr("sum(flag_only * temp_only / n) AS opposed"),
        F.expr("sum(n * flag_covariance) AS flag_moment"),
        F.expr("sum(n * temp_covariance) AS temp_moment"),
    )
    determinant = F.expr(
        "flag * temp + (flag + temp) * (alike + opposed) + 4 * alike * opposed"
    )
    flag_numerator = F.expr(
        "(temp + alike + opposed) * flag_moment - (alike - opposed) * temp_moment"
    )
    temp_numerator = F.expr(
        "(flag + alike + opposed) * temp_moment - (alike - opposed) * flag_moment"
    )
    return region_stats_df.select(
        "region",
        "orders",
        "stores",
        F.try_divide(flag_numerator, determinant).alias("flag_effect"),
        F.try_divide(temp_numerator, determinant).alias("temp_effect"),
    )

"""Fault detection and fault type classification from sensor readings and sales.

Each feature is discretized into a few bins, so the number of bin combinations is fixed. Spark
counts orders per combination and label, a logistic regression is fitted with those counts as
weights, and its predictions are broadcast-joined back to the orders. The cost of the fit is
independent of the number of orders, and because the counts are exact, the result does not depend
on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.functions.anomalies import is_flagged, is_plausible_reading
from storepulse.functions.numbers import is_positive_amount
from storepulse.functions.times import day_bucket, is_before
from storepulse.operators.relational import (
    null_safe_join,
    join_aggregate,
    drop_null_rows,
)
from storepulse.session import materialize, create_scratch_folder, create_local_df

# Bin edges for each feature. Nulls get a separate bin.
FEATURE_BIN_EDGES = {
    # Degrees above the store's baseline temperature, for this order and the day's other orders.
    "deviation": (-25, -12, -6, -3, -1, 1, 2, 3, 4.5, 7, 12, 25),
    "peer_deviation": (-5, -2, 1, 2, 3, 5),
    # Reading status (1 = missing, 2 = implausible), and the invalid rate of the day's other orders.
    "broken": (0.5, 1.5),
    "peers_broken": (0.1, 0.3),
    # Log ratio of the order amount to the store's baseline amount.
    "basket": (-0.7, 0, 0.7),
    # Fraction of the store's pre-cutoff orders that were flagged.
    "fault_rate": (0.005, 0.03, 0.07),
}
FEATURES = list(FEATURE_BIN_EDGES)
MIN_CLASS_PERCENT = 1


def predict_flag_probabilities(silver_df: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders before `cutoff` and predict the flag probability of the remaining orders."""
    label = (F.col("anomaly_flag") > 0).cast("int").alias("label")
    features_df = build_order_features(silver_df, cutoff)
    orders_df = materialize(features_df.select("order_id", "is_past", label, *FEATURES))
    probs_df = _predict_class_probabilities(
        orders_df, F.when(F.col("is_past"), F.col("label")), classes=2
    )
    scored_df = orders_df.filter(~F.col("is_past")).join(
        F.broadcast(probs_df), FEATURES
    )
    return scored_df.select("order_id", "label", F.get("chances", 1).alias("score"))


def impute_anomaly_types(silver_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict the type of flagged orders that lack a frequent type or are on or after `cutoff`.

    Faults span multiple orders, so the most common type reported before `cutoff` for the same
    store and day takes precedence. Other orders fall back to the classifier's prediction.
    """
    anomaly_type = F.lower("anomaly_type").alias("kind")
    flagged_df = build_order_features(silver_df, cutoff).filter(is_flagged())
    orders_df = materialize(
        flagged_df.select(
            "order_id", "store_id", "day", "is_past", anomaly_type, *FEATURES
        )
    )
    classes = _get_frequent_types(orders_df.filter("is_past"))
    class_names = F.lit(classes).cast("array<string>")
    class_idx = (
        F.nullif(F.array_position(class_names, F.col("kind")), F.lit(0)).cast("int") - 1
    )
    orders_df = orders_df.withColumn("lesson", F.when(F.col("is_past"), class_idx))
    probs_df = _predict_class_probabilities(
        orders_df, F.col("lesson"), classes=max(len(classes), 2)
    )
    class_probs = F.slice("chances", 1, len(classes))
    predicted_idx = (
        F.array_position(class_probs, F.array_max(class_probs)).cast("int") - 1
    )
    reported_df = (
        drop_null_rows(orders_df, "store_id", "lesson")
        .groupBy("store_id", "day")
        .agg(F.mode("lesson", deterministic=True).alias("reported"))
    )
    unlabelled_df = orders_df.filter(F.col("lesson").isNull()).join(
        F.broadcast(probs_df), FEATURES
    )
    return join_aggregate(
        unlabelled_df, reported_df, ["store_id", "day"], "left"
    ).select(
        "order_id",
        F.get(class_names, class_idx).alias("known_type"),
        F.get(class_names, F.coalesce("reported", predicted_idx)).alias(
            "predicted_type"
        ),
    )


def build_order_features(silver_df: DataFrame, cutoff: date) -> DataFrame:
    """Return timestamped orders with `day`, `is_past` and a bin index for each of `FEATURES`.

    Store baselines use data from before `cutoff`; only stores with no earlier readings fall back
    to later ones. Flags from `cutoff` onward never leak into a feature. Readings and amounts are
    summed as integers, so summation order cannot move a value across a bin edge.
    """
    is_past = is_before("order_time", cutoff)
    is_valid_reading = F.coalesce(is_plausible_reading(), F.lit(False))
    log_amount = F.when(is_positive_amount("sales_amount"), F.log("sales_amount"))
    orders_df = drop_null_rows(silver_df, "order_id", "order_time").withColumns(
        {
            "day": day_bucket("order_time"),
            "is_past": is_past,
            "tenths": F.when(
                is_valid_reading, F.rint(F.col("temperature") * 10).cast("long")
            ),
            "size": F.rint(log_amount * 1000).cast("long"),
            "past_fault": F.when(is_past, (F.col("anomaly_flag") > 0).cast("long")),
        }
    )
    measures = {
        "tenths": F.col("tenths"),
        "past": F.when(F.col("is_past"), F.col("tenths")),
        "calm": F.when(F.col("past_fault") == 0, F.col("tenths")),
        "size": F.when(F.col("is_past"), F.col("size")),
        "faults": F.col("past_fault"),
    }
    daily_df = orders_df.groupBy("store_id", "day").agg(
        F.count("*").alias("day_orders"),
        *(F.sum(value).alias(f"day_{name}") for name, value in measures.items()),
        *(F.count(value).alias(f"day_{name}_n") for name, value in measures.items()),
    )
    store_window = Window.partitionBy("store_id")

    def store_mean(name: str) -> Column:
        return F.try_divide(
            F.sum(f"day_{name}").over(store_window),
            F.sum(f"day_{name}_n").over(store_window),
        )

    stats_df = daily_df.select(
        "store_id",
        "day",
        "day_orders",
        "day_tenths",
        "day_tenths_n",
        F.coalesce(*map(store_mean, ("calm", "past", "tenths"))).alias("usual_tenths"),
        store_mean("size").alias("usual_size"),
        F.sum("day_faults").over(store_window).alias("faults"),
        F.sum("day_faults_n").over(store_window).alias("labelled"),
    )
    # Use leave-one-out peer and fault statistics to avoid skew between training and scoring.
    peer_reading_count = "day_tenths_n - int(tenths IS NOT NULL)"
    feature_exprs = {
        "deviation": "(tenths - usual_tenths) / 10",
        "peer_deviation": f"(try_divide(day_tenths - coalesce(tenths, 0), {peer_reading_count})"
        " - usual_tenths) / 10",
        "broken": "CASE WHEN temperature IS NULL THEN 1 WHEN tenths IS NULL THEN 2 ELSE 0 END",
        "peers_broken": f"1 - try_divide({peer_reading_count}, day_orders - 1)",
        "basket": "(size - usual_size) / 1000",
        "fault_rate": "try_divide(faults - coalesce(past_fault, 0),"
        " labelled - int(past_fault IS NOT NULL))",
    }
    joined_df = null_safe_join(orders_df, stats_df, ["store_id", "day"], "inner")
    return joined_df.withColumns(
        {name: F.expr(expr) for name, expr in feature_exprs.items()}
    ).withColumns(
        {name: _bin_index(name, edges) for name, edges in FEATURE_BIN_EDGES.items()}
    )


def _bin_index(column: str, edges: Sequence[float]) -> Column:
    """Return 0 for null, otherwise 1 plus the number of bin edges below the value."""
    num_edges_below = " + ".join(f"int({column} > {edge}D)" for edge in edges)
    return F.expr(f"coalesce(1 + {num_edges_below}, 0)")


def _get_frequent_types(history_df: DataFrame) -> list[str]:
    """Return the types covering at least `MIN_CLASS_PERCENT` of orders, so at most 100 types."""
    is_frequent = (
        F.col("count") * 100
        >= MIN_CLASS_PERCENT * history_df.agg(F.count("*")).scalar()
    )
    types_df = (
        history_df.filter(F.col("kind") != "none")
        .groupBy("kind")
        .count()
        .filter(is_frequent)
    )
    return sorted(row.kind for row in types_df.collect())


def _predict_class_probabilities(
    orders_df: DataFrame, label: Column, classes: int
) -> DataFrame:
    """Fit on labelled rows; return class probabilities (`chances`) per observed bin combination."""
    counts_df = materialize(
        orders_df.groupBy(*FEATURES, label.alias("class_no")).count()
    )
    # Add one pseudo-count per class so the fit is defined even when a class has no examples.
    pseudo_counts_df = create_local_df(
        orders_df.sparkSession,
        ([*(0 for _ in FEATURES), class_idx, 1] for class_idx in range(classes)),
        ", ".join(f"{name} int" for name in [*FEATURES, "class_no"]) + ", count bigint",
    )
    train_df = drop_null_rows(counts_df, "class_no").unionByName(pseudo_counts_df)
    sorted_train_df = train_df.coalesce(1).sortWithinPartitions(*train_df.columns)
    one_hot_exprs = ", ".join(
        f"double({name} = {bin_idx})"
        for name, edges in FEATURE_BIN_EDGES.items()
        for bin_idx in range(len(edges) + 2)
    )
    features = array_to_vector(F.expr(f"array({one_hot_exprs})"))
    model = LogisticRegression(
        labelCol="class_no", weightCol="count", regParam=1e-3, maxIter=40, tol=1e-4
    ).fit(sorted_train_df.withColumn("features", features))
    model = _strip_training_summary(orders_df.sparkSession, model)
    predictions_df = model.transform(
        counts_df.select(*FEATURES).distinct().withColumn("features", features)
    )
    return predictions_df.select(
        *FEATURES, vector_to_array("probability").alias("chances")
    )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the SparkSession and is serialized to tasks along with the model. A
    session is not serializable once any of its jobs has used an `Observation`, as the bronze load
    does.
    """
    folder = create_scratch_folder(spark)
    path = (folder / "model").path
    try:
        model.write().session(spark).save(path)
        return LogisticRegressionModel.read().session(spark).load(path)
    finally:
        folder.remove()

"""Store tier history, maintained as a slowly changing dimension versioned by delivery.

Per-store running totals are stored alongside the history. They are updated incrementally with the
delta between newly delivered orders and the versions they supersede, so unaffected orders are not
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.labels import assign_tier
from storepulse.operators.relational import semi_join, union_by_name
from storepulse.operators.signed_sums import ROW_COUNT, SignedSums
from storepulse.plans.deliveries import get_delivery_numbers
from storepulse.plans.silver import dedup_keep_earliest, parse_order_times
from storepulse.session import materialize_temporarily
from storepulse.sources.warehouse import Warehouse

TIER_HISTORY = "gold.store_tier_history"
STORE_TOTALS = "gold.store_tier_totals"

_LAST_DELIVERY_PROPERTY = "last_delivery"
_KEY_COLUMNS = ["order_id"]
_VERSION_COLUMNS = ["order_id", "store_id", "sales_amount", "delivery_no"]


def update_tier_history(
    warehouse: Warehouse, silver: DataFrame, deliveries: DataFrame
) -> None:
    """Update the stored tier history with any unprocessed deliveries.

    `silver` is the snapshot before any delivery (state 0). `deliveries` holds all deliveries to date.
    """
    history_table = warehouse.table(TIER_HISTORY)
    totals_table = warehouse.table(STORE_TOTALS)
    history_watermark, totals_watermark = (
        int(table.properties().get(_LAST_DELIVERY_PROPERTY, -1))
        for table in (history_table, totals_table)
    )
    all_states = sorted({0, *get_delivery_numbers(deliveries)})
    if all_states[-1] <= totals_watermark:
        return
    sums = SignedSums(silver, ["sales_amount"])
    if totals_watermark < 0:
        opening_totals = _sum_by_store(
            _to_signed_measures(silver, F.lit(0), sums, enters=True), sums
        )
    else:
        opening_totals = totals_table.read().withColumn(
            "state", F.lit(totals_watermark)
        )
    new_ids = (
        deliveries.filter(F.col("delivery_no") > totals_watermark)
        .select(*_KEY_COLUMNS)
        .distinct()
    )
    spark = warehouse.spark
    properties = {_LAST_DELIVERY_PROPERTY: str(all_states[-1])}
    with (
        materialize_temporarily(spark, new_ids) as order_ids,
        materialize_temporarily(
            spark,
            union_by_name(
                [
                    opening_totals,
                    compute_store_deltas(
                        silver, deliveries, order_ids, totals_watermark, sums
                    ),
                ]
            ),
        ) as deltas,
    ):
        # Write the history first; after a failure between the writes, a retry only updates the totals.
        if new_states := [state for state in all_states if state > history_watermark]:
            existing_history = history_table.read() if history_watermark >= 0 else None
            updated_history = extend_history(
                existing_history,
                compute_tiers_by_state(deltas, new_states, sums),
                new_states,
            )
            history_table.overwrite(updated_history, properties=properties)
        totals_table.overwrite(
            _sum_by_store(deltas, sums, by=[]), properties=properties
        )


def compute_store_deltas(
    silver: DataFrame,
    deliveries: DataFrame,
    order_ids: DataFrame,
    watermark: int,
    sums: SignedSums,
) -> DataFrame:
    """Return per-store deltas for each delivery after `watermark`, given their `order_ids`."""
    affected_orders = parse_order_times(semi_join(deliveries, order_ids, _KEY_COLUMNS))
    delivered = dedup_keep_earliest(
        affected_orders, ["order_id", "delivery_no"]
    ).select(*_VERSION_COLUMNS)
    exported = semi_join(silver, order_ids, _KEY_COLUMNS).withColumn(
        "delivery_no", F.lit(None).cast("int")
    )
    version_window = Window.partitionBy(*_KEY_COLUMNS).orderBy(
        F.asc_nulls_first("delivery_no")
    )
    versions = union_by_name([exported.select(*_VERSION_COLUMNS), delivered])
    versions = versions.withColumn("until", F.lead("delivery_no").over(version_window))
    additions = _to_signed_measures(versions, F.col("delivery_no"), sums, enters=True)
    retractions = _to_signed_measures(versions, F.col("until"), sums, enters=False)
    return _sum_by_store(
        union_by_name([additions, retractions]).filter(F.col("state") > watermark), sums
    )


def compute_tiers_by_state(
    deltas: DataFrame, states: list[int], sums: SignedSums
) -> DataFrame:
    """Return each store's cumulative `sales` and `tier` for each of `states` in which it has orders."""
    exploded = deltas.select("*", F.posexplode(F.lit(states)).alias("index", "reached"))
    exploded = exploded.filter("state <= reached").withColumn("state", F.col("reached"))
    sales = sums.total("sales_amount").alias("sales")
    return (
        _sum_by_store(exploded, sums, by=["state", "index"])
        .filter(F.col(ROW_COUNT) > 0)
        .select("store_id", (F.col("index") + 1).alias("step"), "state", sales)
        .withColumn("tier", assign_tier("sales"))
    )


def _to_signed_measures(
    orders: DataFrame, state: Column, sums: SignedSums, enters: bool
) -> DataFrame:
    orders_with_store = orders.filter(F.col("store_id").isNotNull())
    return orders_with_store.select(
        "store_id", state.alias("state"), *sums.parts(F.lit(enters))
    )


def _sum_by_store(
    df: DataFrame, sums: SignedSums, by: Sequence[str] = ("state",)
) -> DataFrame:
    return df.groupBy("store_id", *by).agg(*sums.added())


def extend_history(
    history: DataFrame | None, tiers: DataFrame, states: list[int]
) -> DataFrame:
    """Extend or close each store's open row, and add a row for each new run of the same tier."""
    steps, closed_rows = tiers, []
    if history is not None:
        is_open = F.col("to_delivery").isNull()
        initial_steps = history.filter(is_open).select(
            "store_id",
            F.lit(0).alias("step"),
            F.col("from_delivery").alias("state"),
            F.col("opening_sales").alias("sales"),
            "tier",
        )
        steps = union_by_name([tiers, initial_steps])
        closed_rows = [history.filter(~is_open)]
    # Gaps and islands: step minus row number is constant within a consecutive run of the same tier.
    tier_window = Window.partitionBy("store_id", "tier").orderBy("step")
    runs = (
        steps.withColumn("run", F.col("step") - F.row_number().over(tier_window))
        .groupBy("store_id", "tier", "run")
        .agg(
            F.min("state").alias("from_delivery"),
            F.get(F.lit(states), F.max("step")).alias("to_delivery"),
            F.min_by("sales", "step").alias("opening_sales"),
        )
        .select("store_id", "from_delivery", "to_delivery", "tier", "opening_sales")
    )
    return union_by_name([runs, *closed_rows])

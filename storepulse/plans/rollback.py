"""Roll back a faulty delivery after later deliveries have been merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse import schema
from storepulse.operators.relational import (
    dedup_by_key,
    null_safe_join,
    semi_join,
    union_by_name,
)
from storepulse.plans import merge
from storepulse.plans.deliveries import (
    WITHDRAWN_DELIVERIES_PROPERTY,
    get_latest_delivered_orders,
    filter_active_deliveries,
    get_withdrawn_delivery_numbers,
)
from storepulse.plans.silver import clean
from storepulse.session import materialize_temporarily
from storepulse.sources.warehouse import Warehouse

# Audit table of the rows each rollback removed from silver, with one load per delivery.
WITHDRAWN_ORDERS = "silver.withdrawn_orders"

_KEY_COLUMNS = ["order_id"]


def roll_back_delivery(
    warehouse: Warehouse, export: DataFrame, deliveries: DataFrame, delivery_no: int
) -> None:
    """Revert the effects of delivery `delivery_no` on silver and gold.

    `export` and `deliveries` are the raw rows that silver was built from. Only orders whose current
    row came from that delivery change: each is restored to its latest remaining version, or deleted
    if it has none. Later merges also skip the delivery. The call is idempotent, and a retry
    completes an interrupted run. An unknown delivery number rolls nothing back.
    """
    silver = merge.open_silver_table(warehouse)
    spark = warehouse.spark
    is_faulty = F.col("delivery_no") == delivery_no
    with materialize_temporarily(
        spark, deliveries.filter(is_faulty).select(*_KEY_COLUMNS).distinct()
    ) as order_ids:
        if (
            "delivery_no" in silver.corrections.read().columns
            and not order_ids.isEmpty()
        ):
            withdrawn_numbers = sorted(
                {*get_withdrawn_delivery_numbers(warehouse), delivery_no}
            )
            silver.view.set_properties(
                {WITHDRAWN_DELIVERIES_PROPERTY: ",".join(map(str, withdrawn_numbers))}
            )
            earlier_deliveries = filter_active_deliveries(warehouse, deliveries).filter(
                F.col("delivery_no") < delivery_no
            )
            with materialize_temporarily(
                spark, silver.look_up(order_ids).filter(is_faulty)
            ) as withdrawn:
                if not withdrawn.isEmpty():
                    audit_table = warehouse.table(WITHDRAWN_ORDERS)
                    audit_table.append(
                        withdrawn, f"delivery-{delivery_no:010d}", merge_schema=True
                    )
                    silver.apply(
                        merge.build_change_set(
                            _get_previous_versions(
                                withdrawn, export, earlier_deliveries
                            ),
                            withdrawn,
                        )
                    )
    merge.sync_gold(warehouse)


def build_rollback_report(warehouse: Warehouse, delivery_no: int) -> DataFrame:
    """Return each order changed by a delivery's rollback, with its current values in silver."""
    audit_table = warehouse.table(WITHDRAWN_ORDERS)
    silver = warehouse.read(schema.SILVER)
    withdrawn = audit_table.read() if audit_table.exists() else silver.limit(0)
    before = withdrawn.filter(F.col("delivery_no") == delivery_no).select(
        "order_id",
        F.col("store_id").alias("withdrawn_store_id"),
        F.col("sales_amount").alias("withdrawn_amount"),
    )
    current_columns = ["order_time", "store_id", "sales_amount", "delivery_no"]
    after = silver.select(
        "order_id", *current_columns, F.lit("restored").alias("action")
    )
    return null_safe_join(before, after, _KEY_COLUMNS, "left").select(
        "order_id",
        F.coalesce("action", F.lit("deleted")).alias("action"),
        "withdrawn_store_id",
        "withdrawn_amount",
        *current_columns,
    )


def _get_previous_versions(
    withdrawn: DataFrame, export: DataFrame, earlier_deliveries: DataFrame
) -> DataFrame:
    latest_delivered = get_latest_delivered_orders(
        semi_join(earlier_deliveries, withdrawn, _KEY_COLUMNS)
    )
    versions = union_by_name(
        [latest_delivered, clean(semi_join(export, withdrawn, _KEY_COLUMNS))]
    )
    return dedup_by_key(versions, _KEY_COLUMNS, [F.desc_nulls_last("delivery_no")])

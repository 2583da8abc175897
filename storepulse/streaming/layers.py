"""Incrementally update the silver and gold layers from the hub stream.

A duplicate order can replace the stored row no matter how late it arrives. No watermark can bound
that deduplication state, so it is kept in the silver table and each batch is merged into it.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storepulse.operators.relational import asc_nulls_last
from storepulse.plans.gold import GOLD_TABLES
from storepulse.plans.merge import merge_orders, initialize_silver, sync_gold
from storepulse.plans.silver import (
    dedup_keep_earliest,
    normalise_orders,
    parse_order_times,
)
from storepulse.schema import BRONZE, ORDER_COLUMNS, SILVER
from storepulse.sources.messages import order_messages
from storepulse.sources.warehouse import Warehouse
from storepulse.streaming.ingest import to_bronze_rows
from storepulse.streaming.runner import ChainedQuery, start

# Deduplication breaks ties on raw values, so silver retains them for the two normalised columns.
RAW_VALUE_COLUMNS = {
    "region": "received_region",
    "anomaly_type": "received_anomaly_type",
}
FROM_HUB_COLUMN = "from_hub"


def load_history(warehouse: Warehouse, export: DataFrame) -> None:
    """Backfill silver and gold from an export, ready for incremental `maintain_silver` updates."""
    initialize_silver(warehouse, _prepare_merge_candidates(export, from_hub=False))
    sync_gold(warehouse)


def merge_raw_orders(warehouse: Warehouse, raw_orders: DataFrame) -> None:
    """Merge raw orders into silver, giving the same result as a full refresh over all input.

    On an exact tie the existing row wins, so an order also in the export stays attributed to it.
    """
    candidates = _prepare_merge_candidates(
        raw_orders.filter(F.col("order_id").isNotNull()), from_hub=True
    )
    precedence = asc_nulls_last(
        *(RAW_VALUE_COLUMNS.get(name, name) for name in ORDER_COLUMNS[1:])
    )
    merge_orders(warehouse, candidates, precedence)


def _prepare_merge_candidates(orders: DataFrame, from_hub: bool) -> DataFrame:
    raw_columns = {
        raw_name: F.col(name) for name, raw_name in RAW_VALUE_COLUMNS.items()
    }
    deduplicated = dedup_keep_earliest(parse_order_times(orders.select(*ORDER_COLUMNS)))
    return normalise_orders(
        deduplicated.withColumns(raw_columns | {FROM_HUB_COLUMN: F.lit(from_hub)})
    )


def maintain_silver(
    warehouse: Warehouse,
    messages: DataFrame,
    gold_tables: Collection[str] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each batch into silver, then update the affected groups in `gold_tables`."""
    return _start_merge_stream(
        warehouse, order_messages(messages), gold_tables, interval
    )


def maintain_all_layers(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> ChainedQuery:
    """Append each batch to bronze, upsert it from there into silver and update all gold tables.

    Use a dedicated namespace, since a full refresh overwrites the same seven tables.
    """
    start_downstream = partial(
        _start_merge_stream, warehouse, gold_tables=GOLD_TABLES, interval=interval
    )
    return ChainedQuery(
        to_bronze_rows(messages), warehouse.table(BRONZE), start_downstream, interval
    )


def _start_merge_stream(
    warehouse: Warehouse,
    orders: DataFrame,
    gold_tables: Collection[str],
    interval: str | None,
) -> StreamingQuery:
    def write_batch(batch: DataFrame, _: str) -> None:
        merge_raw_orders(warehouse, batch)
        if gold_tables:
            sync_gold(warehouse, gold_tables)

    return start(
        orders.select(*ORDER_COLUMNS), warehouse.table(SILVER), write_batch, interval
    )

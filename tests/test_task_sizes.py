"""Check that sort and aggregation tasks stay within roughly `TASK_ROWS` rows at any export size."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse import schema, session
from storepulse.plans import from_archive, gold, refresh, silver
from storepulse.reports import jobs, timelines
from storepulse.sources.warehouse import Table, Warehouse
from tests.support import assert_rows, get_executed_plan

TASK_ROWS, BLOCK_ROWS, TASKS = 2_000, 500, 20
TOTAL_ROWS = TASKS * TASK_ROWS
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch) -> Iterator[None]:
    monkeypatch.setattr(session, "TASK_ROWS", TASK_ROWS)
    monkeypatch.setattr("storepulse.sources.warehouse.BLOCK_ROWS", BLOCK_ROWS)
    # The default file open cost imposes a minimum split size of 4 MB.
    with session.session_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        yield


def make_large_export(spark, num_rows: int = TOTAL_ROWS) -> DataFrame:
    """Generate synthetic orders in one partition. The last 100 reuse the first 100 order IDs."""
    return spark.range(0, num_rows, 1, 1).selectExpr(
        f"id % {num_rows - 100} AS order_id",
        "string(timestamp_seconds(1700000000 + id * 60)) AS order_time",
        "concat('S', id % 7) AS store_id",
        "'North' AS region",
        "double(pmod(xxhash64(id), 1000000)) AS sales_amount",
        "1 AS quantity",
        "double(pmod(xxhash64(id), 50)) AS temperature",
        "int(id % 11 = 0) AS anomaly_flag",
        "string(NULL) AS anomaly_type",
    )


def record_task_sizes(monkeypatch, module, step_name: str) -> list[int]:
    """Patch a step to record its task size on each call.

    The size is the row count of the largest input partition or the average rows per
    shuffle partition, whichever is greater.
    """
    original_step = getattr(module, step_name)
    sizes = []

    def recording_step(df: DataFrame, *args) -> DataFrame:
        partition_sizes = [
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        sizes.append(
            max(
                *partition_sizes,
                sum(partition_sizes)
                // int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)),
            )
        )
        return original_step(df, *args)

    monkeypatch.setattr(module, step_name, recording_step)
    return sizes


def test_sized_session_never_reduces_shuffle_partitions_or_mutates_original(spark):
    original_conf = spark.conf.getAll
    assert (
        session.create_sized_session(spark, 0)
        is session.create_sized_session(spark, TASK_ROWS)
        is spark
    )
    assert session.create_sized_session(spark, TOTAL_ROWS + 1).conf.get(
        SHUFFLE_PARTITIONS_KEY
    ) == str(TASKS + 1)
    assert spark.conf.getAll == original_conf
    with session.session_settings(spark, {SHUFFLE_PARTITIONS_KEY: "50"}):
        assert (
            session.create_sized_session(spark, TOTAL_ROWS).conf.get(
                SHUFFLE_PARTITIONS_KEY
            )
            == "50"
        )


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_refresh_cleans_and_aggregates_in_small_tasks(spark, monkeypatch, table_format):
    warehouse = Warehouse.temporary(spark, table_format=table_format)
    clean_sizes = record_task_sizes(monkeypatch, silver, "clean")
    agg_sizes = record_task_sizes(monkeypatch, refresh, "daily_subtotals")
    assert refresh.refresh(warehouse, make_large_export(spark)) == TOTAL_ROWS
    assert (
        len(clean_sizes) == len(agg_sizes) == 1
        and max(clean_sizes + agg_sizes) <= 2 * TASK_ROWS
    )
    cleaned_df = silver.normalise_orders(
        silver.parse_order_times(make_large_export(spark).limit(TOTAL_ROWS - 100))
    )
    for name, table in gold.GOLD_TABLES.items():
        assert_rows(warehouse.read(name), table.build(cleaned_df))


def test_resumed_refresh_aggregates_new_silver_in_small_tasks(
    spark, warehouse, monkeypatch
):
    refresh.refresh(
        warehouse, make_large_export(spark, TOTAL_ROWS // 2), run_id="monday"
    )
    original_overwrite = Table.overwrite

    def failing_overwrite(table, *args, **kwargs):
        if table.name == warehouse.table(schema.STORE_PERFORMANCE).name:
            raise KeyboardInterrupt
        original_overwrite(table, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Table, "overwrite", failing_overwrite)
        refresh.refresh(warehouse, make_large_export(spark), run_id="tuesday")
    agg_sizes = record_task_sizes(monkeypatch, refresh, "daily_subtotals")
    refresh.refresh(warehouse, make_large_export(spark), run_id="tuesday")
    assert len(agg_sizes) == 1 and agg_sizes[0] <= 2 * TASK_ROWS
    expected_df = gold.store_performance(silver.clean(make_large_export(spark)))
    assert_rows(warehouse.read(schema.STORE_PERFORMANCE), expected_df)


def test_single_gold_table_is_rebuilt_in_small_tasks(spark, warehouse, monkeypatch):
    cleaned_df = silver.clean(make_large_export(spark))
    warehouse.table(schema.SILVER).overwrite(cleaned_df)
    expected_df = gold.store_performance(cleaned_df)
    agg_sizes = record_task_sizes(monkeypatch, gold, "grouped_sums")
    assert_rows(gold.publish_gold(warehouse, schema.STORE_PERFORMANCE), expected_df)
    assert len(agg_sizes) == 1 and agg_sizes[0] <= 2 * TASK_ROWS


def test_excursions_job_cleans_and_range_partitions_in_small_tasks(
    spark, monkeypatch, tmp_path
):
    writer = make_large_export(spark).write.option(
        "parquet.block.row.count.limit", BLOCK_ROWS
    )
    writer.parquet(str(tmp_path / "retail_orders.parquet"))
    clean_sizes = record_task_sizes(monkeypatch, from_archive, "clean")
    result_df = jobs.temperature_excursions(spark, str(tmp_path))
    assert len(clean_sizes) == 1 and clean_sizes[0] <= 2 * TASK_ROWS
    (range_exchange,) = (
        line
        for line in get_executed_plan(result_df).splitlines()
        if "rangepartitioning" in line
    )
    assert f", {TASKS}), REPARTITION_BY_NUM" in range_exchange
    assert_rows(
        result_df,
        timelines.find_temperature_excursions(silver.clean(make_large_export(spark))),
    )

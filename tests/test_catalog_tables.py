"""A second catalog, played by `FolderCatalog.java`. It accepts no statement for session tables."""

import shutil
import subprocess
import uuid
from datetime import date
from itertools import count
from pathlib import Path

import pyspark
import pytest

from storepulse import schema
from storepulse.plans import bronze, deliveries, gold, history, merge, refresh
from storepulse.session import create_local_df
from storepulse.sources.catalog_tables import CatalogTable
from storepulse.sources.maintenance import compact, get_file_stats
from storepulse.sources.messages import stream_messages
from storepulse.sources.schemas import SchemaMismatch
from storepulse.sources.warehouse import Warehouse
from storepulse.streaming import alerts, ingest, layers, monitors
from tests.support import (
    assert_rows,
    make_delivery_df,
    make_failing_df,
    messages,
    order,
    orders,
    make_silver_orders,
    inject_failure_after,
)

CATALOGS = {"staging": "FolderCatalog$Staging", "plain": "FolderCatalog"}

pytestmark = pytest.mark.skipif(
    not shutil.which("javac"), reason="needs a Java compiler"
)


@pytest.fixture(scope="module")
def catalog_root(spark, tmp_path_factory):
    classes_dir = tmp_path_factory.mktemp("classes")
    root = tmp_path_factory.mktemp("tables")
    jars_dir = Path(pyspark.__file__).parent / "jars"
    source_dir = Path(__file__).parent
    command = ["javac", "-proc:none", "-cp", jars_dir / "*", "-d", classes_dir]
    subprocess.run([*command, source_dir / "FolderCatalog.java"], check=True)
    spark.sql(f"ADD JAR '{shutil.make_archive(classes_dir, 'zip', classes_dir)}'")
    for name, java_class in CATALOGS.items():
        spark.conf.set(f"spark.sql.catalog.{name}", java_class)
        spark.conf.set(f"spark.sql.catalog.{name}.root", str(root))
    return str(root)


@pytest.fixture(params=CATALOGS)
def elsewhere(request, spark, catalog_root):
    return Warehouse(
        spark, catalog_root, f"shop_{uuid.uuid4().hex}", catalog=request.param
    )


def test_refresh_publishes_all_tables_to_external_catalog_only(spark, elsewhere):
    records = [order(1), order(1), order(2, store_id="S2", anomaly_flag=1)]
    assert refresh.refresh(elsewhere, orders(spark, records), run_id="first") == 3
    assert refresh.refresh(elsewhere, orders(spark, []), run_id="first") == 3
    for name, table in gold.GOLD_TABLES.items():
        stored_df = spark.table(f"{elsewhere.catalog}.{elsewhere.namespace}_{name}")
        assert_rows(stored_df, table.build(make_silver_orders(spark, records)))
    assert elsewhere.table(schema.SILVER).table_format() == "parquet"
    assert not spark.catalog.databaseExists(f"{elsewhere.namespace}_gold")


def test_overwrite_enforces_or_merges_schema_and_preserves_table_on_failure(
    spark, elsewhere
):
    table = elsewhere.table("gold.figures")
    table.overwrite(
        create_local_df(spark, [(1, 2)], "a int, b int"), properties={"run_id": "old"}
    )
    evolved_df = create_local_df(spark, [("x", 3)], "c string, B int")
    with pytest.raises(SchemaMismatch):
        table.overwrite(evolved_df)
    with pytest.raises(Exception, match="made to fail"):
        table.overwrite(
            make_failing_df(evolved_df.repartition(2), "B"), merge_schema=True
        )
    options = {"catalog": elsewhere.catalog, "table_format": "unheard_of"}
    with pytest.raises(Exception, match="unknown namespace or format"):
        Warehouse(spark, "", elsewhere.namespace, **options).table(
            "gold.figures"
        ).overwrite(evolved_df, merge_schema=True)
    assert_rows(table.read(), [(1, 2)])
    assert table.properties() == {"run_id": "old"}
    table.overwrite(evolved_df, merge_schema=True)
    assert_rows(table.read(), [(None, 3, "x")])
    assert table.properties() == {}


def test_overwrite_is_atomic_when_interrupted_at_any_statement(
    spark, elsewhere, monkeypatch
):
    table = elsewhere.table("gold.figures")
    committed_run = -1
    table.overwrite(create_local_df(spark, [(committed_run,)], "run int"))
    for num_statements in count():
        with monkeypatch.context() as patch:
            inject_failure_after(patch, num_statements, CatalogTable)
            try:
                table.overwrite(create_local_df(spark, [(num_statements,)], "run int"))
                break
            except KeyboardInterrupt:
                pass
        (row,) = table.read().collect()
        assert row.run in (committed_run, num_statements)
        committed_run = row.run
    assert_rows(table.read(), [(num_statements,)])


def test_small_files_are_compacted_once(spark, elsewhere):
    table = elsewhere.table("gold.figures")
    table.overwrite(spark.range(100, numPartitions=10), properties={"run_id": "kept"})
    assert get_file_stats(table).files == 10 and compact(table) and not compact(table)
    assert get_file_stats(table).files == 1 and table.properties()["run_id"] == "kept"
    assert_rows(table.read(), zip(range(100)))


def test_append_deliveries_is_idempotent(spark, elsewhere):
    bronze.load_bronze(elsewhere, orders(spark, [order(1)]))
    first_df, second_df = (
        make_delivery_df(spark, delivery_no, [order(2)]) for delivery_no in (1, 2)
    )
    assert bronze.append_deliveries(elsewhere, first_df) == [1]
    assert bronze.append_deliveries(elsewhere, first_df.union(second_df)) == [2]
    assert_rows(
        elsewhere.read(schema.BRONZE).select("delivery_no"), [(None,), (1,), (2,)]
    )


@pytest.mark.parametrize("elsewhere", ["staging"], indirect=True)
def test_out_of_order_deliveries_are_merged_and_synced_to_gold(
    spark, elsewhere, monkeypatch
):
    initial_df = make_silver_orders(spark, [order(1), order(2), order(None)])
    merge.initialize_silver(elsewhere, initial_df)
    first_df = make_delivery_df(
        spark, 1, [order(2, store_id="S2"), order(3), order(None, quantity=7)]
    )
    second_df = make_delivery_df(
        spark, 2, [order(3, sales_amount=None), order(4), order(4)]
    )
    for delivery_df in (second_df, first_df):
        deliveries.merge_deliveries(elsewhere, delivery_df)
    monkeypatch.setattr(CatalogTable, "merge", lambda *_: pytest.fail("nothing is new"))
    deliveries.merge_deliveries(elsewhere, first_df.union(second_df))
    merge.sync_gold(elsewhere)
    expected_df = deliveries.apply_deliveries(initial_df, first_df.union(second_df))
    assert_rows(elsewhere.read(schema.SILVER).select(*expected_df.columns), expected_df)
    for name, table in gold.GOLD_TABLES.items():
        assert_rows(elsewhere.read(name), table.build(expected_df))


@pytest.mark.parametrize("elsewhere", ["staging"], indirect=True)
def test_backfill_replaces_only_its_date_range_and_preserves_null_dates(
    spark, elsewhere
):
    def make_sales_df(amount, *days):
        times = (day and f"2024-03-{day:02d} 10:00" for day in days)
        records = (
            order(order_id, order_time=time, sales_amount=amount)
            for order_id, time in enumerate(times)
        )
        return make_silver_orders(spark, records)

    table = elsewhere.table(schema.ANOMALY_TREND)
    table.overwrite(gold.anomaly_trend(make_sales_df(1.0, None, 1, 2, 3, 5)))
    deliveries.backfill_trend(
        elsewhere, make_sales_df(2.0, 1, 2, 4, 5), date(2024, 3, 2), date(2024, 3, 4)
    )
    actual_df = table.read().selectExpr("dayofmonth(day)", "sales")
    assert_rows(actual_df, [(None, 1.0), (1, 1.0), (2, 2.0), (4, 2.0), (5, 1.0)])


@pytest.mark.parametrize("elsewhere", ["staging"], indirect=True)
def test_bronze_and_silver_stream_to_external_catalog_across_restarts(
    spark, elsewhere, tmp_path
):
    earlier_order = order(1, order_time="2024-03-05 09:00", sales_amount=5.0)
    for batch in ([(0, order(1)), (1, "PING")], [(2, earlier_order), (3, order(2))]):
        batch_df = messages(
            spark,
            [(message_id, "2024-03-05 10:00", body) for message_id, body in batch],
        )
        batch_df.write.mode("append").parquet(str(tmp_path))
        for start_stream in (ingest.ingest_messages, layers.maintain_silver):
            start_stream(
                elsewhere, stream_messages(spark, str(tmp_path))
            ).awaitTermination()
    assert_rows(elsewhere.read(ingest.HUB_MESSAGES).select("message_id"), zip(range(4)))
    silver_df = elsewhere.read(schema.SILVER)
    assert_rows(silver_df.select("order_id", "sales_amount"), [(1, 5.0), (2, 10.0)])


def test_operations_requiring_session_catalog_fail_fast(spark, elsewhere, tmp_path):
    messages_df = stream_messages(spark, str(tmp_path))
    for start_stream in (
        ingest.route_messages,
        alerts.alert_on_temperatures,
        alerts.track_incidents,
        monitors.monitor_lateness,
        monitors.monitor_stores,
    ):
        with pytest.raises(ValueError, match="session's catalog"):
            start_stream(elsewhere, messages_df)
    with pytest.raises(ValueError, match="session's catalog"):
        history.read_silver_as_of(elsewhere, 0)

"""Streaming tests for restarts, failures between writes, and late or duplicate messages."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from storepulse import schema
from storepulse.plans import gold
from storepulse.plans.silver import clean
from storepulse.sources.csv_export import HEADER
from storepulse.sources.maintenance import compact
from storepulse.sources.messages import stream_messages
from storepulse.sources.skipping import count_scanned_rows
from storepulse.sources.warehouse import Table, Warehouse
from storepulse.streaming import alerts, ingest, layers, monitors, runner
from tests.support import (
    assert_rows,
    make_failing_df,
    messages,
    order,
    make_silver_orders,
)


class FakeHub:
    """File-based message source that runs a streaming query over the messages sent so far."""

    def __init__(self, warehouse, stream):
        self.warehouse = warehouse
        self.stream = stream
        self.sent = 0
        self.inbox = (warehouse.root / "inbox").path

    def send(self, enqueued_at, *bodies):
        rows = [
            (self.sent + index, enqueued_at, body) for index, body in enumerate(bodies)
        ]
        messages(self.warehouse.spark, rows).write.mode("append").parquet(self.inbox)
        self.sent += len(bodies)
        return self

    def run(self):
        stream_df = stream_messages(self.warehouse.spark, self.inbox)
        self.stream(self.warehouse, stream_df).awaitTermination()

    def run_until_write_of(self, table_name, monkeypatch):
        original_stage = Table._stage

        def failing_stage(table, *args, **options):
            if table.name.partition("__")[0] == self.warehouse.table(table_name).name:
                raise RuntimeError("stopped")
            return original_stage(table, *args, **options)

        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(Table, "_stage", failing_stage)
            self.run()

    def forget_last_commit(self, table_name, batch_id):
        """Delete a batch's checkpoint commit to simulate a crash between write and commit."""
        commits_dir = (
            self.warehouse.root
            / f"checkpoints/{self.warehouse.table(table_name).name}/commits"
        )
        for file in (f"{batch_id}", f".{batch_id}.crc"):
            (commits_dir / file).remove()


def make_time_string(time: str, day: int = 5) -> str:
    return f"2024-03-{day:02d} {time}:00"


def make_datetime(time: str, day: int = 5) -> datetime:
    return datetime.fromisoformat(make_time_string(time, day))


def make_flagged_order(order_id: int) -> dict:
    return order(order_id, anomaly_flag=1)


def test_batch_replay_is_idempotent_and_bronze_can_be_cleaned(warehouse):
    hub = FakeHub(warehouse, ingest.ingest_messages)
    hub.send(make_time_string("10:00"), order(1), order(1)).run()
    hub.send(make_time_string("11:00"), "PING", order(2)).run()
    hub.forget_last_commit(ingest.HUB_MESSAGES, 1)
    hub.run()
    ingested_df = warehouse.read(ingest.HUB_MESSAGES)
    assert_rows(
        ingested_df.select("message_id", "order_id"),
        [(0, 1), (1, 1), (2, None), (3, 2)],
    )
    assert clean(ingested_df.filter("NOT is_malformed")).count() == 2


def test_load_compaction_does_not_drop_or_duplicate_messages(warehouse, monkeypatch):
    monkeypatch.setattr(runner, "LOADS_PER_FOLD", 2)
    hub = FakeHub(warehouse, alerts.track_incidents)
    table = warehouse.table(alerts.FLAGGED_ORDERS)
    for order_id in range(4):
        hub.send(make_time_string("10:00"), make_flagged_order(order_id)).run()
    first_compacted_location = table.location(table.partitions()[0])

    def failing_take_name(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Table, "_take_name", failing_take_name)
        hub.send(make_time_string("10:00"), make_flagged_order(4)).run()
    expected_rows = [(order_id,) for order_id in range(5)]
    assert_rows(table.read().select("order_id"), expected_rows)
    hub.run()
    hub.forget_last_commit(alerts.INCIDENTS, 4)
    hub.run()
    assert_rows(table.read().select("order_id"), expected_rows)
    assert len(table.partitions()) == len(table.read().inputFiles()) == 3
    assert table.location(table.partitions()[0]) == first_compacted_location


def test_lost_checkpoint_replays_messages_without_skipping_new_ones(warehouse):
    hub = FakeHub(warehouse, alerts.track_incidents)
    hub.send(make_time_string("10:00"), make_flagged_order(1)).run()
    (warehouse.root / "checkpoints").remove()
    hub.send(make_time_string("11:00"), make_flagged_order(2)).run()
    assert_rows(
        warehouse.read(alerts.FLAGGED_ORDERS).select("order_id"), [(1,), (1,), (2,)]
    )


def test_stream_fails_to_resume_when_target_table_is_missing(spark, warehouse):
    hub = FakeHub(warehouse, alerts.track_incidents)
    hub.send(make_time_string("10:00"), make_flagged_order(1)).run()
    spark.sql(f"DROP VIEW {warehouse.table(alerts.INCIDENTS).name}")
    with pytest.raises(StreamingQueryException, match="not in the catalog"):
        hub.send(make_time_string("11:00"), make_flagged_order(2)).run()


def test_file_sink_leaves_catalog_unchanged_and_hides_uncommitted_files(
    spark, warehouse, monkeypatch
):
    hub = FakeHub(warehouse, ingest.ingest_messages)
    table = warehouse.table(ingest.HUB_MESSAGES)
    hub.send(make_time_string("10:00"), order(0)).run()
    # Simulate an orphan file left by a task whose batch never committed.
    data_file = Path(table.read().inputFiles()[0].removeprefix("file:"))
    data_file.with_name("part-orphan.parquet").write_bytes(data_file.read_bytes())
    monkeypatch.setattr(Table, "_run", lambda _, statement: pytest.fail(statement))
    for order_id in (1, 2):
        hub.send(make_time_string("10:00"), order(order_id)).run()
        assert_rows(
            spark.table(table.name).select("order_id"), zip(range(order_id + 1))
        )
    with pytest.raises(ValueError, match="belong to its stream"):
        compact(table)


def test_file_sink_resumes_without_table_but_requires_checkpoint(spark, warehouse):
    hub = FakeHub(warehouse, ingest.ingest_messages)
    table = warehouse.table(ingest.HUB_MESSAGES)
    hub.send(make_time_string("10:00"), order(1)).run()
    spark.sql(f"DROP TABLE {table.name}")
    hub.send(make_time_string("11:00"), order(2)).run()
    (warehouse.root / "checkpoints").remove()
    with pytest.raises(RuntimeError, match="checkpoint is gone"):
        hub.send(make_time_string("12:00"), order(3)).run()
    assert_rows(table.read().select("order_id"), [(1,), (2,)])
    table.overwrite(table.read())
    with pytest.raises(RuntimeError, match="did not write"):
        hub.run()


def test_each_csv_file_is_loaded_once(warehouse, tmp_path):
    for name in ("a b.csv", "c.csv", None):
        if name:
            (tmp_path / name).write_text(f"{HEADER}\n1,,,,2.5\n1,,,,N/A\n")
        ingest.ingest_csv_folder(warehouse, str(tmp_path)).awaitTermination()
    totals_df = ingest.compute_file_totals(warehouse.read(ingest.CSV_ORDERS))
    assert_rows(totals_df, [("a b.csv", 2, 1, 2.5), ("c.csv", 2, 1, 2.5)])


def test_accepted_orders_and_dead_letters_commit_atomically(spark, warehouse):
    hub = FakeHub(warehouse, ingest.route_messages)
    hub.send(make_time_string("10:00"), order(1), " ").send(
        make_time_string("10:00"), "[]", order(None)
    )
    failing_body = F.when(F.col("message_id") == 3, F.raise_error("stopped")).otherwise(
        F.col("body")
    )
    with pytest.raises(StreamingQueryException, match="stopped"):
        stream_df = stream_messages(spark, hub.inbox).withColumn("body", failing_body)
        ingest.route_messages(warehouse, stream_df).awaitTermination()
    assert all(
        warehouse.read(name).isEmpty()
        for name in (ingest.HUB_ORDERS, ingest.DEAD_LETTERS)
    )
    hub.run()
    hub.forget_last_commit(ingest.ROUTED_MESSAGES, 0)
    hub.run()
    assert_rows(warehouse.read(ingest.HUB_ORDERS).select("message_id"), [(0,)])
    reasons_df = warehouse.read(ingest.DEAD_LETTERS).select("message_id", "reason")
    assert_rows(
        reasons_df, [(1, "empty_body"), (2, "not_json_object"), (3, "no_order_id")]
    )


def test_dead_letter_view_is_recreated_and_does_not_scan_orders(spark, warehouse):
    hub = FakeHub(warehouse, ingest.route_messages)
    dead_letters = warehouse.table(ingest.DEAD_LETTERS)
    hub.send(make_time_string("10:00"), *map(order, range(50)), "PING").run()
    spark.sql(f"DROP VIEW {dead_letters.name}")
    hub.send(make_time_string("11:00"), order(50), None).run()
    assert_rows(
        dead_letters.read().select("message_id", "body"), [(50, "PING"), (52, None)]
    )
    assert count_scanned_rows(dead_letters.read()) == 2
    dead_letters.overwrite(dead_letters.read(), replace_schema=True)
    with pytest.raises(RuntimeError, match="did not write"):
        hub.run()


def test_late_duplicates_are_ranked_by_raw_values(spark, warehouse):
    initial_orders = [
        order(1, region="north", sales_amount=1.0),
        order(2),
        order(3, anomaly_type="None"),
    ]
    late_duplicates = [
        order(1, region="North", sales_amount=2.0),
        order(2, anomaly_type="PowerDip"),
        order(3, anomaly_type="PowerDip"),
    ]
    hub = FakeHub(warehouse, layers.maintain_silver)
    hub.send(make_time_string("10:00"), *initial_orders).run()
    hub.send(make_time_string("10:00", day=30), *late_duplicates).run()
    silver_df = warehouse.read(schema.SILVER).select(*schema.SILVER_COLUMNS)
    assert_rows(silver_df, make_silver_orders(spark, initial_orders + late_duplicates))


@pytest.mark.parametrize(
    "grain, stop_at", [("day", schema.SILVER), ("month", schema.ANOMALY_TREND)]
)
def test_all_layers_recover_from_failure_between_writes(
    spark, monkeypatch, grain, stop_at
):
    warehouse = Warehouse.temporary(spark, grain)
    first_batch = [order(1, anomaly_flag=1), order(2, store_id="S2", region="South")]
    second_batch = [order(2, order_time="2024-02-28 08:00"), order(3), order(3)]
    hub = FakeHub(warehouse, layers.maintain_all_layers)
    hub.send(make_time_string("10:00"), *first_batch).run()
    hub.send(make_time_string("11:00"), *second_batch).run_until_write_of(
        stop_at, monkeypatch
    )
    hub.run()
    assert warehouse.read(schema.BRONZE).count() == 5
    silver_df = make_silver_orders(spark, first_batch + second_batch)
    for name, table in gold.GOLD_TABLES.items():
        assert_rows(warehouse.read(name), table.build(silver_df))


def test_running_layers_process_new_messages_without_redefining_bronze(
    spark, warehouse, monkeypatch
):
    hub = FakeHub(warehouse, None).send(make_time_string("10:00"), order(1))
    bronze = warehouse.table(schema.BRONZE)
    pipeline = layers.maintain_all_layers(
        warehouse, stream_messages(spark, hub.inbox), "0 seconds"
    )
    changed_tables, original_run = set(), Table._run

    def recording_run(table, statement):
        changed_tables.add(table.name)
        original_run(table, statement)

    monkeypatch.setattr(Table, "_run", recording_run)
    try:
        pipeline.processAllAvailable()
        hub.send(make_time_string("11:00"), order(1), order(2), "PING")
        pipeline.processAllAvailable()
    finally:
        pipeline.stop()
    pipeline.awaitTermination()
    assert changed_tables and bronze.name not in changed_tables
    assert spark.table(bronze.name).count() == 4
    assert_rows(warehouse.read(schema.STORE_PERFORMANCE), [("S1", 20.0, "Low")])


def test_ingestion_failure_stops_downstream_layers(spark, warehouse):
    inbox = FakeHub(warehouse, None).send(make_time_string("10:00"), order(1)).inbox
    failing_df = make_failing_df(stream_messages(spark, inbox), "body")
    pipeline = layers.maintain_all_layers(warehouse, failing_df, "1 second")
    with pytest.raises(StreamingQueryException, match="made to fail"):
        pipeline.awaitTermination()
    assert not pipeline.follower.isActive


def test_alerts_deduplicate_resends_and_accept_readings_one_day_late(warehouse):
    hot_order = order(1, order_time=make_time_string("10:15"), temperature=40.0)
    hub = FakeHub(warehouse, alerts.alert_on_temperatures)
    hub.send(make_time_string("10:15"), hot_order).run()
    hub.send(
        make_time_string("10:00", day=6),
        order(9, order_time=make_time_string("11:00", day=6)),
    ).run()
    hub.send(
        make_time_string("10:00", day=6),
        hot_order,
        order(2, order_time=make_time_string("10:00"), temperature=20.0),
    ).run()
    window_starts = ["08:30", "09:00", "09:30", "10:00"]
    expected_rows = [
        ("S1", make_datetime(start), 2, 1, 20.0, 40.0) for start in window_starts
    ]
    assert_rows(warehouse.read(alerts.TEMPERATURE_ALERTS), expected_rows)


def test_alerts_process_out_of_order_backlog_without_data_loss(spark, warehouse):
    hub = FakeHub(warehouse, alerts.alert_on_temperatures)
    for day in (20, 12, 5):
        hub.send(
            make_time_string("10:00", day),
            order(day, order_time=make_time_string("10:00", day), temperature=-1.0),
        )
    backlog_df = stream_messages(spark, hub.inbox, files_per_batch=1)
    alerts.alert_on_temperatures(warehouse, backlog_df).awaitTermination()
    assert warehouse.read(alerts.TEMPERATURE_ALERTS).count() == 3 * 4


def test_late_order_merges_incidents_across_month_boundary(warehouse, monkeypatch):
    monkeypatch.setattr(runner, "LOADS_PER_FOLD", 2)

    def make_anomaly(order_id, time):
        return order(order_id, order_time=time, anomaly_flag=1)

    hub = FakeHub(warehouse, alerts.track_incidents)
    hub.send(
        "2024-02-29 20:00",
        make_anomaly(1, "2024-02-29 08:00"),
        make_anomaly(2, "2024-02-29 20:00"),
    )
    hub.run()
    hub.send("2024-03-01 08:00", make_anomaly(3, "2024-03-01 08:00")).run()
    assert warehouse.read(alerts.INCIDENTS).count() == 3
    hub.send("2024-03-01 09:00", make_anomaly(2, "2024-03-01 02:00")).run()
    hub.forget_last_commit(alerts.INCIDENTS, 2)
    hub.run()
    morning = datetime(2024, 2, 29, 8)
    evening = datetime(2024, 2, 29, 20)
    expected_rows = [
        ("S1", morning, morning, 1, 19.0),
        ("S1", evening, datetime(2024, 3, 1, 8), 2, 19.0),
    ]
    assert_rows(warehouse.read(alerts.INCIDENTS), expected_rows)


def test_multi_day_incident_does_not_rewrite_intermediate_partitions(spark):
    def make_anomaly(order_id, day, time, store="S1"):
        return order(
            order_id,
            order_time=make_time_string(time, day),
            store_id=store,
            anomaly_flag=1,
        )

    warehouse = Warehouse.temporary(spark, "day")
    hub = FakeHub(warehouse, alerts.track_incidents)
    table = warehouse.table(alerts.INCIDENTS)
    hub.send(make_time_string("23:00", 4), make_anomaly(1, 4, "23:00"))
    incident_orders = [
        make_anomaly(hour, 5, f"{hour:02d}:00") for hour in (4, 9, 14, 19, 23)
    ]
    hub.send(
        make_time_string("23:00"), *incident_orders, make_anomaly(30, 5, "12:00", "S2")
    ).run()
    original_location = table.location("2024-03-05")
    hub.send(make_time_string("03:00", 6), make_anomaly(31, 6, "03:00")).run()
    assert table.location("2024-03-05") == original_location
    expected_rows = [
        ("S1", make_datetime("23:00", 4), 7),
        ("S2", make_datetime("12:00"), 1),
    ]
    assert_rows(table.read().select("store_id", "start_time", "orders"), expected_rows)


def test_lateness_counts_handle_restart_and_out_of_order_messages(
    warehouse, monkeypatch
):
    hub = FakeHub(warehouse, monitors.monitor_lateness)
    hub.send(make_time_string("10:05"), order(1)).send(
        make_time_string("10:00", day=20), order(2)
    ).run()
    hub.send(make_time_string("10:06"), order(1), order(3, order_time="x"))
    hub.run_until_write_of(monitors.HUB_LATENESS, monkeypatch)
    hub.run()
    expected_rows = [
        (0, make_datetime("10:00"), 3, 1, 0, 1, 1, 0, 360),
        (0, make_datetime("10:00", day=20), 1, 0, 0, 0, 0, 1, 15 * 86400),
    ]
    assert_rows(warehouse.read(monitors.HUB_LATENESS), expected_rows)


def test_store_status_keeps_latest_order_and_flags_inactive_stores(warehouse):
    hub = FakeHub(warehouse, monitors.monitor_stores)
    hub.send(
        make_time_string("10:00"), order(1, temperature=40.0), order(2, store_id="S2")
    ).run()
    hub.send(
        make_time_string("10:01", day=6), order(3, order_time=make_time_string("09:00"))
    ).run()
    status_df = warehouse.read(monitors.STORE_STATUS)
    assert_rows(
        status_df.select(
            "store_id", "order_id", "anomaly_detected", "last_heard", "is_silent"
        ),
        [
            ("S1", 1, True, make_datetime("10:01", day=6), False),
            ("S2", 2, False, make_datetime("10:00"), True),
        ],
    )

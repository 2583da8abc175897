import math
from datetime import datetime
from pathlib import Path

import pytest

from storepulse import expected
from storepulse.folders import StorageFolder
from storepulse.plans.refresh import refresh_from_csv
from storepulse.quality.quarantine import load_with_quarantine
from storepulse.schema import BRONZE, ORDER_COLUMNS, SILVER
from storepulse.session import create_local_df
from storepulse.sources import jobs
from storepulse.sources.archive import Archive, replay_export, restore_export
from storepulse.sources.csv_export import HEADER, infer_columns, read_orders
from storepulse.sources.inventory import list_files, extract_source_name
from storepulse.sources.messages import (
    from_kafka_records,
    order_messages,
    parse_messages,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    messages,
    get_executed_plan,
    run_sql,
)


def test_malformed_csv_lines_keep_parseable_fields(spark, tmp_path):
    # Synthetic data: each line is malformed in a different way.
    lines = [
        HEADER,
        '1, 2024-01-31 ,S1 ,"Río, Alto","19,90",1.5,NaN,0,None',
        "",
        "2,,S\\",
        HEADER,
        '"3","","S1","x","1","2","3","4","say ""hi""",surplus',
        " \t",
        ",,,,,,,,",
    ]
    (tmp_path / "orders.csv").write_text("\n".join(lines))
    assert_rows(
        read_orders(spark, str(tmp_path)),
        [
            (1, " 2024-01-31 ", "S1 ", "Río, Alto", None, None, math.nan, 0, "None"),
            (2, None, "S\\", *[None] * 6),
            (3, None, "S1", "x", 1.0, 2, 3.0, 4, 'say "hi"'),
            (None,) * 9,
        ],
    )


def test_schema_inference_widens_types_across_files(spark, tmp_path):
    header = "small,large,real,huge,time,mixed,empty\n"
    (tmp_path / "a.csv").write_text(header + "1,1,1,1,2024-01-31 10:00,1,\n")
    widening_line = (
        f"-2147483648,2147483648,NaN,{'9' * 30},2024-01-31T10:00:00Z,2024-01-31 10:00\n"
    )
    (tmp_path / "b.csv").write_text(header + widening_line + ",2\n")
    assert_rows(
        infer_columns(spark, str(tmp_path)),
        [
            (1, "small", "int", 2),
            (2, "large", "bigint", 3),
            (3, "real", "double", 2),
            (4, "huge", "double", 2),
            (5, "time", "timestamp", 2),
            (6, "mixed", "string", 2),
            (7, "empty", "string", 0),
        ],
    )


def test_csv_scan_with_schema_inference_preserves_all_fields(spark, sample_archive):
    scanned_df = jobs.csv_scan(spark, sample_archive)
    assert scanned_df.columns == ORDER_COLUMNS
    assert dict(scanned_df.dtypes)["order_id"] == "bigint"
    sql = f"SELECT fields[1]::BIGINT, fields[5] FROM ({expected.compose_query('csv_fields')})"
    assert_rows(
        scanned_df.select("order_id", "sales_amount"), run_sql(sample_archive, sql)[1]
    )


def test_archived_files_keep_their_own_headers(spark, tmp_path):
    header = "OrderID,OrderTime,Amount"
    lines = [header, "7,2024-01-31 10:00:00,1.5", "", header]
    rows = [(line_id, "renamed.csv", line) for line_id, line in enumerate(lines)]
    archived_df = create_local_df(
        spark, rows, "line_id long, file_name string, line string"
    )
    archived_df.write.parquet(str(tmp_path / "order_csv_lines.parquet"))
    inferred_df = jobs.csv_schema_inference(spark, str(tmp_path)).drop("position")
    assert_rows(
        inferred_df, zip(header.split(","), ["int", "timestamp", "double"], [1, 1, 1])
    )
    scanned_df = jobs.csv_scan(spark, str(tmp_path))
    assert (
        scanned_df.columns == ["order_id", "order_time", "amount"]
        and scanned_df.count() == 1
    )


def test_refresh_with_schema_inference_handles_per_file_headers_and_invalid_values(
    warehouse, tmp_path
):
    reordered_header = ",".join(["Till", *reversed(ORDER_COLUMNS)])
    (tmp_path / "a.csv").write_text(
        f"{HEADER}\n1,2024-01-31 10:00:00,S1,North,2.5,1,19,0,\n"
    )
    assert refresh_from_csv(warehouse, str(tmp_path), infer_schema=True) == 1
    (tmp_path / "b.csv").write_text(
        f'{reordered_header}\nT9,,0,19,1.5,"19,90",North,S1,,2\n'
    )
    assert refresh_from_csv(warehouse, str(tmp_path), infer_schema=True) == 2
    columns = "order_id", "sales_amount", "quantity", "till"
    expected_bronze = [(1, "2.5", 1.0, None), (2, "19,90", 1.5, "T9")]
    assert_rows(warehouse.read(BRONZE).select(*columns), expected_bronze)
    expected_silver = [(1, 2.5, 1, None), (2, None, None, "T9")]
    assert_rows(warehouse.read(SILVER).select(*columns), expected_silver)


def test_body_with_injected_end_marker_is_malformed(spark):
    # Synthetic payload that tries to close the array the parser wraps around each body.
    injected_body = '{"order_id":1},{"__end_of_body":true}]junk'
    assert (
        parse_messages(messages(spark, [(1, "2024-03-01", injected_body)]))
        .first()
        .is_malformed
    )


def test_large_export_is_restored_as_part_files(spark, awkward_archive, tmp_path):
    restore_export(
        Archive(spark, awkward_archive).csv_lines(), str(tmp_path), part_bytes=4000
    )
    parts = list((tmp_path / "file_name=big.csv").rglob("*.txt"))
    assert len(parts) > 5
    assert all(part.read_text().startswith(HEADER + "\n") for part in parts)
    restored_df = read_orders(spark, str(tmp_path))
    assert_matches_sql(
        restored_df, awkward_archive, expected.compose_query("bronze_ingest")
    )


def test_valid_and_quarantined_counts_sum_to_unfiltered_load(
    spark, warehouse, awkward_archive
):
    counts = load_with_quarantine(
        warehouse, Archive(spark, awkward_archive).csv_lines()
    )
    _, all_rows = run_sql(awkward_archive, expected.compose_query("bronze_ingest"))
    assert counts.bad > 0 and counts.good + counts.bad == len(all_rows)
    valid_rows_sql = f"""
        SELECT {", ".join(ORDER_COLUMNS)} FROM ({expected.compose_query("csv_orders")})
        ANTI JOIN ({expected.compose_query("csv_quarantine")}) USING (line_id)"""
    assert_matches_sql(warehouse.read(BRONZE), awkward_archive, valid_rows_sql)


def test_inventory_lists_only_data_files(spark, tmp_path):
    contents = {
        "a b+c.csv": "12345",
        "sub/é%20.csv": "é",
        "empty.csv": "",
        "_log": "x",
        ".x": "x",
    }
    for name, text in contents.items():
        Path(tmp_path, name).parent.mkdir(exist_ok=True)
        Path(tmp_path, name).write_text(text, encoding="utf-8")
    files_df = list_files(spark, str(tmp_path))
    assert files_df.columns == ["path", "length", "modification_time"]
    assert "content" not in get_executed_plan(files_df)
    assert_rows(
        files_df.select(extract_source_name("path"), "length"),
        [("a b+c.csv", 5), ("é%20.csv", 2)],
    )


@pytest.mark.parametrize(
    "body",
    # Synthetic payloads: none is exactly one valid JSON object.
    [
        None,
        "",
        "null",
        "42",
        '[{"order_id":1}]',
        '{"order_id":1',
        '{"order_id":1} x',
        '{"order_id":1}]',
        '{"order_id":1},{"order_id":2}',
        "{'order_id':1}",
        '{"order_id":1,"temperature":NaN}',
        '{"order_id":1,"region":"\\u00',
    ],
)
def test_malformed_body_yields_all_null_fields(spark, body):
    parsed_df = parse_messages(messages(spark, [(1, "2024-03-01", body)]))
    assert_rows(parsed_df.select("is_malformed", *ORDER_COLUMNS), [(True, *[None] * 9)])


def test_invalid_value_nulls_only_its_field(spark):
    body = (
        ' {"quantity":1.5, "temperature":"19", "sales_amount":7, "Store_ID":"S1",'
        ' "till":{"order_id":9}, "region":"R\\u00edo ", "order_id":1, "anomaly_flag":3000000000} '
    )
    parsed_df = parse_messages(messages(spark, [(1, "2024-03-01", body)]))
    expected_row = (False, 1, None, None, "Río ", 7.0, None, None, None, None)
    assert_rows(parsed_df.select("is_malformed", *ORDER_COLUMNS), [expected_row])


def test_filters_do_not_duplicate_json_parsing(spark, sample_archive):
    parsed_df = order_messages(Archive(spark, sample_archive).messages())
    assert (
        get_executed_plan(parsed_df.filter("anomaly_flag > 0 AND store_id > ''")).count(
            "from_json"
        )
        == 1
    )


def test_kafka_records_get_distinct_message_ids(spark):
    timestamp = datetime(2024, 3, 1)
    rows = [
        (0, 1, timestamp, b"{}"),
        (1, 0, timestamp, None),
        (1, 1, timestamp, "é".encode()),
    ]
    ddl = "partition int, offset bigint, timestamp timestamp, value binary"
    messages_df = from_kafka_records(create_local_df(spark, rows, ddl), partitions=2)
    assert_rows(
        messages_df,
        [(2, 0, timestamp, "{}"), (1, 1, timestamp, None), (3, 1, timestamp, "é")],
    )


@pytest.mark.parametrize(
    "names, arrived", [("gfedcba", ["ab", "abcd", "abcdefg"]), ("", [""])]
)
def test_exports_are_replayed_in_even_batches_by_file_name(
    spark, tmp_path, names, arrived
):
    rows = [(line_id, name, "1") for line_id, name in enumerate(names * 2)]
    lines_df = create_local_df(
        spark, rows, "line_id long, file_name string, line string"
    )
    batches = replay_export(lines_df, StorageFolder(spark, str(tmp_path)), waves=3)
    listings = [
        "".join(sorted(path.name[-1] for path in tmp_path.glob("file_name=*")))
        for _ in batches
    ]
    assert listings == arrived

"""Test reading CSV files with differing headers. All files are synthetic."""

import random
from datetime import date, datetime

import pytest

from storepulse import schema
from storepulse.plans import bronze, refresh
from storepulse.plans import jobs as plans
from storepulse.session import create_local_df
from storepulse.sources import jobs
from storepulse.sources.csv_export import HEADER, infer_columns, scan_csv
from storepulse.sources.csv_headers import MissingColumnsError, read_by_headers
from storepulse.sources.warehouse import Table
from tests.support import assert_rows, order, orders


def write(folder, **files):
    for name, text in files.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


def test_first_non_blank_line_is_always_the_header(spark, tmp_path):
    folder = write(
        tmp_path,
        odd='﻿3ds,-1,"a ""b"", c",,x.y\r\n1,2,3,4,5\r\n3ds,-1,"a ""b"", c",,x.y\r\n',
        late="\n  \nX.Y,x.y\n6,7,surplus\n8\n",
        nameless=",\n,\n9,10\n",
        blank=" \n",
    )
    rows = read_by_headers(spark, folder).collect()
    rows.sort(key=lambda row: max(int(value or 0) for value in row))
    assert [
        {name: value for name, value in row.asDict().items() if value} for row in rows
    ] == [
        {},
        {"3ds": "1", "-1": "2", 'a "b", c': "3", "_c3": "4", "x.y": "5"},
        {"x.y": "6", "x.y__1": "7"},
        {"x.y": "8"},
        {"_c0": "9", "_c1": "10"},
    ]


def test_header_variants_normalize_to_one_column(spark, tmp_path):
    folder = write(
        tmp_path,
        a="OrderID,Region,3ds\n1,North,x\n",
        b="region,ORDERID,3DS\nSouth,2,y\n",
        c="Order ID\n3\n",
        d="OrderID,Region,3ds\n4,,\n",
    )
    scanned_df = scan_csv(spark, folder)
    assert scanned_df.dtypes == [
        ("order_id", "int"),
        ("region", "string"),
        ("3ds", "string"),
    ]
    assert_rows(
        scanned_df,
        [(1, "North", "x"), (2, "South", "y"), (3, None, None), (4, None, None)],
    )
    assert scan_csv(spark, f"{folder}/c.csv", header=False).collect() == [
        ("Order ID",),
        ("3",),
    ]


def test_aliases_merge_renamed_columns_without_data_loss(spark, warehouse, tmp_path):
    folder = write(
        tmp_path,
        a="order_id,quantity\n1,2\n",
        b="QTY,Ticket\n4,3\n",
        c="quantity,qty\n5,6\n",
    )
    bronze.load_bronze_by_headers(
        warehouse, folder, aliases={"ticket": "order_id", "Qty": "quantity"}
    )
    bronze_df = warehouse.read(schema.BRONZE).select(
        "order_id", "quantity", "quantity__1"
    )
    assert_rows(bronze_df, [(1, 2, None), (3, 4, None), (None, 5, "6")])


def test_strict_refresh_reports_file_with_missing_column(warehouse, tmp_path):
    row_suffix = "2024-03-05,S1,North,2,1,19,0,"
    renamed_header = HEADER.replace("order_id", "Ticket No")
    folder = write(
        tmp_path,
        a=f"{HEADER}\n1,{row_suffix}\n",
        b=f"{renamed_header}\n2,{row_suffix}\n3,{row_suffix}\n",
    )
    aliases = {"TicketNo": "OrderID"}
    with pytest.raises(
        MissingColumnsError, match=r"in 1 of the files: \S+/b.csv lacks order_id$"
    ):
        refresh.refresh_from_csv(warehouse, folder, infer_schema=True, strict=True)
    with pytest.raises(ValueError, match="need infer_schema"):
        refresh.refresh_from_csv(warehouse, folder, aliases=aliases)
    assert not warehouse.table(schema.BRONZE).exists()
    refresh.refresh_from_csv(
        warehouse, folder, infer_schema=True, strict=True, aliases=aliases
    )
    assert_rows(warehouse.read(schema.STORE_PERFORMANCE), [("S1", 6.0, "Low")])


def test_hundreds_of_different_headers_load_into_one_table(spark, warehouse, tmp_path):
    rng = random.Random(0)
    columns = ["quantity", *"abcdefghi"]
    layouts = [rng.sample(columns, rng.randint(4, 10)) for _ in range(300)]
    for file_index, layout in enumerate(layouts):
        header = ",".join(rng.choice([name, name.upper()]) for name in layout)
        values = ",".join(str(10 * file_index + columns.index(name)) for name in layout)
        write(tmp_path, **{f"part{file_index}": f"{header}\n{values}\n{values}\n"})
    assert bronze.load_bronze_by_headers(warehouse, str(tmp_path)) == 600
    bronze_df = warehouse.read(schema.BRONZE)
    assert dict(bronze_df.dtypes) == dict.fromkeys(columns, "string") | {
        "quantity": "int"
    }
    expected = [
        [
            10 * file_index + column_index if name in layout else None
            for column_index, name in enumerate(columns)
        ]
        for file_index, layout in enumerate(layouts)
    ]
    assert_rows(
        bronze_df.selectExpr(*(f"int({name})" for name in columns)), expected * 2
    )


def test_folder_without_headers_raises_and_leaves_bronze_unchanged(
    spark, warehouse, tmp_path
):
    bronze.load_bronze(warehouse, orders(spark, [order(1)]))
    with pytest.raises(ValueError, match="no file with a header"):
        bronze.load_bronze_by_headers(warehouse, write(tmp_path, blank="\n"))
    assert warehouse.read(schema.BRONZE).count() == 1
    assert infer_columns(spark, str(tmp_path)).count() == 0


def test_archived_exports_with_irregular_headers_load_all_rows_into_silver(
    spark, tmp_path
):
    reordered_header = ",".join(["", *reversed(schema.ORDER_COLUMNS), "3ds_result"])
    lines = [
        ("a.csv", HEADER),
        ("a.csv", "1,2024-01-31 10:00:00,S1,North,2.5,1,19,0,"),
        ("b.csv", ""),
        ("b.csv", reordered_header.replace("region", "Region")),
        ("b.csv", "0,,0,19,1,4,South,S1,2024-01-31,2,ok"),
        ("c.csv", " "),
    ]
    rows = [(line_id, *line) for line_id, line in enumerate(lines)]
    lines_df = create_local_df(
        spark, rows, "line_id long, file_name string, line string"
    )
    lines_df.write.parquet(str(tmp_path / "order_csv_lines.parquet"))
    scanned_df = jobs.csv_scan(spark, str(tmp_path)).select(
        "order_id", "region", "3ds_result", "_c0"
    )
    assert_rows(scanned_df, [(1, "North", None, None), (2, "South", "ok", 0)])
    table_summaries = plans.inferred_schema_refresh(spark, str(tmp_path)).collect()
    assert (schema.SILVER, 2, "double", 2, 6.5) in table_summaries


def test_date_type_is_inferred_only_when_all_values_are_plain_dates(spark, tmp_path):
    text = "day,time,padded,unreal\n" + "2024-02-29," * 3 + "2024-02-29\n"
    folder = write(
        tmp_path, days=text + "2024-03-01,2024-03-01 10:00, 2024-03-01,2023-02-29\n"
    )
    scanned_df = scan_csv(spark, folder)
    assert [dtype for _, dtype in scanned_df.dtypes] == [
        "date",
        "timestamp",
        "timestamp",
        "string",
    ]
    assert min(scanned_df.collect())[:2] == (date(2024, 2, 29), datetime(2024, 2, 29))


def test_load_bronze_counts_rows_without_reading_the_table(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(Table, "read", lambda *_: pytest.fail("bronze was read"))
    assert (
        bronze.load_bronze(warehouse, orders(spark, [order(1)] * 3).repartition(2)) == 3
    )

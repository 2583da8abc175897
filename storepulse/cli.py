"""Command-line interface. See `python -m storepulse --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from storepulse import catalogue, schema
from storepulse.plans import (
    bronze,
    deliveries,
    history,
    merge,
    recovery,
    refresh,
    rollback,
    star_schema,
)
from storepulse.session import build_session
from storepulse.sources.maintenance import MIN_SAVING, TARGET_FILE_BYTES, compact
from storepulse.sources.messages import stream_messages
from storepulse.sources.periods import PERIOD_FORMATS
from storepulse.sources.warehouse import SESSION_CATALOG, Warehouse
from storepulse.streaming import alerts, ingest, layers, monitors

Command = Callable[[argparse.Namespace], None]

MEGABYTE = 1024 * 1024
STREAMS = {
    "bronze": ingest.ingest_messages,
    "dead-letters": ingest.route_messages,
    "silver": layers.maintain_silver,
    "all-layers": layers.maintain_all_layers,
    "temperature-alerts": alerts.alert_on_temperatures,
    "deviations": alerts.flag_deviations,
    "incidents": alerts.track_incidents,
    "lateness": monitors.monitor_lateness,
    "store-status": monitors.monitor_stores,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("storepulse").setLevel(logging.INFO)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="storepulse")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Command, uses_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(command=handler)
        if uses_warehouse:
            sub.add_argument(
                "--root", required=True, help="folder for the tables' files"
            )
            sub.add_argument(
                "--namespace", default="", help="prefix of the three schemas"
            )
            sub.add_argument("--grain", default="month", choices=PERIOD_FORMATS)
            sub.add_argument("--catalog", default=SESSION_CATALOG)
            sub.add_argument(
                "--format", default="parquet", help="of the tables, such as orc"
            )
        return sub

    def add_file_size_option(sub: argparse.ArgumentParser) -> None:
        default = TARGET_FILE_BYTES // MEGABYTE
        sub.add_argument(
            "--file-mb", type=int, default=default, help="target size of a file"
        )

    def add_alias_option(sub: argparse.ArgumentParser) -> None:
        options = {
            "nargs": 2,
            "metavar": ("HEADER", "COLUMN"),
            "action": "append",
            "default": [],
        }
        sub.add_argument(
            "--alias", **options, help="read a header's name as that of a column"
        )

    sub = add_command("refresh", _refresh)
    sub.add_argument("source", help="CSV file or folder")
    sub.add_argument(
        "--infer-schema", action="store_true", help="go by the header's names"
    )
    sub.add_argument(
        "--strict", action="store_true", help="refuse bad times and partial headers"
    )
    sub.add_argument("--run-id", help="repeat it to resume a run that stopped")
    add_alias_option(sub)
    add_file_size_option(sub)

    sub = add_command("load", _load)
    sub.add_argument("source", help="folder of CSV files, each with its own header")
    add_alias_option(sub)

    sub = add_command("deliver", _process_deliveries)
    sub.add_argument(
        "source", help="Parquet data with the order columns and delivery_no"
    )

    sub = add_command("withdraw", _roll_back_delivery)
    sub.add_argument("delivery_no", type=int)

    sub = add_command("backfill", _backfill)
    sub.add_argument("first", type=date.fromisoformat)
    sub.add_argument("last", type=date.fromisoformat)

    for sub in (
        add_command("changes", _export_changes),
        add_command("as-of", _export_snapshot),
    ):
        sub.add_argument(
            "change", type=int, help="as `deliver` printed it; 0 is before the first"
        )
        sub.add_argument("output", help="new folder for the result as Parquet")

    sub = add_command("compact", _compact)
    sub.add_argument("table", help="such as bronze.bronze")
    sub.add_argument(
        "--min-saving", type=float, default=MIN_SAVING, help="as a share of the files"
    )
    add_file_size_option(sub)

    add_file_size_option(add_command("lay-out", _optimize_layout))
    add_command("fold", _compact_deltas)
    add_command("star", _publish_star_schema)

    sub = add_command("recover", _recover_sales)
    sub.add_argument(
        "--match-seconds", type=float, default=recovery.MATCH_TOLERANCE_SECONDS
    )

    sub = add_command("stream", _run_stream)
    sub.set_defaults(grain="day")
    sub.add_argument("name", choices=[*STREAMS, "csv"])
    sub.add_argument("source", help="folder in which message or CSV files arrive")
    sub.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and end"
    )
    sub.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in steps of this size"
    )

    add_command("jobs", _list_jobs, uses_warehouse=False)

    sub = add_command("run", _run_job, uses_warehouse=False)
    sub.add_argument("job", choices=catalogue.jobs(), metavar="job")
    sub.add_argument("archive", help="folder with the archive's Parquet tables")
    sub.add_argument(
        "--output", help="new folder for the result as Parquet; else show some rows"
    )
    return parser


def _build_warehouse(args: argparse.Namespace) -> Warehouse:
    options = {"catalog": args.catalog, "table_format": args.format}
    return Warehouse(
        build_session(args.master), args.root, args.namespace, args.grain, **options
    )


def _refresh(args: argparse.Namespace) -> None:
    """Rebuild bronze, silver and gold from a CSV export."""
    warehouse = _build_warehouse(args)
    refresh.refresh_from_csv(
        warehouse,
        args.source,
        infer_schema=args.infer_schema,
        aliases=dict(args.alias),
        run_id=args.run_id,
        strict=args.strict,
        target_bytes=args.file_mb * MEGABYTE,
    )
    refresh.compute_table_totals(warehouse).show(truncate=False)


def _load(args: argparse.Namespace) -> None:
    """Overwrite bronze from CSV files that may have different headers."""
    row_count = bronze.load_bronze_by_headers(
        _build_warehouse(args), args.source, aliases=dict(args.alias)
    )
    print(f"{row_count} rows loaded")


def _process_deliveries(args: argparse.Namespace) -> None:
    """Append deliveries to bronze, merge them into silver and update gold."""
    warehouse = _build_warehouse(args)
    if not warehouse.table(schema.SILVER).exists():
        raise SystemExit("silver is not in the catalog; run a refresh first")
    deliveries_df = warehouse.spark.read.parquet(args.source)
    bronze.append_deliveries(warehouse, deliveries_df)
    deliveries.merge_deliveries(warehouse, deliveries_df)
    merge.sync_gold(warehouse)
    refresh.compute_table_totals(warehouse).show(truncate=False)
    if warehouse.in_session_catalog:
        print(f"silver is at change {history.get_latest_change_number(warehouse)}")


def _export_changes(args: argparse.Namespace) -> None:
    """Export the silver orders inserted, updated or deleted since a given change number."""
    history.get_orders_changed_since(_build_warehouse(args), args.change).write.parquet(
        args.output
    )


def _export_snapshot(args: argparse.Namespace) -> None:
    """Export a snapshot of silver as of a given change number."""
    history.read_silver_as_of(_build_warehouse(args), args.change).write.parquet(
        args.output
    )


def _roll_back_delivery(args: argparse.Namespace) -> None:
    """Roll back a faulty delivery in silver and gold, retaining it in bronze."""
    warehouse = _build_warehouse(args)
    bronze_df = warehouse.read(schema.BRONZE)
    if "delivery_no" not in bronze_df.columns:
        raise SystemExit("bronze holds no deliveries")
    export_df = bronze_df.filter("delivery_no IS NULL")
    deliveries_df = bronze_df.dropna(subset="delivery_no")
    rollback.roll_back_delivery(warehouse, export_df, deliveries_df, args.delivery_no)
    rollback.build_rollback_report(warehouse, args.delivery_no).groupBy(
        "action"
    ).count().show()


def _backfill(args: argparse.Namespace) -> None:
    """Backfill a date range of the daily anomaly table from silver."""
    warehouse = _build_warehouse(args)
    deliveries.backfill_trend(
        warehouse, warehouse.read(schema.SILVER), args.first, args.last
    )


def _compact(args: argparse.Namespace) -> None:
    """Compact the small files of one table."""
    table = _build_warehouse(args).table(args.table)
    was_compacted = compact(table, args.file_mb * MEGABYTE, args.min_saving)
    print(f"{table.name}: {'compacted' if was_compacted else 'left as it is'}")


def _optimize_layout(args: argparse.Namespace) -> None:
    """Cluster and compact the gold tables."""
    for name, file_counts in refresh.optimize_gold_layout(
        _build_warehouse(args), args.file_mb * MEGABYTE
    ).items():
        print(f"{name}: {file_counts.before} -> {file_counts.after} files")


def _compact_deltas(args: argparse.Namespace) -> None:
    """Compact the deltas written by merges into their base tables to speed up reads."""
    for name in merge.compact_corrections(_build_warehouse(args)):
        print(f"{name}: folded")


def _publish_star_schema(args: argparse.Namespace) -> None:
    """Publish silver as an order fact table and a store dimension."""
    star_schema.publish_star_schema(_build_warehouse(args))


def _recover_sales(args: argparse.Namespace) -> None:
    """Recover the sales in bronze that have no order number."""
    recovered = recovery.recover_sales(_build_warehouse(args), args.match_seconds)
    print(f"{recovered.sales} sales worth {recovered.amount:.2f} recovered")


def _run_stream(args: argparse.Namespace) -> None:
    """Start or resume a streaming query."""
    warehouse = _build_warehouse(args)
    files_per_batch = args.files_per_batch
    if args.name == "csv":
        query = ingest.ingest_csv_folder(
            warehouse, args.source, args.interval, files_per_batch
        )
    else:
        messages_df = stream_messages(warehouse.spark, args.source, files_per_batch)
        query = STREAMS[args.name](warehouse, messages_df, interval=args.interval)
    query.awaitTermination()


def _list_jobs(args: argparse.Namespace) -> None:
    """List the jobs that run on an archive."""
    for name, job in catalogue.jobs().items():
        print(f"{name:31} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    """Run one job on an archive."""
    # The job's tables are temporary, so keep them out of the shared metastore.
    spark = build_session(args.master, {"spark.sql.catalogImplementation": "in-memory"})
    result_df = catalogue.jobs()[args.job](spark, args.archive)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()

"""Tests that compaction and clustering change the file layout without changing the data."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from itertools import accumulate, chain, pairwise

import pytest
from pyspark.sql import functions as F

from storepulse import expected, schema
from storepulse.folders import StorageFolder
from storepulse.operators import clustering
from storepulse.plans import gold, refresh
from storepulse.plans.from_archive import read_cleaned_orders
from storepulse.session import session_settings, create_local_df
from storepulse.sources import jobs
from storepulse.sources.inventory import list_files
from storepulse.sources.maintenance import (
    cluster,
    compact,
    get_file_stats,
    with_file_numbers,
)
from storepulse.sources.warehouse import Table, Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_failing_df,
    order,
    orders,
    get_executed_plan,
    collect_sorted_rows,
)


@pytest.fixture
def scattered(spark, warehouse):
    table = warehouse.table("gold.figures")
    df = spark.range(6000).select(
        (F.hash("id") % 1000).cast("double").alias("number"),
        F.when(F.col("id") % 50 > 0, F.col("id") % 10 == 0).alias("flag"),
        F.timestamp_seconds(F.pmod(F.hash("id", F.lit(1)), F.lit(10**8))).alias("time"),
    )
    table.overwrite(df.repartition(32))
    return table


def group_values_by_file(df, column):
    values_by_file = defaultdict(list)
    for value, file_no in df.select(column, "file_no").collect():
        values_by_file[file_no].append(value)
    assert sorted(values_by_file) == list(range(len(values_by_file)))
    return [values_by_file[file_no] for file_no in sorted(values_by_file)]


def sort_key(value):
    return (0, 0) if value is None else (2, 0) if value != value else (1, value)


def assert_ranges_ascend(values_by_file):
    for lower, higher in pairwise(values_by_file):
        assert max(map(sort_key, lower)) <= min(map(sort_key, higher))


def mean_file_scan_fraction(values_by_file):
    """Return the fraction of files a point lookup scans after min/max pruning, averaged over rows."""
    values_by_file = [
        [value for value in values if value is not None] for values in values_by_file
    ]
    ranges = [(min(values), max(values)) for values in values_by_file if values]
    scan_counts = [
        sum(low <= value <= high for low, high in ranges)
        for value in chain(*values_by_file)
    ]
    return sum(scan_counts) / len(scan_counts) / len(values_by_file)


@pytest.mark.parametrize("files_wanted", [1, 3, 12])
def test_compaction_respects_target_size_and_is_idempotent(scattered, files_wanted):
    rows_before = collect_sorted_rows(scattered.read())
    dtypes_before = scattered.read().dtypes
    target_bytes = math.ceil(get_file_stats(scattered).size / files_wanted)
    assert compact(scattered, target_bytes)
    assert get_file_stats(scattered).files == files_wanted
    assert scattered.read().dtypes == dtypes_before
    assert_rows(scattered.read(), rows_before)
    location = scattered.location()
    assert not compact(scattered, target_bytes)
    assert scattered.location() == location


@pytest.mark.parametrize("column", ["number", "flag", "time"])
def test_clustering_writes_balanced_files_with_ascending_ranges(scattered, column):
    rows_before = collect_sorted_rows(scattered.read())
    cluster(
        scattered, [column], target_bytes=math.ceil(get_file_stats(scattered).size / 6)
    )
    values_by_file = group_values_by_file(with_file_numbers(scattered), column)
    assert len(values_by_file) == 6 and max(map(len, values_by_file)) < 2000
    assert_ranges_ascend(values_by_file)
    assert_rows(scattered.read(), rows_before)


def test_clustering_spreads_rare_values_across_files_despite_skew(spark, warehouse):
    table = warehouse.table("gold.figures")
    skewed_values = (
        [None] * 300 + [0.0] * 300 + [math.nan] + [float(n) for n in range(1, 21)]
    )
    table.overwrite(create_local_df(spark, zip(skewed_values), "number double"))
    cluster(table, ["number"], min_files=4)
    values_by_file = group_values_by_file(with_file_numbers(table), "number")
    assert len(values_by_file) == 4 and all(
        len(set(map(sort_key, values))) <= 11 for values in values_by_file
    )
    assert_ranges_ascend(values_by_file)


@pytest.mark.parametrize("files_by_size", [1, 4, 9])
def test_clustering_with_ties_limits_each_file_to_half_of_distinct_values(
    spark, warehouse, files_by_size
):
    table = warehouse.table("gold.figures")
    total = F.when(F.col("id") < 3200, 0.0).otherwise(F.col("id"))
    table.overwrite(spark.range(4000).select("id", total.alias("total")))
    cluster(
        table,
        ["total"],
        math.ceil(get_file_stats(table).size / files_by_size),
        min_files=4,
    )
    values_by_file = group_values_by_file(with_file_numbers(table), "total")
    assert len(values_by_file) == max(files_by_size, 4)
    assert max(len(set(values)) for values in values_by_file) <= 801 // 2
    assert max(map(len, values_by_file)) <= 3.2 * 4000 / len(values_by_file)
    assert_ranges_ascend(values_by_file)


def test_compaction_is_skipped_below_min_saving(spark, warehouse):
    table = warehouse.table("gold.figures")
    large_df = spark.range(90_000, numPartitions=30)
    small_df = spark.range(2, numPartitions=2)
    table.overwrite(large_df.union(small_df).select(F.xxhash64("id").alias("number")))
    target_bytes = get_file_stats(table).size // 30
    location = table.location()
    assert not compact(table, target_bytes) and table.location() == location
    assert compact(table, target_bytes, min_saving=0)
    assert get_file_stats(table).files <= 31 and table.read().count() == 90_002


def test_small_files_are_compacted_even_when_most_files_are_full_size(spark, warehouse):
    table = warehouse.table("gold.figures")
    large_df = spark.range(100_000, numPartitions=10)
    small_df = spark.range(9, numPartitions=9)
    table.overwrite(large_df.union(small_df).select(F.xxhash64("id").alias("number")))
    target_bytes = get_file_stats(table).size // 10
    assert get_file_stats(table, below=target_bytes / 2).files == 9
    assert compact(table, target_bytes)
    assert get_file_stats(table).files <= 11 and table.read().count() == 100_009
    assert not compact(table, target_bytes)


@pytest.mark.parametrize(
    "sizes",
    [
        [100] * 3 + [2] * 50,
        [330, 60, 60, 55, 55, 40] + [5] * 40,
        [100, 95, 20, 20] + [10] * 16,
    ],
)
def test_uneven_files_are_compacted_close_to_target_size(spark, warehouse, sizes):
    """Input file sizes are given as percentages of the target size."""
    table = warehouse.table("gold.figures")
    end_offsets = list(accumulate(500 * size for size in sizes))
    file_no = F.size(F.filter(F.lit(end_offsets), lambda end: end <= F.col("id")))
    df = spark.range(end_offsets[-1]).repartitionById(len(sizes), file_no)
    table.overwrite(df.select(F.xxhash64("id").alias("number")))
    target_bytes = get_file_stats(table).size * 100 // sum(sizes)
    checksum = F.bit_xor("number")
    summary_before = collect_sorted_rows(table.read().agg(F.count("*"), checksum))
    assert get_file_stats(table).files == len(sizes) and compact(table, target_bytes)
    output_sizes = [row.length for row in list_files(spark, table.location()).collect()]
    assert all(
        0.7 * target_bytes < size_bytes < 1.15 * target_bytes
        for size_bytes in output_sizes
    )
    assert_rows(table.read().agg(F.count("*"), checksum), summary_before)


def test_file_numbers_are_unique_across_partitions(scattered):
    scattered.overwrite(scattered.read(), period_from="time")
    values_by_file = group_values_by_file(with_file_numbers(scattered), "time")
    assert sum(map(len, values_by_file)) == 6000 and len(values_by_file) == len(
        scattered.partitions()
    )


def test_compaction_preserves_clustering(scattered):
    cluster(scattered, ["number"], min_files=16)
    assert compact(scattered, math.ceil(get_file_stats(scattered).size / 4))
    values_by_file = group_values_by_file(with_file_numbers(scattered), "number")
    assert len(values_by_file) == 4
    assert_ranges_ascend(values_by_file)


@pytest.mark.parametrize("rewrite", [compact, lambda table: cluster(table, ["number"])])
def test_failed_rewrite_preserves_existing_files(scattered, monkeypatch, rewrite):
    rows_before = collect_sorted_rows(scattered.read())
    original_stage = Table._stage
    monkeypatch.setattr(
        Table,
        "_stage",
        lambda t, df, **kw: original_stage(t, make_failing_df(df, "flag"), **kw),
    )
    with pytest.raises(Exception, match="made to fail"):
        rewrite(scattered)
    assert get_file_stats(scattered).files == 32
    assert_rows(scattered.read(), rows_before)


def test_compaction_rewrites_only_corrected_partition(spark, scattered):
    rows_before = collect_sorted_rows(scattered.read())
    in_1970 = F.year("time") == 1970
    scattered.overwrite(
        scattered.read().filter(in_1970 & (F.month("time") < 4)), period_from="time"
    )
    assert cluster(scattered, ["number"])
    january_location = scattered.location("1970-01")
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "30"}):
        scattered.replace_periods(
            scattered.read(["1970-02"]).repartition(5), ["1970-02"]
        )
    assert compact(scattered)
    assert scattered.location("1970-01") == january_location
    assert [
        get_file_stats(scattered, period).files for period in scattered.partitions()
    ] == [1, 1, 1]
    february_values = [row.number for row in scattered.read(["1970-02"]).collect()]
    assert february_values == sorted(february_values)
    assert_rows(
        scattered.read(), [row for row in rows_before if row[2] < datetime(1970, 4, 1)]
    )
    assert not cluster(scattered, ["number"])


def test_store_performance_is_clustered_by_total_sales(spark, archive):
    clustered_df = jobs.cluster_by_column(spark, archive)
    assert_matches_sql(
        clustered_df.drop("file_no"),
        archive,
        expected.compose_query("store_performance"),
    )
    values_by_file = group_values_by_file(clustered_df, "total_sales")
    assert len(values_by_file) >= 4
    assert_ranges_ascend(values_by_file)


def test_zorder_enables_file_skipping_on_either_column(spark, sample_archive):
    clustered_df = jobs.zorder_by_columns(spark, sample_archive)
    trend_df = clustered_df.drop("file_no")
    assert_matches_sql(
        trend_df, sample_archive, expected.compose_query("anomaly_trend")
    )
    rows_per_file = Counter(
        row.file_no for row in clustered_df.select("file_no").collect()
    )
    assert (
        len(rows_per_file) >= 16
        and max(rows_per_file.values()) <= rows_per_file.total() / 4
    )
    for column in ("store_id", "day"):
        assert (
            mean_file_scan_fraction(group_values_by_file(clustered_df, column)) <= 0.5
        )


def test_zorder_reduces_rows_scanned_for_filter_on_either_column(spark, sample_archive):
    scan_stats = jobs.zorder_skipping(spark, sample_archive).collect()
    assert [row.filter_column for row in scan_stats] == ["store_id", "day"]
    for row in scan_stats:
        assert 0 < row.matching_rows <= row.scanned_after <= 0.6 * row.scanned_before


def test_zorder_preserves_null_keys(spark, awkward_archive):
    clustered_df = jobs.zorder_by_columns(spark, awkward_archive).drop("file_no")
    assert_matches_sql(
        clustered_df, awkward_archive, expected.compose_query("anomaly_trend")
    )


def test_optimize_gold_layout_reduces_file_count_and_preserves_rows(
    spark, warehouse, sample_archive
):
    warehouse.table(schema.SILVER).overwrite(read_cleaned_orders(spark, sample_archive))
    for name, table in gold.GOLD_TABLES.items():
        warehouse.table(name).overwrite(
            table.build(warehouse.read(schema.SILVER)).repartition(12)
        )
    rows_by_table = {
        name: collect_sorted_rows(warehouse.read(name)) for name in gold.GOLD_TABLES
    }
    file_counts = refresh.optimize_gold_layout(warehouse, target_bytes=40_000)
    for name, rows in rows_by_table.items():
        assert_rows(warehouse.read(name), rows)
        assert (
            file_counts[name].after < file_counts[name].before
            or file_counts[name].before == 1
        )
    assert file_counts[schema.ANOMALY_TREND].after > 1
    locations = [warehouse.table(name).location() for name in rows_by_table]
    refresh.optimize_gold_layout(warehouse, target_bytes=40_000)
    assert [warehouse.table(name).location() for name in rows_by_table] == locations


def test_write_task_for_large_file_has_no_sort(spark):
    df = spark.range(1_200_000).select((F.col("id") * 7919 % 1_200_000).alias("x"))
    clustered_df = clustering.cluster_by_zorder(
        df.withColumn("y", F.col("x")), ["x", "y"], 1
    )
    assert "Sort" not in get_executed_plan(clustered_df)
    assert clustered_df.rdd.getNumPartitions() == 1
    values = clustered_df.toArrow()["x"].to_numpy()
    assert sorted(values.tolist()) == list(range(1_200_000))
    # When x == y, Z-order matches value order to within the width of one rank bucket.
    assert (
        abs(values - range(1_200_000)).max()
        < 2 * 1_200_000 / 2**clustering.MIN_RANK_BITS
    )


@pytest.mark.parametrize("files_wanted", [1, 3])
@pytest.mark.parametrize("column", ["number", "flag"])
def test_concatenated_runs_produce_globally_sorted_files(
    scattered, monkeypatch, column, files_wanted
):
    monkeypatch.setattr(clustering, "RUN_ROWS", 500)
    rows_before = collect_sorted_rows(scattered.read())
    dtypes_before = scattered.read().dtypes
    scratch_root = StorageFolder(
        scattered.spark, scattered.warehouse.root.path.rpartition("/")[0]
    )
    folders_before = sorted(scratch_root.subfolders())
    cluster(scattered, [column], min_files=files_wanted)
    values_by_file = group_values_by_file(with_file_numbers(scattered), column)
    assert len(values_by_file) == files_wanted
    assert list(chain(*values_by_file)) == sorted(chain(*values_by_file), key=sort_key)
    assert scattered.read().dtypes == dtypes_before
    assert_rows(scattered.read(), rows_before)
    assert sorted(scratch_root.subfolders()) == folders_before


@pytest.fixture
def sorted_runs(monkeypatch) -> list[tuple[int, int]]:
    """Lower RUN_ROWS and record (run count, file count) whenever clustering concatenates runs."""
    calls = []
    original_sort = clustering._sorted_partitions

    def spy_sort(routed_df, sort_columns, num_runs, num_partitions, scratch):
        if num_runs > num_partitions:
            calls.append((num_runs, num_partitions))
        return original_sort(routed_df, sort_columns, num_runs, num_partitions, scratch)

    monkeypatch.setattr(clustering, "RUN_ROWS", 20)
    monkeypatch.setattr(clustering, "_sorted_partitions", spy_sort)
    return calls


def make_daily_orders(spark, num_days: int):
    times = (
        f"2024-{1 + day // 25:02d}-{1 + day % 25:02d} 12:00:00"
        for day in range(num_days)
    )
    return orders(
        spark, (order(order_id, order_time=time) for order_id, time in enumerate(times))
    )


def test_refresh_sorts_large_gold_table_in_runs_and_preserves_format(
    spark, sorted_runs
):
    warehouse = Warehouse.temporary(spark, table_format="orc")
    refresh.refresh(warehouse, make_daily_orders(spark, 50))
    trend_df = warehouse.read(schema.ANOMALY_TREND)
    assert sorted_runs == [(3, 1)]
    assert [path.rpartition(".")[2] for path in trend_df.inputFiles()] == ["orc"]
    assert_rows(
        trend_df, collect_sorted_rows(gold.anomaly_trend(warehouse.read(schema.SILVER)))
    )


def test_refresh_retry_sorts_unclustered_gold_table_in_runs(
    spark, warehouse, sorted_runs, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    export_df = make_daily_orders(spark, 50)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(clustering, "_chained", interrupt)
        refresh.refresh(warehouse, export_df, run_id="nightly")
    rows_after_failure = collect_sorted_rows(warehouse.read(schema.ANOMALY_TREND))
    refresh.refresh(warehouse, export_df, run_id="nightly")
    assert sorted_runs == [(3, 1), (3, 1)]
    assert len(rows_after_failure) == 50
    assert_rows(warehouse.read(schema.ANOMALY_TREND), rows_after_failure)

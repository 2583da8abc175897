import math
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from storepulse.functions.anomalies import combined_anomaly_flag, out_of_range_flag
from storepulse.functions.labels import fill_null_label, assign_tier, upper_case
from storepulse.functions.numbers import finite_or_null, parse_number
from storepulse.functions.times import (
    day_bucket,
    month_bucket,
    parse_timestamp,
    micros_to_seconds,
)
from storepulse.session import create_local_df
from storepulse.sources.csv_headers import to_snake_case


def assert_expression_cases(spark, expression, value_type, cases):
    """Check `expression` against (input, expected) pairs, with inputs in the `value` column."""
    rows = [(index, value) for index, (value, _) in enumerate(cases)]
    df = create_local_df(spark, rows, f"index int, value {value_type}")
    actual = [row[1] for row in sorted(df.select("index", expression).collect())]
    assert actual == [expected for _, expected in cases]


def test_iso_timestamps_are_parsed_to_utc(spark):
    cases = [
        ("2024-01-31 18:05:09", datetime(2024, 1, 31, 18, 5, 9)),
        ("2024-01-31T18:05:09Z", datetime(2024, 1, 31, 18, 5, 9)),
        ("2024-01-31T18:05:09-08:00", datetime(2024, 2, 1, 2, 5, 9)),
        ("2024-01-31T18:05:09+0530", datetime(2024, 1, 31, 12, 35, 9)),
        ("2024-01-31T18:05+05:30", datetime(2024, 1, 31, 12, 35)),
        ("2024-01-31 18:05Z", datetime(2024, 1, 31, 18, 5)),
        ("2024-01-31 18:05:09.25", datetime(2024, 1, 31, 18, 5, 9, 250000)),
        ("  2024-01-31 18:05 ", datetime(2024, 1, 31, 18, 5)),
        ("2024-02-29", datetime(2024, 2, 29)),
        ("1970-01-01 00:00:00", datetime(1970, 1, 1)),
    ]
    assert_expression_cases(spark, parse_timestamp("value"), "string", cases)


def test_invalid_timestamps_are_parsed_as_null(spark):
    invalid_inputs = [
        None,
        "",
        "pending",
        "12:30",
        "2024",
        "2024-01",
        "2024-1-5",
        "31/01/2024 10:00",
        "2023-02-29",
        "0000-00-00 00:00:00",
        "2024-01-31 24:00:00",
        "2024-01-31 18:05:09\n",
        "2024-01-31 18:05:09 Europe/Paris",
        "2024-01-31_18:05:09",
        "2024-01-31 18:05:0Z",
        "2024-01-31 1:05:09.5",
        "+2024-01-31 18:05:9",
    ]
    assert_expression_cases(
        spark,
        parse_timestamp("value"),
        "string",
        [(text, None) for text in invalid_inputs],
    )


def test_strict_parsing_raises_on_invalid_input_but_not_on_null(spark):
    strict_expr = parse_timestamp("value", strict=True)
    assert_expression_cases(
        spark,
        strict_expr,
        "string",
        [(None, None), ("2024-01-31", datetime(2024, 1, 31))],
    )
    with pytest.raises(PySparkException, match="not a valid time: junk"):
        assert_expression_cases(spark, strict_expr, "string", [("junk", None)])


def test_time_buckets_truncate_to_month_and_day(spark):
    month_end = "2024-02-29 23:59:59.999"
    timestamp = parse_timestamp("value")
    assert_expression_cases(
        spark,
        month_bucket(timestamp),
        "string",
        [(month_end, datetime(2024, 2, 1)), (None, None)],
    )
    assert_expression_cases(
        spark,
        day_bucket(timestamp),
        "string",
        [(month_end, date(2024, 2, 29)), (None, None)],
    )


def test_micros_to_seconds_rounds_down(spark):
    cases = [(1_999_999, 1), (0, 0), (-1, -1), (-1_000_000, -1), (None, None)]
    assert_expression_cases(spark, micros_to_seconds(F.col("value")), "bigint", cases)


def test_out_of_range_flag_accepts_boundaries_and_flags_nan(spark):
    cases = [
        (0.0, 0),
        (-0.0, 0),
        (35.0, 0),
        (-0.1, 1),
        (35.1, 1),
        (math.nan, 1),
        (None, 0),
    ]
    assert_expression_cases(spark, out_of_range_flag("value"), "double", cases)


def test_combined_anomaly_flag_propagates_null(spark):
    cases = [(None, None), (0, True), (-1, False), (2**31 - 1, True)]
    assert_expression_cases(
        spark, combined_anomaly_flag("value", F.lit(1)), "int", cases
    )


def test_total_at_threshold_is_assigned_to_lower_tier(spark):
    cases = [
        (50000.01, "High"),
        (50000.0, "Medium"),
        (20000.01, "Medium"),
        (20000.0, "Low"),
        (-5.0, "Low"),
        (None, "Low"),
        (math.nan, "High"),
    ]
    assert_expression_cases(spark, assign_tier("value"), "double", cases)


def test_labels_preserve_whitespace(spark):
    assert_expression_cases(
        spark, upper_case("value"), "string", [("río alto ", "RÍO ALTO "), (None, None)]
    )
    assert_expression_cases(
        spark,
        fill_null_label("value"),
        "string",
        [(None, "None"), ("", ""), ("none", "none")],
    )


def test_parse_number_accepts_only_values_valid_for_target_type(spark):
    int_cases = {"7": 7, "-007": -7} | dict.fromkeys(
        ["1.5", "1.0", "1e2", "3000000000", "٣", ""]
    )
    assert_expression_cases(
        spark, parse_number("value", IntegerType()), "string", int_cases.items()
    )
    double_cases = {"1.5": 1.5, "-.5e1": -5.0, "7.": 7.0} | dict.fromkeys(
        ["19,90", "1d", "0x1p3", ""]
    )
    assert_expression_cases(
        spark, parse_number("value", DoubleType()), "string", double_cases.items()
    )
    assert_expression_cases(
        spark, F.isnan(parse_number("value", DoubleType())), "string", [("NaN", True)]
    )


def test_non_finite_values_become_null(spark):
    cases = [
        (1.5, 1.5),
        (math.nan, None),
        (math.inf, None),
        (-math.inf, None),
        (None, None),
    ]
    assert_expression_cases(spark, finite_or_null("value"), "double", cases)


@pytest.mark.parametrize("name", ["OrderID", "Order ID", "orderId", " order_id "])
def test_header_names_become_snake_case(spark, name):
    assert_expression_cases(
        spark, to_snake_case(F.col("value")), "string", [(name, "order_id")]
    )

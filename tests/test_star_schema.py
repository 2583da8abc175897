import math
from datetime import date

import pytest

from storepulse import expected, schema
from storepulse.plans import jobs, star_schema
from tests.support import (
    assert_matches_sql,
    assert_rows,
    order,
    collect_sorted_rows,
    make_silver_orders,
)


def make_order_values(day, region, store="S1", **values):
    return dict(
        order_time=day and f"2024-03-{day:02d}", region=region, store_id=store, **values
    )


def publish(warehouse, records):
    order_records = [
        order(order_id, **record) for order_id, record in enumerate(records)
    ]
    warehouse.table(schema.SILVER).overwrite(
        make_silver_orders(warehouse.spark, order_records)
    )
    star_schema.publish_star_schema(warehouse)
    return warehouse.read(star_schema.ORDER_FACTS), warehouse.read(
        star_schema.STORE_DIMENSION
    )


def test_job_matches_reference_sql_with_unique_keys(spark, archive):
    result_df = jobs.star_schema_publish(spark, archive)
    assert_matches_sql(
        result_df.drop("store_key"),
        archive,
        expected.compose_query("store_version_totals"),
    )
    keys = [row.store_key for row in result_df.collect()]
    assert len({*keys} - {None}) == len(keys)


def test_store_versions_use_most_frequent_region_per_day(warehouse):
    records = [
        make_order_values(1, None),
        make_order_values(2, "north ", " s1"),
        make_order_values(3, " "),
        *(make_order_values(4, region) for region in ("North", "South")),
        *(make_order_values(6, region) for region in ("North", "South", "south")),
        make_order_values(9, "North", sales_amount=math.nan),
        make_order_values(None, "West"),
        make_order_values(None, "West", "S2"),
        make_order_values(1, "East", None, sales_amount=None),
        make_order_values(2, "West", " ", sales_amount=math.inf),
    ]
    march_6 = date(2024, 3, 6)
    march_9 = date(2024, 3, 9)
    assert_rows(
        star_schema.compute_store_version_totals(*publish(warehouse, records)).drop(
            "store_key"
        ),
        [
            ("S1", "NORTH", None, march_6, 5, 50.0),
            ("S1", "SOUTH", march_6, march_9, 3, 30.0),
            ("S1", "NORTH", march_9, None, 2, 10.0),
            ("S2", None, None, None, 1, 10.0),
            (None, None, None, None, 2, None),
        ],
    )


def test_surrogate_keys_are_stable_and_referential_integrity_violations_raise(
    warehouse,
):
    records = [make_order_values(1, "North", "S5"), make_order_values(2, "South", "S5")]
    keys = collect_sorted_rows(
        publish(warehouse, records)[1].select("store_key", "region")
    )
    facts_df, dim_df = publish(
        warehouse,
        [*records, make_order_values(3, "West", "S5"), make_order_values(1, "West")],
    )
    assert {*keys} < {*collect_sorted_rows(dim_df.select("store_key", "region"))}
    for invalid_dim_df in (dim_df.filter("region != 'SOUTH'"), dim_df.union(dim_df)):
        with pytest.raises(star_schema.ReferentialIntegrityError):
            star_schema.check_referential_integrity(facts_df, invalid_dim_df)

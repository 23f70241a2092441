"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ordermill.definitions import get_sql_definition
from ordermill.reports import queries, sketches
from tests.compare import to_sorted_tuples, rows, query_rows

EXACT_CUSTOMERS_SQL = f"""
    SELECT date_trunc('month', business_date)::DATE AS month, coalesce(product_category, 'Uncategorized') AS category,
        count(*), count(DISTINCT customer_unique_id)
    FROM ({get_sql_definition("sold_items")}) JOIN shop_customers USING (customer_id)
    LEFT JOIN ({get_sql_definition("dim_product")}) USING (product_id)
    GROUP BY CUBE (month, category)
"""
SORTED_PRICES_SQL = f"""
    SELECT coalesce(product_category, 'Uncategorized'), list(price ORDER BY price)
    FROM shop_order_items LEFT JOIN ({get_sql_definition("dim_product")}) USING (product_id)
    GROUP BY 1
"""


@pytest.fixture(params=["large_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_customers_are_within_tolerance_for_all_groupings(
    spark, folder
):
    exact = to_sorted_tuples(query_rows(folder, EXACT_CUSTOMERS_SQL))
    estimates = rows(queries.approx_distinct_customers(spark, folder))
    assert estimates == [
        (*group, pytest.approx(customers, rel=0.05, abs=2))
        for *group, customers in exact
    ]


def test_price_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    prices = dict(query_rows(folder, SORTED_PRICES_SQL))
    estimates = rows(queries.approx_price_quantiles(spark, folder))
    assert len(estimates) == len(prices) * len(sketches.PRICE_PERCENTILES)
    for category, percentile, count, price in estimates:
        lower_rank = bisect_left(prices[category], price)
        upper_rank = bisect_right(prices[category], price)
        tolerance = count / sketches.QUANTILE_ACCURACY + 1
        assert count == len(prices[category])
        assert lower_rank < upper_rank
        assert (
            lower_rank - tolerance <= count * percentile / 100 <= upper_rank + tolerance
        )


def test_frequent_keys_include_all_heavy_hitters_and_exclude_rare_keys(spark, folder):
    items = pq.read_table(f"{folder}/bronze_order_items.parquet")
    columns = ("product_id", "seller_id")
    exact = Counter(
        (column, value)
        for column in columns
        for value in items[column].drop_null().to_pylist()
    )
    estimates = rows(queries.approx_frequent_keys(spark, folder))
    assert {row[:2] for row in estimates} >= {
        key for key, count in exact.items() if count >= 0.002 * len(items)
    }
    for column, value, estimate, total in estimates:
        assert total == len(items)
        assert exact[column, value] >= 0.001 * total
        assert abs(estimate - exact[column, value]) <= 0.001 * total


def test_frequent_key_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    keys = spark.range(500_000, numPartitions=4).selectExpr(
        "if(id % 500 = 0, 'frequent', string(id)) AS key"
    )
    assert rows(sketches.estimate_frequent_values(keys, ["key"])) == [
        ("key", "frequent", pytest.approx(1000, abs=150), 500_000)
    ]

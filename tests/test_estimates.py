"""Tests that sketch-based estimates stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support.comparing import run_reference_sql, collect_dicts
from tests.support.rows import make_sale, write_tables
from tillhouse.analyses import jobs
from tillhouse.analyses.estimates import QUANTILES
from tillhouse.quality.jobs import staging_column_profile


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory):
    """Write input tables whose cardinality is too high for the sketches to be exact."""
    rng = random.Random(0)
    rows = [
        make_sale(
            sale_date=f"{rng.randint(1, 2)}/1/2021",
            sale_customer_id=rng.randrange(10**6),
            sale_product_id=(
                rng.randrange(10**6) if i % 3 else int(rng.paretovariate(0.4))
            ),
            sale_total_price=round(rng.lognormvariate(3, 1) - 5, 2),
        )
        for i in range(45_000)
    ]
    return write_tables(tmp_path_factory.mktemp("varied"), rows, pieces=3)


@pytest.fixture(params=["odd_dir", "sample_dir", "varied_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates_within_tolerance(
    result_df, estimate_col: str, exact_rows: list[dict], exact_col: str
) -> None:
    """Assert that estimates are within 5% or 2 of the exact values and all other columns match."""

    def index_by_other_columns(rows: list[dict], value_col: str) -> dict:
        return {
            frozenset((row | {value_col: 0}).items()) - {(value_col, 0)}: row[value_col]
            for row in rows
        }

    estimates = index_by_other_columns(collect_dicts(result_df), estimate_col)
    exact_values = index_by_other_columns(exact_rows, exact_col)
    assert estimates == {
        key: pytest.approx(n, rel=0.05, abs=2) for key, n in exact_values.items()
    }


def test_distinct_customers(spark, data_dir):
    exact_rows = run_reference_sql("exact_distinct_customers", data_dir)
    result_df = jobs.approx_distinct_customers(spark, data_dir)
    assert_estimates_within_tolerance(
        result_df, "customer_estimate", exact_rows, "customers"
    )


def test_column_profile(spark, data_dir):
    exact_rows = run_reference_sql("exact_column_profile", data_dir)
    result_df = staging_column_profile(spark, data_dir)
    assert_estimates_within_tolerance(
        result_df, "distinct_estimate", exact_rows, "distinct_values"
    )


def test_order_value_quantiles(spark, data_dir):
    totals = defaultdict(list)
    for row in run_reference_sql("sales", data_dir):
        for month in (row["month"], 0) if row["total"] is not None else ():
            totals[row["year"], month].append(float(row["total"]))

    result = collect_dicts(jobs.approx_order_value_quantiles(spark, data_dir))
    assert sorted((row["year"], row["month"]) for row in result) == sorted(totals)
    for row in result:
        values = sorted(totals[row["year"], row["month"]])
        assert row["priced_orders"] == len(values)
        for name, quantile in QUANTILES.items():
            assert row[name] in values
            assert bisect_left(values, row[name]) / len(values) <= quantile + 0.002
            assert bisect_right(values, row[name]) / len(values) >= quantile - 0.002


def test_heavy_hitter_products(spark, data_dir):
    known_product_sales = [
        row for row in run_reference_sql("sales", data_dir) if row["product_id"]
    ]
    product_counts = Counter(
        (row["year"], row["product_id"]) for row in known_product_sales
    )
    yearly_counts = Counter(row["year"] for row in known_product_sales)

    result = collect_dicts(jobs.approx_heavy_products(spark, data_dir))
    heavy_hitters = {
        key
        for key, count in product_counts.items()
        if count >= 0.005 * yearly_counts[key[0]]
    }
    assert heavy_hitters <= {(row["year"], row["product_id"]) for row in result}
    for row in result:
        count, error_bound = (
            product_counts[row["year"], row["product_id"]],
            0.0025 * row["year_sales"],
        )
        assert row["year_sales"] == yearly_counts[row["year"]]
        assert abs(row["sales_estimate"] - count) <= error_bound <= count

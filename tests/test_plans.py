"""Regression tests for the physical plan optimizations that keep jobs efficient at scale."""

import re

import pytest

from tests.support.comparing import physical_plan
from tillhouse.jobs import JOBS
from tillhouse.plans.entities import PRODUCT
from tillhouse.plans.model import StoredModel


@pytest.fixture(scope="module")
def plan_of(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.debug.maxToStringFields", "100")
    return lambda name: physical_plan(JOBS[name](session, odd_dir))


def scanned_columns(plan: str) -> list[set[str]]:
    """Return the columns read by each Parquet scan in the plan."""
    column_lists = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in column_lists]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("revenue_mom", {"sale_date", "sale_total_price"}),
        ("revenue_yoy", {"sale_date", "sale_total_price"}),
        ("approx_heavy_products", {"sale_date", "sale_product_id"}),
        ("customer_purchase_gaps", {"sale_date", "sale_customer_id"}),
        (
            "store_rolling_revenue",
            {"sale_date", "sale_total_price", "store_name", "store_city"},
        ),
    ],
)
def test_staging_is_scanned_once_with_column_pruning(plan_of, name, columns):
    assert scanned_columns(plan_of(name)) == [columns]


def test_source_row_counts_reads_no_columns(plan_of):
    assert scanned_columns(plan_of("source_row_counts")) == [set(), set()]


@pytest.mark.parametrize(
    "name", ["revenue_yoy", "highest_rated", "total_price_mismatches"]
)
def test_dates_are_parsed_once(plan_of, name):
    assert len(re.findall(r"RLIKE\(sale_date", plan_of(name))) == 1


def test_top_customers_filters_to_top_n_before_deduplication(plan_of):
    plan = plan_of("top_customers")
    dedup_subplan = plan[plan.index("1, Partial") :]
    assert re.search(r"Filter .*customer_id#\d+ IN", dedup_subplan)


def test_totals_from_stored_fact_table_need_no_join(odd_warehouse):
    plan = physical_plan(StoredModel(odd_warehouse.read).totals(PRODUCT))
    assert scanned_columns(plan) == [{"product_id", "quantity", "total_price"}]

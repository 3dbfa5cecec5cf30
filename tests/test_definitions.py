"""Tests that every job with an exact expected result matches its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support.comparing import assert_same_rows, run_reference_sql, collect_dicts
from tests.support.rows import make_sale
from tillhouse import definitions
from tillhouse.analyses import breakdowns, customers, leaders, periods, products
from tillhouse.jobs import JOBS
from tillhouse.learning import regressions
from tillhouse.plans import tables
from tillhouse.plans.model import StoredModel

INPUT_FIXTURES = ("odd_dir", "sample_dir", "empty_dir")
JOBS_WITH_SQL_DEFINITIONS = [name for name in JOBS if definitions.exists(name)]
COLUMNS_FILE = Path(__file__).parent / "support" / "job_columns.txt"
DECLARED_COLUMNS = dict(
    line.split(": ") for line in COLUMNS_FILE.read_text("utf-8").splitlines()
)
ANALYSES = {
    name: getattr(module, name)
    for module in (breakdowns, customers, leaders, periods, products, regressions)
    for name in JOBS_WITH_SQL_DEFINITIONS
    if hasattr(module, name)
}


@pytest.fixture(scope="module")
def job_results(request, spark):
    """Run the selected jobs concurrently, since one job on small inputs leaves most cores idle."""

    def run_job(name: str, data_dir: str) -> tuple[list, list[dict]]:
        result_df = JOBS[name](spark, data_dir)
        return result_df.dtypes, collect_dicts(result_df)

    selected_tests = (
        item for item in request.session.items if "job_results" in item.fixturenames
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, data_fixture): pool.submit(
            run_job, name, request.getfixturevalue(data_fixture)
        )
        for name, data_fixture in dict.fromkeys(cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_output_matches_declared_schema(job_results, name, data):
    dtypes, _ = job_results[name, data].result()
    assert ", ".join(map(" ".join, dtypes)) == DECLARED_COLUMNS[name]


@pytest.mark.parametrize(
    "table", [*tables.DIMENSIONS, *tables.REPORTS], ids=lambda t: t.name
)
def test_full_build_without_broadcasts_matches_reference_sql(
    odd_warehouse, odd_dir, table
):
    assert_same_rows(odd_warehouse.read(table), run_reference_sql(table.name, odd_dir))


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_of_stored_star_schema_matches_reference_sql(
    odd_warehouse, odd_dir, name
):
    assert_same_rows(
        ANALYSES[name](StoredModel(odd_warehouse.read)),
        run_reference_sql(name, odd_dir),
    )


@pytest.mark.parametrize(
    "name",
    [
        "customer_rfm_scores",
        "mart_sales_by_supplier",
        "product_returns",
        "revenue_bridge",
        "revenue_mom",
        "total_price_mismatches",
    ],
)
def test_boundary_values_do_not_overflow(spark, tables_of, name):
    amounts = ["999999999999.999999"] * 3 + ["-999999999999.999999", "0.000001"]
    rows = [
        make_sale(
            sale_date=sale_date,
            sale_customer_id=int_value,
            sale_product_id=int_value,
            sale_quantity=int_value,
            product_price=amount,
            sale_total_price=amount,
        )
        for sale_date in ("1/1/0001", "12/31/9998", "11/30/9999", "12/31/9999")
        for int_value in (-(2**31), 2**31 - 1)
        for amount in amounts
    ]
    data_dir = tables_of(rows)
    assert_same_rows(JOBS[name](spark, data_dir), run_reference_sql(name, data_dir))

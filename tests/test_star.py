"""Test the business rules of the star schema and reports on small hand-written datasets."""

import pytest

from tests.support.comparing import (
    assert_same_rows,
    run_reference_sql,
    read_in_file_order,
    nulls_last,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.rows import make_sale
from tillhouse.plans import jobs, tables
from tillhouse.sources.tables import read_staging_table


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir", "empty_dir"])
@pytest.mark.parametrize("job", [jobs.typed_source, jobs.fact_sales])
def test_rows_are_numbered_without_gaps_in_id_order(request, spark, job, data):
    data_dir = request.getfixturevalue(data)
    stored_df = job(spark, data_dir)
    row_number_col = stored_df.columns[0]
    assert_same_rows(
        stored_df.drop(row_number_col),
        run_reference_sql(f"unnumbered_{job.__name__}", data_dir),
    )
    rows = read_in_file_order(stored_df)
    assert [row[row_number_col] for row in rows] == list(range(1, len(rows) + 1))
    ids = nulls_last(row["id"] for row in rows)
    assert ids == sorted(ids)


def test_row_numbers_are_independent_of_input_layout(
    spark, odd_dir, odd_warehouse, tables_of
):
    rows_a, rows_b = (
        collect_dicts(read_staging_table(spark, odd_dir, source))[::-1]
        for source in "ab"
    )
    reordered_dir = tables_of(rows_a, rows_b, pieces=5)
    assert_same_rows(
        jobs.typed_source(spark, reordered_dir), odd_warehouse.read(tables.TYPED_SOURCE)
    )
    assert_same_rows(
        jobs.fact_sales(spark, reordered_dir), odd_warehouse.read(tables.FACT_SALES)
    )


@pytest.mark.parametrize("table", tables.DERIVED_TABLES, ids=lambda table: table.name)
def test_tables_are_stored_in_key_or_rank_order(odd_warehouse, table):
    stored_df = odd_warehouse.read(table)
    if table == tables.SALES_BY_TIME:
        sort_cols = ["year", "month"]
    else:
        sort_cols = [stored_df.columns[-1 if table in tables.REPORTS else 0]]
    keys = [[row[name] for name in sort_cols] for row in read_in_file_order(stored_df)]
    assert len(keys) > 1
    assert keys == sorted(keys)


def test_deduplication_keeps_lowest_id_and_breaks_ties_by_raw_text(spark, tables_of):
    rows = [
        make_sale(sale_customer_id=1, id=None, customer_age=20),
        make_sale(
            sale_customer_id=" +01", id=5, customer_age=None, sale_date="undated"
        ),
        make_sale(sale_customer_id=2, id=5, customer_age=9),
        make_sale(sale_customer_id=2, id=5, customer_age=10),
        make_sale(sale_customer_id=2, id=5, customer_age=None),
        make_sale(sale_customer_id="junk", id=1),
    ]
    customers_df = jobs.dim_customer(spark, tables_of(rows))
    assert collect_sorted_tuples(customers_df, "customer_id", "age") == [
        (1, None),
        (2, 10),
    ]


def test_null_and_empty_city_map_to_same_store(spark, tables_of):
    rows_a = [
        make_sale(store_name="b", store_city=None),
        make_sale(store_name=None),
        make_sale(store_name="B"),
    ]
    rows_b = [make_sale(store_name="b", store_city=""), make_sale(store_name="")]
    stores_df = jobs.dim_store(spark, tables_of(rows_a, rows_b))
    assert collect_sorted_tuples(stores_df, "store_id", "name", "city") == [
        (1, "B", "store city"),
        (2, "b", ""),
    ]


def test_fact_table_preserves_unknown_members_and_source_totals(spark, tables_of):
    rows = [
        make_sale(
            id=1,
            sale_product_id="",
            store_name=None,
            sale_quantity=3,
            sale_total_price=1,
        ),
        make_sale(id=2, sale_date="2/30/2022"),
        make_sale(id=3, sale_total_price="n/a"),
    ]
    fact_df = jobs.fact_sales(spark, tables_of(rows))
    actual = collect_sorted_tuples(
        fact_df, "sale_id", "product_id", "store_id", "total_price"
    )
    assert actual == [(1, 0, None, 1), (2, 1, 1, None)]


def test_ranks_use_unrounded_revenue_and_half_cents_round_away_from_zero(
    spark, tables_of
):
    totals = {
        1: ["5.00", "5.01"],
        2: ["10.01"],
        3: ["10.011"],
        4: ["-5.00", "-5.01"],
        5: [None],
    }
    rows = [
        make_sale(sale_customer_id=key, sale_total_price=x)
        for key in totals
        for x in totals[key]
    ]
    report_df = jobs.mart_sales_by_customer(spark, tables_of(rows))
    assert collect_sorted_tuples(
        report_df, "customer_id", "total_revenue", "avg_basket", "revenue_rank"
    ) == [
        (1, 10.01, 5.01, 2),
        (2, 10.01, 10.01, 2),
        (3, 10.01, 10.01, 1),
        (4, -10.01, -5.01, 4),
        (5, None, None, 5),
    ]


def test_null_empty_and_literal_unknown_countries_are_grouped_separately(
    spark, tables_of
):
    countries = [None, None, "", "Unknown"]
    rows = [
        make_sale(sale_customer_id=key, customer_country=c)
        for key, c in enumerate(countries, 1)
    ]
    report_df = jobs.mart_customers_by_country(spark, tables_of(rows))
    assert collect_sorted_tuples(report_df, "country", "customer_count") == [
        ("", 1),
        ("Unknown", 1),
        ("Unknown", 2),
    ]


def test_supplier_report_uses_first_product_row_and_sales_weighted_price(
    spark, tables_of
):
    rows = [
        make_sale(id=1, sale_product_id=1, product_price=10, supplier_name="First"),
        *[make_sale(id=2, sale_product_id=1, product_price=99, supplier_name="Later")]
        * 2,
        make_sale(id=3, sale_product_id=2, product_price=30, supplier_name="First"),
        make_sale(id=4, sale_product_id=3, product_price=None, supplier_name="First"),
    ]
    report_df = jobs.mart_sales_by_supplier(spark, tables_of(rows))
    actual = collect_sorted_tuples(
        report_df, "supplier_name", "total_revenue", "avg_item_price", "product_count"
    )
    assert actual == [("First", 25, 15, 3)]

"""Tests for the sales analyses on small inputs with hand-computed expected results."""

from tests.support.comparing import collect_sorted_tuples
from tests.support.rows import make_sale
from tillhouse.analyses import jobs


def sold(year: int, product_id: int, category: str, *totals) -> list[dict]:
    common_fields = {
        "sale_date": f"6/1/{year}",
        "sale_product_id": product_id,
        "product_category": category,
    }
    return [make_sale(**common_fields, sale_total_price=total) for total in totals]


def test_revenue_bridge_includes_launched_and_discontinued_categories(spark, tables_of):
    rows = sold(2021, 1, "Gone", 700) + sold(2022, 2, "New", 900)
    rows += sold(2021, 3, "Steady", *[0.335] * 1000) + sold(
        2022, 3, "Steady", *[0.335] * 2001
    )
    rows += sold(2021, 4, "Mixed", 10, 20) + sold(2022, 4, "Mixed", 20, 20, 20)
    rows += (
        sold(2021, 5, "Mixed", 7)
        + sold(2022, 6, "Mixed", 2)
        + sold(2023, 0, "Unknown", 5)
    )
    assert collect_sorted_tuples(jobs.revenue_bridge(spark, tables_of(rows))) == [
        (2022, "Gone", 700, 0, -700, 0, 0, 0),
        (2022, "Mixed", 37, 2, -7, 15, 15, 62),
        (2022, "New", 0, 900, 0, 0, 0, 900),
        (2022, "Steady", 335, 0, 0, 335.335, 0, 670.335),
    ]


def test_like_for_like_sales_exclude_opened_and_closed_stores(spark, tables_of):
    store_revenues = [
        ("Kept", 2021, 100),
        ("Kept", 2022, 125),
        ("Shut", 2021, 50),
        ("New", 2022, 900),
    ]
    rows = [
        make_sale(store_name=name, sale_date=f"3/9/{year}", sale_total_price=total)
        for name, year, total in store_revenues
    ]
    result_df = jobs.like_for_like_sales(spark, tables_of(rows))
    assert collect_sorted_tuples(result_df) == [(2022, 3, 1, 125, 100, 0.25)]


def test_product_returns_include_every_product_sold(spark, tables_of):
    transactions = [(1, 5, 50), (1, 3, 30), (1, -2, -20), (2, 4, 8), (3, -1, -6)]
    rows = [
        make_sale(
            sale_product_id=product_id, sale_quantity=units, sale_total_price=total
        )
        for product_id, units, total in transactions
    ]
    returns_df = jobs.product_returns(spark, tables_of(rows)).drop(
        "product_name", "rating"
    )
    assert collect_sorted_tuples(returns_df) == [
        (1, 8, 2, 20, 0.25),
        (2, 4, 0, 0, 0),
        (3, 0, 1, 6, None),
    ]

"""Tests for market basket analysis: shuffle count and correctness across basket sizes."""

import pytest

from tests.support.comparing import (
    assert_same_rows,
    run_reference_sql,
    final_plan,
    shuffle_keys,
    collect_sorted_tuples,
)
from tests.support.rows import make_sale
from tillhouse.analyses.jobs import products_bought_together
from tillhouse.operators.cooccurrence import BLOCK_SIZE, SMALL_GROUP_SIZE


def make_basket(customer_id, products, **overrides) -> list[dict]:
    return [
        make_sale(sale_customer_id=customer_id, sale_product_id=product_id, **overrides)
        for product_id in products
    ]


def test_small_baskets_are_shuffled_once(shuffling_spark, tables_of, monkeypatch):
    dataframe_cls = type(shuffling_spark.range(0))
    shuffles = []

    def checkpoint_spy(df, original_checkpoint=dataframe_cls.checkpoint):
        shuffles.extend(shuffle_keys(final_plan(df)))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    rows = [
        row for customer_id in (1, 2, 3) for row in make_basket(customer_id, [5, 6])
    ]
    pairs_df = products_bought_together(shuffling_spark, tables_of(rows))
    assert collect_sorted_tuples(pairs_df) == [(5, 6, 3, 1, 1, 1)]
    assert sum("store_name" in key for key in shuffles) == 1


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_matches_reference_sql_across_basket_sizes(request, tables_of, session):
    sizes = [
        1,
        2,
        2,
        SMALL_GROUP_SIZE,
        SMALL_GROUP_SIZE + 1,
        BLOCK_SIZE,
        BLOCK_SIZE + 1,
        *[BLOCK_SIZE + 9] * 3,
    ]
    rows = [
        row
        for customer_id, size in enumerate(sizes, 1)
        for row in make_basket(customer_id, range(1, size + 1))
    ]
    rows += (
        make_basket(20, [1] * 3 * BLOCK_SIZE + [2])
        + make_basket(21, [1, 900])
        + make_basket(22, [1, 900])
    )
    data_dir = tables_of(rows, rows[:9], pieces=3)
    pairs_df = products_bought_together(request.getfixturevalue(session), data_dir)
    assert_same_rows(pairs_df, run_reference_sql("products_bought_together", data_dir))


def test_ignores_duplicates_and_sales_without_basket_key(spark, tables_of):
    rows = (
        make_basket(1, [5, 6, 6])
        + make_basket(2, [5, 6, None, "n/a"])
        + make_basket(4, [5])
    )
    rows += make_basket(3, [5], store_city=None) + make_basket(3, [6], store_city="")
    rows += (
        make_basket(None, [5, 6])
        + make_basket(5, [5, 6], sale_date=None)
        + make_basket(6, [None])
    )
    rows += make_basket(7, [5, 6], store_name=None) + make_basket(
        8, [5, 6], store_name=""
    )
    pairs_df = products_bought_together(spark, tables_of(rows * 2))
    assert collect_sorted_tuples(pairs_df) == [(5, 6, 3, 0.75, 1, 1)]

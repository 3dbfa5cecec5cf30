"""Test the shuffles and counts of the key-to-attribute functional dependency profile."""

from tests.support.comparing import (
    assert_same_rows,
    run_reference_sql,
    final_plan,
    shuffle_keys,
    collect_sorted_tuples,
)
from tests.support.rows import make_sale
from tillhouse.quality import profiles
from tillhouse.quality.jobs import key_dependency_profile


def customer_shuffle_keys(profile_df) -> list[set[str]]:
    return [key for key in shuffle_keys(final_plan(profile_df)) if "customer_id" in key]


def test_unskewed_data_is_shuffled_by_key_only(spark, tables_of):
    rows = [
        make_sale(sale_customer_id=n // 2, customer_last_name=n) for n in range(4_000)
    ]
    shuffles = customer_shuffle_keys(key_dependency_profile(spark, tables_of(rows)))
    assert shuffles and all(key == {"customer_id"} for key in shuffles)


def test_hot_key_is_distributed_and_counted_once(spark, tables_of):
    rows = [
        make_sale(
            sale_customer_id=n // 4 if n % 3 else 7,
            customer_last_name=n,
            customer_age=n % 11,
        )
        for n in range(4_000)
    ]
    data_dir = tables_of(rows, rows[:500])
    profile_df = key_dependency_profile(spark, data_dir)
    assert {"customer_id", "detail", "value"} in customer_shuffle_keys(profile_df)
    assert_same_rows(profile_df, run_reference_sql("key_dependency_profile", data_dir))


def test_varying_numeric_attributes_do_not_duplicate_text_attributes(
    spark, tables_of, monkeypatch
):
    scratch_dfs = []

    def scratch_table_spy(df, original_scratch_table=profiles.scratch_table):
        scratch_dfs.append(df)
        return original_scratch_table(df)

    monkeypatch.setattr(profiles, "scratch_table", scratch_table_spy)
    data_dir = tables_of(
        [make_sale(product_price=n % 7, product_reviews=n) for n in range(100)]
    )
    profile_df = key_dependency_profile(spark, data_dir)
    assert [
        df.count() for df in scratch_dfs if "product_description" in df.columns
    ] == [1]
    assert_same_rows(profile_df, run_reference_sql("key_dependency_profile", data_dir))


def test_counts_duplicates_and_ignores_blanks_and_unknown_keys(spark, tables_of):
    product_prices = [
        (1, "5"),
        (1, "5"),
        (" 1", "5"),
        (1, "5.0"),
        (1, "6"),
        (1, None),
        (1, ""),
    ]
    product_prices += [(2, "7"), (2, "7"), (3, None), (None, "8"), ("n/a", "9")]
    rows = [
        make_sale(sale_product_id=key, product_price=price)
        for key, price in product_prices
    ]
    rows += [make_sale(product_price="5", product_color="red", product_rating=1)]
    store_phones = [
        ("S", None, "1"),
        ("S", "", "2"),
        ("S", "", "2"),
        ("", "", "3"),
        (None, None, "4"),
    ]
    rows += [
        make_sale(
            sale_product_id=0, store_name=name, store_city=city, store_phone=phone
        )
        for name, city, phone in store_phones
    ]
    metrics = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(key_dependency_profile(spark, tables_of(rows)))
    }
    assert len(metrics) == 40
    assert metrics["product", "product_price"] == (2, 1, 2)
    assert metrics["product", "product_color"] == (3, 1, 1)
    assert metrics["store", "store_phone"] == (2, 1, 1)

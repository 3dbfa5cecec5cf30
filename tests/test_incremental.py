"""Test that incremental updates are idempotent and independent of how the feed is batched."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support.comparing import (
    assert_same_rows,
    run_reference_sql,
    final_plan,
    physical_plan,
    shuffle_keys,
    collect_sorted_tuples,
)
from tests.support.rows import (
    BASE_TIMESTAMP,
    make_df,
    make_message,
    make_sale,
    write_rows,
)
from tillhouse.incremental import customers, jobs, periods, prices, products, star
from tillhouse.plans import tables
from tillhouse.plans.rebuild import rebuild_reports, rebuild_tables
from tillhouse.schema import FEED_SCHEMA
from tillhouse.sources.tables import read_feed, read_positioned, read_all_staging

UPDATES = {
    "merge_dim_customer": (
        customers.store_customers,
        customers.merge_customers,
        customers.current_customers,
    ),
    "upsert_dim_product": (
        products.store_products,
        products.upsert_products,
        products.current_products,
    ),
    "refresh_time_mart_late_rows": (
        periods.store_time_report,
        periods.add_late_sales,
        periods.current_time_report,
    ),
    "product_price_history": (
        prices.store_price_history,
        prices.merge_prices,
        lambda warehouse: warehouse.read(prices.PRICE_HISTORY),
    ),
}


def overlapping_batches(feed_df) -> list:
    bucket = F.pmod("message_id", F.lit(3))
    return [feed_df.where(bucket != 0), feed_df.where(bucket != 2)]


def published_parts(warehouse) -> dict:
    return {
        table: [part.folder for part in warehouse.parts(table)]
        for table in warehouse.tables()
    }


@pytest.mark.parametrize("name", UPDATES)
def test_updates_are_idempotent_and_independent_of_batching(
    spark, warehouse, odd_dir, name
):
    initialize, apply_batch, read_current = UPDATES[name]
    feed_df = read_feed(spark, odd_dir)
    initialize(warehouse, read_all_staging(spark, odd_dir))
    for batch_df in overlapping_batches(feed_df):
        apply_batch(warehouse, batch_df)
    parts_before_replay = published_parts(warehouse)
    apply_batch(warehouse, feed_df)
    assert published_parts(warehouse) == parts_before_replay
    assert_same_rows(read_current(warehouse), run_reference_sql(name, odd_dir))


def test_star_schema_updates_are_append_only(spark, warehouse, odd_dir):
    feed_df = read_feed(spark, odd_dir)
    rebuild_tables(warehouse, read_positioned(spark, odd_dir), *tables.STAR)
    initial_parts = published_parts(warehouse)
    for batch_df in overlapping_batches(feed_df):
        star.append_sales(warehouse, batch_df)
    updated_parts = published_parts(warehouse)
    assert all(
        updated_parts[table][:1] == initial_parts[table] != updated_parts[table]
        for table in tables.STAR
    )

    for apply_batch in (star.append_sales, star.add_stores):
        apply_batch(warehouse, feed_df)
    assert published_parts(warehouse) == updated_parts

    rebuild_reports(warehouse)
    for report in (tables.SALES_BY_CUSTOMER, tables.SALES_BY_PRODUCT):
        report_df = warehouse.read(report)
        columns = (report_df.columns[0], "total_revenue", "revenue_rank")
        expected = run_reference_sql(report.name, odd_dir, staged="staged_and_messages")
        assert_same_rows(
            report_df.select(*columns),
            [{c: row[c] for c in columns} for row in expected],
        )


def test_subsequent_run_reads_only_the_feed(spark, warehouse, tables_of, tmp_path):
    initial_dir = tables_of(
        [make_sale(store_name="M")], feed=[make_message(1, store_name="Z")]
    )
    jobs.extend_store_keys(spark, initial_dir, warehouse.root.path)
    write_rows(
        tmp_path / "sale_feed.parquet", [make_message(2, store_name="A")], FEED_SCHEMA
    )
    stores_df = jobs.extend_store_keys(spark, str(tmp_path), warehouse.root.path)
    assert collect_sorted_tuples(stores_df, "store_id", "name") == [
        (1, "M"),
        (2, "Z"),
        (3, "A"),
    ]


def test_late_sale_rewrites_only_its_month_and_year(spark, warehouse, tables_of):
    staging_rows = [
        make_sale(sale_date=day) for day in ("1/1/2021", "2/1/2021", "2/1/2022")
    ]
    data_dir = tables_of(staging_rows, feed=[make_message(1, sale_date="2/9/2021")])
    jobs.refresh_time_mart_late_rows(spark, data_dir, warehouse.root.path)
    rewritten_df = warehouse.read_added(periods.TIME_REPORT)
    assert collect_sorted_tuples(rewritten_df, "year", "month", "total_orders") == [
        (2021, 0, 3),
        (2021, 2, 2),
    ]


def test_product_upsert_takes_latest_valid_value_per_column(spark, tables_of):
    later_timestamp = BASE_TIMESTAMP + timedelta(hours=1)
    feed = [
        make_message(
            9, BASE_TIMESTAMP, product_price=6, product_rating=2, product_reviews=None
        ),
        make_message(
            1,
            later_timestamp,
            product_price=7,
            product_rating="n/a",
            product_reviews=None,
        ),
    ]
    products_df = jobs.upsert_dim_product(
        spark, tables_of([make_sale(product_reviews=10)], feed=feed)
    )
    assert collect_sorted_tuples(products_df) == [(1, 7, 2, 10, 1, "updated")]


def test_late_sales_can_merge_adjacent_price_versions(spark, tables_of):
    price_by_date = {"1/1/2021": 5, "1/2/2021": 6, "1/3/2021": "5.0"}
    staging_rows = [
        make_sale(sale_date=day, product_price=price)
        for day, price in price_by_date.items()
    ]
    feed = [make_message(1, sale_date="1/2/2021", product_price=5)]
    history_df = jobs.product_price_history(spark, tables_of(staging_rows, feed=feed))
    assert collect_sorted_tuples(history_df) == [(1, 1, 5, date(2021, 1, 1), None)]


def price_version_shuffle_keys(spark, product_ids) -> list[set[str]]:
    rows = [(key, date(2021, 1, 1 + n % 5), n, 1) for n, key in enumerate(product_ids)]
    votes_df = make_df(
        spark, rows, "product_id int, sale_date date, price int, votes long"
    )
    return shuffle_keys(final_plan(prices.build_price_versions(votes_df)))


def test_price_versions_use_one_shuffle_without_skew(spark):
    assert price_version_shuffle_keys(spark, [n // 2 for n in range(4_000)]) == [
        {"product_id"}
    ]


def test_hot_product_votes_are_aggregated_across_tasks(spark):
    shuffles = price_version_shuffle_keys(
        spark, [n if n % 3 else 7 for n in range(4_000)]
    )
    assert {"product_id", "sale_date", "price"} in shuffles


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_price_history_matches_reference_on_skewed_data(request, tables_of, session):
    def make_price_fields(n: int) -> dict:
        day = f"1/{1 + n % 5}/2021"
        product_id = n % 400 if n % 3 else 7
        return {
            "sale_product_id": product_id,
            "sale_date": day,
            "product_price": n * n % 499,
        }

    feed = [make_message(n, **make_price_fields(n)) for n in range(2_500, 4_000)]
    data_dir = tables_of(
        [make_sale(**make_price_fields(n)) for n in range(3_000)],
        feed=feed + feed[:200],
    )
    history_df = jobs.product_price_history(request.getfixturevalue(session), data_dir)
    assert_same_rows(history_df, run_reference_sql("product_price_history", data_dir))


def test_price_votes_count_duplicate_sales_but_not_redelivered_or_invalid_rows(
    spark, tables_of
):
    day1 = {"sale_date": "1/1/2021"}
    day2 = {"sale_date": "1/2/2021"}
    staging_rows = [
        make_sale(**day1, product_price=price)
        for price in (6, 6, 5, None, None, None, "n/a")
    ]
    staging_rows += [
        make_sale(**day2, product_price=7),
        make_sale(sale_date=None),
        make_sale(sale_product_id=None),
    ]
    feed = [make_message(1, **day2, product_price=8)] * 2 + [
        make_message(2, product_price="")
    ]
    assert collect_sorted_tuples(
        jobs.product_price_history(spark, tables_of(staging_rows, feed=feed))
    ) == [
        (1, 1, 6, date(2021, 1, 1), date(2021, 1, 2)),
        (1, 2, 7, date(2021, 1, 2), None),
    ]


def test_merge_prices_pushes_down_product_filter_to_votes_scan(
    spark, warehouse, tables_of, monkeypatch
):
    data_dir = tables_of([make_sale()], feed=[make_message(1, sale_product_id=7)])
    plans = {}
    prices.store_price_history(warehouse, read_all_staging(spark, data_dir))

    def write_spy(table, df, original_write=warehouse.write):
        plans[table] = physical_plan(df)
        return original_write(table, df)

    monkeypatch.setattr(warehouse, "write", write_spy)
    prices.merge_prices(warehouse, read_feed(spark, data_dir))
    assert "GreaterThanOrEqual(product_id,7)" in plans[prices.PRICE_HISTORY]

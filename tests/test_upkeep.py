"""Tests that the warehouse stays consistent after incremental loads, corrections and compaction."""

from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support.comparing import (
    assert_same_rows,
    read_in_file_order,
    physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.rows import (
    BASE_TIMESTAMP,
    make_csv_text,
    make_exports,
    make_message,
    make_sale,
)
from tillhouse.incremental import jobs, star
from tillhouse.operators import ordering
from tillhouse.plans import amendment, compaction, marts, staging, tables
from tillhouse.plans.jobs import build_marts, read_stored_reports, withdraw_resent_files
from tillhouse.plans.model import StoredModel
from tillhouse.sources.tables import FEED_BATCHES, read_feed


def list_releases(warehouse) -> list[str]:
    return (warehouse.root / "_releases").names()


def assert_reports_match_star_schema(warehouse) -> None:
    def assert_report_matches(table, rebuilt_df) -> None:
        assert_same_rows(warehouse.read(table), rebuilt_df)

    marts.build_all(StoredModel(warehouse.read), assert_report_matches)


def test_reports_refresh_incrementally_and_stay_valid_after_compaction(
    shuffling_spark, warehouse, odd_dir
):
    spark = shuffling_spark
    warehouse_dir = warehouse.root.path
    report_df = jobs.refresh_marts_from_feed(spark, odd_dir, warehouse_dir)
    assert_reports_match_star_schema(warehouse)
    orders_by_batch = collect_sorted_tuples(
        report_df.where("label = 'yearly'").groupBy("batch").sum("total_orders")
    )
    assert (
        orders_by_batch[0][1]
        < orders_by_batch[1][1]
        == warehouse.read(tables.FACT_SALES).count()
    )

    original_rows = {
        table: collect_dicts(warehouse.read(table)) for table in tables.STAR
    }
    assert (
        compaction.build_layout_report(warehouse).where("out_of_order_rows > 0").count()
        > 0
    )
    replaced_paths = compaction.compact_star(warehouse, file_bytes=8000)
    assert set(replaced_paths) <= set(warehouse.unused_paths())
    assert compaction.count_data_files(warehouse)["fact_sales"] > 1
    stats_by_table = {
        row["table_name"]: row
        for row in collect_dicts(compaction.build_layout_report(warehouse))
    }
    for table, rows in original_rows.items():
        key, stats = next(iter(rows[0])), stats_by_table[table.name]
        assert read_in_file_order(warehouse.read(table)) == sorted(
            rows, key=lambda row: row[key]
        )
        assert (stats["key_sum"], stats["out_of_order_rows"]) == (
            sum(row[key] for row in rows),
            0,
        )

    releases_after_compaction = list_releases(warehouse)
    jobs.refresh_marts_from_feed(spark, odd_dir, warehouse_dir)
    read_stored_reports(spark, "nowhere", warehouse_dir)
    assert list_releases(warehouse) == releases_after_compaction


def test_append_sales_is_incremental_and_publishes_nothing_on_failure(
    spark, warehouse, tables_of, monkeypatch
):
    first_batch = [
        make_message(1, sale_total_price=10),
        make_message(2, sale_date=None),
    ]
    second_batch = [
        make_message(message_id, sale_total_price=100) for message_id in (1, 2, 3)
    ]
    data_dir = tables_of([make_sale()], feed=first_batch, next_feed=second_batch)
    batches = [read_feed(spark, data_dir, batch) for batch in FEED_BATCHES]
    build_marts(spark, data_dir, warehouse.root.path)
    star.append_sales(warehouse, batches[0])
    old_releases = list_releases(warehouse)
    old_files = warehouse.read(tables.FACT_SALES).inputFiles()

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(amendment, "_written_reports", lambda *_: 1 / 0)
        star.append_sales(warehouse, batches[1])
    assert list_releases(warehouse) == old_releases

    def checked_write(table, df, original_write=warehouse.write):
        assert set(df.inputFiles()).isdisjoint(old_files)
        return original_write(table, df)

    monkeypatch.setattr(warehouse, "write", checked_write)
    star.append_sales(warehouse, batches[1])
    assert collect_sorted_tuples(
        warehouse.read(tables.SALES_BY_PRODUCT), "total_revenue"
    ) == [(115,)]


def test_live_table_updates_propagate_to_star_schema_and_reports(
    spark, warehouse, tables_of
):
    message = make_message(
        1, id=0, customer_country="Borsk", product_rating=2, sale_date="1/1/2022"
    )
    job_args = (spark, tables_of([make_sale()], feed=[message]), warehouse.root.path)
    build_marts(*job_args)

    jobs.merge_dim_customer(*job_args)
    for table in (tables.DIM_CUSTOMER, tables.CUSTOMERS_BY_COUNTRY):
        assert collect_sorted_tuples(warehouse.read(table), "country") == [("Borsk",)]
    jobs.upsert_dim_product(*job_args)
    for table in (tables.DIM_PRODUCT, tables.PRODUCT_QUALITY):
        assert collect_sorted_tuples(warehouse.read(table), "rating") == [(2,)]
    live_df = jobs.refresh_time_mart_late_rows(*job_args).drop("added_orders")
    assert_same_rows(warehouse.read(tables.SALES_BY_TIME), live_df)
    assert live_df.count() == 4


def test_resent_files_keep_only_sales_from_latest_version(spark, warehouse, tables_of):
    def make_export(source: str, product_id: int) -> tuple[str, str]:
        return source, make_csv_text(
            [make_sale(id=product_id, sale_product_id=product_id), make_sale(id=9)]
        )

    files = make_exports(
        make_export("a", 2),
        make_export("a", 3),
        make_export("a", 4),
        make_export("b", 5),
        ("a", "cut,"),
    )
    hour_offsets = (5, 1, None, 0, 9)
    for file, offset in zip(files, hour_offsets):
        received_at = (
            None if offset is None else BASE_TIMESTAMP + timedelta(hours=offset)
        )
        file |= {"file_name": "sales.csv", "received_at": received_at}
    job_args = (
        spark,
        tables_of(files=files, feed=[make_message(1)]),
        warehouse.root.path,
    )

    fact_summary_df = withdraw_resent_files(*job_args).where(
        "table_name = 'fact_sales'"
    )
    assert collect_sorted_tuples(fact_summary_df) == [
        ("star", "fact_sales", 8, 40, 4, 20, None)
    ]
    report_df = warehouse.read(tables.SALES_BY_PRODUCT)
    assert collect_sorted_tuples(report_df, "product_id", "total_revenue") == [
        (1, 10),
        (2, 5),
        (5, 5),
    ]
    loaded_files_df = warehouse.read(staging.LOADED_FILES["a"])
    assert collect_sorted_tuples(loaded_files_df, "file_id", "replaced_by") == [
        (1, None),
        (2, 1),
        (3, 1),
    ]
    assert warehouse.read(tables.DIM_PRODUCT).count() == 5

    releases_after_correction = list_releases(warehouse)
    assert withdraw_resent_files(*job_args).where("rows_before <> row_count").isEmpty()
    assert list_releases(warehouse) == releases_after_correction
    jobs.append_fact_sales(*job_args)
    assert collect_sorted_tuples(
        warehouse.read(tables.FACT_SALES).agg(F.count_distinct("sale_id"))
    ) == [(5,)]


@pytest.mark.parametrize("files", [1, 3])
def test_compaction_avoids_single_task_sort_for_large_files(
    spark, warehouse, monkeypatch, files
):
    monkeypatch.setattr(compaction, "STAR", [tables.FACT_SALES])
    monkeypatch.setattr(ordering, "MAX_VALUES_PER_RANGE", 1500)
    sales_df = spark.range(3000, numPartitions=4).selectExpr(
        "id * 7 % 3000 AS sale_id",
        "CAST(nullif(id % 5, 0) / 7 AS DECIMAL(18, 6)) AS total_price",
        "get(array('', ' Éa 🐟'), CAST(id % 3 AS INT)) AS note",
        "date_add(DATE '2020-01-01', CAST(id AS INT)) AS day",
    )
    stored_df = warehouse.replace(tables.FACT_SALES, sales_df)
    size_bytes = (warehouse.root / warehouse.parts(tables.FACT_SALES)[0].folder).size()
    monkeypatch.setattr(warehouse, "write", Mock(wraps=warehouse.write))

    compaction.compact_star(warehouse, file_bytes=size_bytes // files + 1)
    assert compaction.count_data_files(warehouse) == {"fact_sales": files}
    sorted_rows = sorted(collect_dicts(stored_df), key=lambda row: row["sale_id"])
    assert read_in_file_order(warehouse.read(tables.FACT_SALES)) == sorted_rows
    assert warehouse.read(tables.FACT_SALES).schema == stored_df.schema
    assert "Sort [sale_id" not in physical_plan(warehouse.write.call_args.args[1])


def test_layout_report_checks_sort_order_within_and_across_chunks(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(compaction, "STAR", [tables.FACT_SALES])
    monkeypatch.setattr(compaction, "with_next", Mock(wraps=compaction.with_next))
    two_partition_df = spark.range(250_000, numPartitions=2)
    sales_df = two_partition_df.selectExpr("id % 25000 AS sale_id", "2 AS total_price")
    warehouse.replace(tables.FACT_SALES, sales_df)

    report = collect_sorted_tuples(compaction.build_layout_report(warehouse))
    assert report == [("fact_sales", 250_000, 10 * sum(range(25_000)), 500_000, 9)]
    assert max(
        collect_sorted_tuples(compaction.with_next.call_args.args[0], "rows")
    ) == (50_000,)

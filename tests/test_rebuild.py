"""Test full rebuilds (failure, resume and replacement) and the integrity report on their output."""

import pytest
from pyspark.sql import functions as F

from tests.support.comparing import (
    assert_same_rows,
    run_reference_sql,
    collect_sorted_tuples,
)
from tests.support.rows import make_sale
from tillhouse.plans import marts, tables
from tillhouse.plans.rebuild import Rebuild, rebuild_tables
from tillhouse.quality.integrity import VIOLATION_CONDITION, build_integrity_report
from tillhouse.sources.tables import read_positioned
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.jobs import stream_csv_ingest


def test_failed_run_is_not_published_and_completes_on_resume(
    spark, warehouse, tables_of, odd_dir, odd_warehouse, monkeypatch
):
    Rebuild(warehouse).run(
        read_positioned(spark, tables_of([make_sale(sale_customer_id=777)]))
    )

    def failing_builder(model):
        return marts.sales_by_store(model).withColumn(
            "city", F.raise_error("disk on fire") + 1
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk on fire"):
        patch.setitem(marts.BUILDERS, tables.SALES_BY_STORE, failing_builder)
        Rebuild(warehouse).run(read_positioned(spark, odd_dir))
    assert collect_sorted_tuples(warehouse.read(tables.FACT_SALES), "customer_id") == [
        (777,)
    ]
    assert collect_sorted_tuples(
        warehouse.read(tables.SALES_BY_CUSTOMER), "customer_id"
    ) == [(777,)]

    resumed_run = Rebuild(Warehouse(spark, warehouse.root.path), resume=True)
    resumed_run.run(read_positioned(spark, odd_dir))
    rebuilt_tables = [
        table
        for table in tables.DERIVED_TABLES
        if resumed_run.attempt_that_built(table) == 2
    ]
    assert rebuilt_tables == [tables.SALES_BY_STORE]
    for table in tables.DERIVED_TABLES:
        assert_same_rows(warehouse.read(table), odd_warehouse.read(table))


def test_resume_rejects_different_input(spark, warehouse, tables_of):
    Rebuild(warehouse).build(
        read_positioned(spark, tables_of([make_sale()])), tables.DIM_SELLER
    )
    with pytest.raises(ValueError, match="other input"):
        Rebuild(warehouse, resume=True).run(
            read_positioned(spark, tables_of([make_sale(), make_sale()]))
        )


def test_resume_after_publish_starts_new_run(spark, warehouse, tables_of):
    rebuild_tables(
        warehouse, read_positioned(spark, tables_of([make_sale()])), tables.DIM_SELLER
    )
    next_run = Rebuild(warehouse, resume=True)
    assert (next_run.number, next_run.attempt) == (2, 1)


def test_run_without_keep_typed_drops_stale_typed_source(spark, warehouse, tables_of):
    rebuild_tables(
        warehouse, read_positioned(spark, tables_of([make_sale()])), tables.TYPED_SOURCE
    )
    Rebuild(warehouse).run(
        read_positioned(spark, tables_of([make_sale(), make_sale()])), keep_typed=False
    )
    assert set(warehouse.tables()) == {*tables.STAR, *tables.REPORTS}


def test_integrity_report_detects_orphans_duplicate_keys_and_gaps(
    warehouse, odd_warehouse
):
    star_dfs = {table: odd_warehouse.read(table) for table in tables.STAR}
    sellers_df = star_dfs[tables.DIM_SELLER]
    star_dfs[tables.DIM_SELLER] = sellers_df.union(sellers_df.where("seller_id = 1"))
    star_dfs[tables.DIM_DATE] = star_dfs[tables.DIM_DATE].where("date_id != 3")
    warehouse.publish(
        replace=[warehouse.write(table, df) for table, df in star_dfs.items()]
    )

    orphan_count = star_dfs[tables.FACT_SALES].where("date_id = 3").count()
    violations_df = build_integrity_report(warehouse).where(VIOLATION_CONDITION)
    assert collect_sorted_tuples(
        violations_df, "table_name", "orphan_rows", "repeated_keys", "missing_numbers"
    ) == [
        ("dim_date", orphan_count, 0, 1),
        ("dim_seller", 0, 1, 0),
    ]


def test_resumed_run_does_not_reuse_stale_reports(spark, warehouse, tables_of):
    Rebuild(warehouse).run(
        read_positioned(spark, tables_of([make_sale(sale_total_price=10)]))
    )
    Rebuild(warehouse).build_reports()
    changed_input = read_positioned(spark, tables_of([make_sale(sale_total_price=500)]))
    Rebuild(warehouse, resume=True).run(changed_input)
    assert collect_sorted_tuples(warehouse.read(tables.FACT_SALES), "total_price") == [
        (500,)
    ]
    for report in tables.REPORTS:
        assert set(collect_sorted_tuples(warehouse.read(report), "total_revenue")) == {
            (500,)
        }

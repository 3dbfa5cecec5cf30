"""Tests that streams process records exactly once across failures and restarts."""

import os
from datetime import datetime, timezone
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.comparing import (
    assert_same_rows,
    run_reference_sql,
    physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.rows import make_df, make_message, write_rows
from tillhouse.operators.lookup import Dimension
from tillhouse.schema import FEED_SCHEMA
from tillhouse.sources.tables import read_feed
from tillhouse.storage.scratch import scratch_table
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import exports, feed, jobs
from tillhouse.streaming.replay import read_parquet_stream
from tillhouse.streaming.sink import await_all


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes messages to the input directory and runs a query until idle."""
    input_dir = tmp_path / "inbox"

    def write_and_process(start_query, file_stem: str, messages: list[dict]):
        write_rows(input_dir / f"{file_stem}.parquet", messages, FEED_SCHEMA)
        query = start_query(
            warehouse, read_parquet_stream(spark, str(input_dir), FEED_SCHEMA)
        )
        await_all([query])
        return query

    return write_and_process


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_batch_is_counted_exactly_once_after_mid_batch_failure(
    spark, warehouse, odd_dir, deliver, monkeypatch, published
):
    messages = collect_dicts(read_feed(spark, odd_dir))
    deliver(feed.keep_feed_health, "first", messages[:100])
    original_add = warehouse.add

    def failing_add(*parts, marks):
        if published:
            original_add(*parts, marks=marks)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power"
    ):
        patch.setattr(warehouse, "add", failing_add)
        deliver(feed.keep_feed_health, "second", messages[100:200])
    deliver(feed.keep_feed_health, "third", messages[200:])
    expected = run_reference_sql("stream_hourly_feed_health", odd_dir)
    assert_same_rows(warehouse.read(feed.FEED_HEALTH), expected)


def test_replayed_batch_is_not_appended_twice(warehouse, deliver):
    deliver(feed.keep_typed_sales, "first", [make_message(1)])
    deliver(feed.keep_typed_sales, "second", [make_message(1), make_message(2)])
    checkpoint_dir = (
        Path(urlparse(warehouse.root.path).path) / "_streams" / feed.TYPED_SALES.name
    )
    for commit_file in (checkpoint_dir / "commits").glob("*1*"):
        commit_file.unlink()
    deliver(feed.keep_typed_sales, "third", [make_message(2), make_message(3)])
    assert collect_sorted_tuples(warehouse.read(feed.TYPED_SALES), "message_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_every_message_is_typed_or_quarantined_once_even_if_replayed(
    spark, warehouse, odd_dir
):
    for _ in range(2):
        typed_df = jobs.stream_typed_sales(spark, odd_dir, warehouse.root.path)
    quarantined_df = warehouse.read(feed.UNDATED_MESSAGES)
    messages_df = read_feed(spark, odd_dir).distinct()
    assert typed_df.count() + quarantined_df.count() == messages_df.count()
    assert_same_rows(
        quarantined_df.drop("reason"),
        messages_df.join(typed_df, "message_id", "left_anti"),
    )


def test_hourly_buckets_and_lateness_use_utc_regardless_of_session_timezone(
    spark, tables_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    sent_at = datetime(2024, 1, 8, 23, 45, tzinfo=timezone.utc)
    messages = [
        make_message(1, sent_at, sale_date="1/1/2024"),
        make_message(2, sent_at, sale_date="12/31/2023"),
    ]
    health_df = jobs.stream_hourly_feed_health(session, tables_of(feed=messages))
    assert collect_sorted_tuples(health_df, "hour_start", "late_messages") == [
        (datetime(2024, 1, 8, 23), 1)
    ]


def test_csv_ingest_records_rejected_files(spark, warehouse, odd_dir):
    jobs.stream_csv_ingest(spark, odd_dir, warehouse.root.path)
    expected = [
        row
        for row in run_reference_sql("validate_csv_files", odd_dir)
        if row["status"] != "ok"
    ]
    assert_same_rows(warehouse.read(exports.REJECTED_FILES).drop("file_name"), expected)


def test_burst_of_duplicates_is_deduplicated_before_shuffle(warehouse, deliver):
    query = deliver(
        feed.keep_typed_sales, "storm", [make_message(1)] * 30_000 + [make_message(2)]
    )
    (dedup_operator,) = query.recentProgress[0].stateOperators
    assert dedup_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert collect_sorted_tuples(warehouse.read(feed.TYPED_SALES), "message_id") == [
        (1,),
        (2,),
    ]


def test_state_store_uses_rocksdb_and_default_parallelism_without_changing_conf(
    spark, tables_of
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    original_conf = session.conf.getAll
    input_path = f"{tables_of(feed=[make_message(1)])}/sale_feed.parquet"
    query = feed.keep_typed_sales(
        Warehouse(session), read_parquet_stream(session, input_path, FEED_SCHEMA)
    )
    await_all([query])
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.numShufflePartitions == spark.sparkContext.defaultParallelism
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert session.conf.getAll == original_conf


def test_backfill_file_with_old_mtime_is_ingested_once(warehouse, deliver, tmp_path):
    deliver(feed.keep_typed_sales, "new", [make_message(1)])
    backfill_path = tmp_path / "inbox" / "old.parquet"
    write_rows(backfill_path, [make_message(2)], FEED_SCHEMA)
    os.utime(backfill_path, (0, backfill_path.stat().st_mtime - 365 * 86_400))
    for message_id in (3, 4):
        deliver(feed.keep_typed_sales, f"later{message_id}", [make_message(message_id)])
    assert collect_sorted_tuples(warehouse.read(feed.TYPED_SALES), "message_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_large_dimension_lookup_avoids_shuffle_and_pushes_down_filters(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    columns = (
        "int(id) AS product_id",
        "string(id) AS product_name",
        "'Toys' AS product_category",
    )
    products_df = scratch_table(session.range(50_000).selectExpr(*columns))
    metrics_df = scratch_table(
        make_df(session, [(7, 1), (-3, 2)], "product_id int, sales_count long")
    )

    pruned_df = Dimension.stored(metrics_df.select("product_id")).rows_among(
        products_df, "product_id"
    )
    assert "Exchange hashpartitioning" not in physical_plan(pruned_df)
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(product_id" in physical_plan(
        pruned_df
    )
    enriched_df = feed.with_product_labels(metrics_df, products_df)
    assert "Exchange hashpartitioning" not in physical_plan(enriched_df)
    assert collect_sorted_tuples(enriched_df) == [
        (-3, False, None, "N/A", 2),
        (7, True, "7", "Toys", 1),
    ]

"""Tests for table publishing, SQL catalog registration and shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.comparing import collect_sorted_tuples
from tests.support.rows import make_df, make_sale
from tillhouse.plans import tables
from tillhouse.plans.jobs import adhoc_sql_over_layers
from tillhouse.storage import warehouse as storage
from tillhouse.storage.catalog import run_query
from tillhouse.storage.scratch import (
    mark_scratch_finished,
    list_finished_scratch_folders,
    new_scratch_path,
    get_scratch_root,
)
from tillhouse.storage.warehouse import Table, Warehouse

LOG_TABLE = Table("trial", "log")
STOCK_TABLE = Table("trial", "stock", key=("item",))


@pytest.fixture
def part(spark, warehouse):
    return lambda table, *rows: warehouse.write(
        table, make_df(spark, rows, "item int, level int")
    )


def test_written_parts_are_not_visible_until_published(spark, warehouse, part):
    reader = Warehouse(spark, warehouse.root.path)
    parts = [part(LOG_TABLE, (1, 1)), part(STOCK_TABLE, (1, 1))]
    assert reader.tables() == []
    with pytest.raises(LookupError):
        reader.read(LOG_TABLE)
    warehouse.publish(replace=parts)
    assert reader.tables() == [LOG_TABLE, STOCK_TABLE]


def test_replace_preserves_files_for_existing_readers(warehouse, part):
    old_part = part(LOG_TABLE, (1, 1))
    warehouse.publish(replace=[old_part])
    snapshot_df = warehouse.read(LOG_TABLE)
    warehouse.publish(replace=[part(LOG_TABLE, (2, 2))])
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(warehouse.read(LOG_TABLE)),
    ) == ([(1, 1)], [(2, 2)])
    unused_paths = [
        path.removeprefix(f"{warehouse.root.path}/")
        for path in warehouse.unused_paths()
    ]
    assert unused_paths == [old_part.folder, "_releases/0000000001.json"]


def test_reads_use_latest_release(warehouse):
    for counter in range(25):
        warehouse.publish(marks={"counter": counter})
        assert warehouse.mark("counter") == counter


def test_add_appends_to_unkeyed_table_and_upserts_into_keyed_table(warehouse, part):
    for rows in ([(1, 1), (2, 1), (2, 2)], [(2, 3), (3, 3)], [], [(3, 4), (3, 5)]):
        warehouse.add(part(LOG_TABLE, *rows), part(STOCK_TABLE, *rows))
    assert warehouse.read(LOG_TABLE).count() == 7
    assert warehouse.read_added(LOG_TABLE).count() == 4
    assert collect_sorted_tuples(warehouse.read(STOCK_TABLE)) == [
        (1, 1),
        (2, 3),
        (3, 4),
        (3, 5),
    ]
    count_query = "SELECT (SELECT count(*) FROM trial.log), (SELECT count(*) FROM stock) AS stocked"
    assert collect_sorted_tuples(run_query(warehouse, count_query)) == [(7, 4)]


def test_keyed_table_change_parts_stay_within_limit(warehouse, part, monkeypatch):
    monkeypatch.setattr(storage, "MAX_CHANGE_PARTS", 2)
    for level in range(5):
        warehouse.add(part(STOCK_TABLE, (level % 2, level)))
    assert len(warehouse.parts(STOCK_TABLE)) <= 2
    assert collect_sorted_tuples(warehouse.read(STOCK_TABLE)) == [(0, 4), (1, 3)]


def test_add_rejects_schema_mismatch(spark, warehouse, part):
    warehouse.add(part(LOG_TABLE, (1, 1)))
    with pytest.raises(ValueError, match="has columns"):
        warehouse.add(warehouse.write(LOG_TABLE, spark.range(1)))


def test_withdraw_unregisters_table_but_preserves_user_views(warehouse, part):
    withdrawn_table = Table("trial", "gone")
    warehouse.publish(replace=[part(LOG_TABLE), part(withdrawn_table)])
    run_query(warehouse, "CREATE OR REPLACE VIEW trial.mine AS SELECT * FROM trial.log")
    warehouse.publish(withdraw=[withdrawn_table])
    tables_df = run_query(warehouse, "SHOW TABLES IN trial").where("NOT isTemporary")
    assert collect_sorted_tuples(tables_df, "tableName") == [("log",), ("mine",)]


def test_show_tables_lists_tables_in_each_layer(odd_warehouse):
    for layer in ("staging", "star", "reports"):
        tables_df = run_query(odd_warehouse, f"SHOW TABLES IN {layer}").where(
            "NOT isTemporary"
        )
        expected = sorted(
            (table.name,) for table in tables.DERIVED_TABLES if table.layer == layer
        )
        assert collect_sorted_tuples(tables_df, "tableName") == expected


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_lists_only_finished_scratch_folders(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    mark_scratch_finished(spark)
    (marker,) = checkpoint_dir.glob("*/_*finished")
    (checkpoint_dir / "ended" / marker.name).mkdir(parents=True)
    (checkpoint_dir / "running").mkdir()
    assert list_finished_scratch_folders(spark) == [f"file:{checkpoint_dir}/ended"]


def test_source_tables_are_registered_without_copying(spark, warehouse, tables_of):
    data_dir = tables_of([make_sale()] * 2, [make_sale()])
    count_query = "SELECT count(*) FROM staging.staging_a UNION SELECT count(*) FROM staging.staging_b"
    result_df = adhoc_sql_over_layers(spark, data_dir, warehouse.root.path, count_query)
    assert collect_sorted_tuples(result_df) == [(1,), (2,)]
    assert (warehouse.root / "staging").names() == ["typed_source"]

"""End-to-end CLI tests, from file and database ingestion to report delivery."""

import json
import os
import time

import pytest

from tests.support.comparing import (
    assert_same_rows,
    run_reference_sql,
    collect_sorted_tuples,
)
from tests.support.rows import make_csv_text, make_message, make_sale
from tillhouse.cli import main
from tillhouse.jobs import JOBS
from tillhouse.plans import staging, tables
from tillhouse.streaming.exports import UNWATCHED_FILES


def test_builds_reports_from_csv_and_applies_feed_updates(
    warehouse, tables_of, tmp_path, capsys, caplog
):
    warehouse_path = warehouse.root.path
    for source in "ab":
        (tmp_path / f"{source}.csv").write_text(
            make_csv_text([make_sale(product_name="Ball")]), "utf-8"
        )
    main(
        [
            "run",
            warehouse_path,
            "--a",
            f"{tmp_path}/a.csv",
            "--b",
            f"{tmp_path}/b.csv",
            "--strict",
        ]
    )
    assert "star.fact_sales holds 2 rows" in caplog.text
    assert (
        "product no. 1: Ball (product category), revenue 10.00, units 2" in caplog.text
    )

    feed_dir = tables_of(feed=[make_message(1, sale_product_id=2, product_name="Bone")])
    main(["apply-feed", warehouse_path, f"{feed_dir}/sale_feed.parquet", "--live"])
    main(["follow-feed", warehouse_path, f"{feed_dir}/sale_feed.parquet"])
    main(["check", warehouse_path])
    join_query = (
        "SELECT product_name FROM reports.mart_sales_by_product"
        " JOIN product_sales USING (product_id, product_name)"
        " JOIN live.typed_sales USING (product_id) JOIN price_history USING (product_id)"
    )
    main(["sql", warehouse_path, join_query])
    assert "Bone" in capsys.readouterr().out

    warehouse.replace(tables.DIM_PRODUCT, warehouse.read(tables.DIM_PRODUCT).limit(0))
    with pytest.raises(SystemExit, match="broken keys"):
        main(["check", warehouse_path])
    main(["unused", warehouse_path])
    assert "star/dim_product/" in capsys.readouterr().out


def test_files_in_watched_directories_are_loaded_once(warehouse, tmp_path):
    for source in "ab":
        (tmp_path / source).mkdir()
    for sale_id, source in enumerate("ba"):
        (tmp_path / source / "sales.csv").write_text(
            make_csv_text([make_sale(id=sale_id)]), "utf-8"
        )
        main(
            [
                "follow-exports",
                warehouse.root.path,
                f"--a={tmp_path}/a",
                f"--b={tmp_path}/b",
            ]
        )
    assert collect_sorted_tuples(
        warehouse.read(tables.ARRIVED_ROWS), "source", "id"
    ) == [("a", 1), ("b", 0)]
    assert collect_sorted_tuples(staging.staged_rows(warehouse), "id") == [(0,), (1,)]


def test_jobs_can_be_listed_and_run_by_name(spark, tables_of, tmp_path, capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    main(
        [
            "job",
            "source_row_counts",
            tables_of([make_sale()]),
            "--out",
            f"{tmp_path}/counts",
        ]
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/counts")) == [
        ("a", 1),
        ("b", 0),
    ]


def test_loads_old_files_and_reports_empty_and_hidden_files(warehouse, tmp_path):
    warehouse_path = warehouse.root.path
    source_args = [f"--a={tmp_path}/a", f"--b={tmp_path}/b"]
    for source in "ab":
        (tmp_path / source).mkdir()
    (tmp_path / "a" / "_late.csv").write_text(make_csv_text([make_sale(id=9)]), "utf-8")
    (tmp_path / "a" / "nothing.csv").touch()
    for sale_id, days_old in enumerate((0, 365)):
        export_path = tmp_path / "a" / f"sales {sale_id}.csv"
        export_path.write_text(make_csv_text([make_sale(id=sale_id)]), "utf-8")
        os.utime(export_path, (0, time.time() - days_old * 86_400))
        main(["follow-exports", warehouse_path, *source_args])
    assert collect_sorted_tuples(warehouse.read(tables.ARRIVED_ROWS), "id") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_tuples(warehouse.read(UNWATCHED_FILES), "status") == [
        ("empty",),
        ("hidden",),
    ]

    with pytest.raises(staging.RejectedFileError, match="_late.csv"):
        main(["load-csv", warehouse_path, *source_args, "--strict"])
    main(["load-csv", warehouse_path, *source_args])
    assert collect_sorted_tuples(
        warehouse.read(staging.REJECTED_FILES["a"]), "status"
    ) == [("empty",), ("hidden",)]
    main(["build", warehouse_path])
    assert collect_sorted_tuples(warehouse.read(tables.FACT_SALES), "id") == [
        (0,),
        (1,),
    ]


def test_job_uses_warehouse_option_or_exits_if_unsupported(
    spark, odd_warehouse, odd_dir, tmp_path
):
    warehouse_args = ["--warehouse", odd_warehouse.root.path]
    main(["job", "top_stores", *warehouse_args, "--out", f"{tmp_path}/top"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/top"), run_reference_sql("top_stores", odd_dir)
    )
    with pytest.raises(SystemExit, match="takes no --warehouse"):
        main(["job", "source_row_counts", odd_dir, *warehouse_args])


def test_withdraw_resent_removes_superseded_rows_and_preserves_integrity(
    warehouse, tmp_path
):
    warehouse_path = warehouse.root.path
    for day, folder in enumerate(("monday", "tuesday", "b"), 1):
        export_path = tmp_path / folder / "sales.csv"
        export_path.parent.mkdir()
        export_path.write_text(make_csv_text([make_sale(id=day)]), "utf-8")
        os.utime(export_path, (0, day * 86_400))
    main(["run", warehouse_path, "--a", f"{tmp_path}/*day", "--b", f"{tmp_path}/b"])
    for command in ("withdraw-resent", "compact", "check"):
        main([command, warehouse_path])
    assert collect_sorted_tuples(warehouse.read(tables.FACT_SALES), "id") == [
        (2,),
        (3,),
    ]
    main(["diff", warehouse_path, warehouse_path, "--out", f"{tmp_path}/changes"])
    assert warehouse.spark.read.parquet(f"{tmp_path}/changes").isEmpty()

"""Load, build, check and query a retail sales warehouse."""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.incremental import updates
from tillhouse.jobs import JOBS
from tillhouse.plans import staging, tables
from tillhouse.plans.compaction import TARGET_FILE_BYTES, compact_star
from tillhouse.plans.delivery import publish_tables
from tillhouse.plans.entities import PRODUCT
from tillhouse.plans.model import StoredModel
from tillhouse.plans.rebuild import Rebuild, build_from_exports
from tillhouse.plans.verification import published_summary, table_summary
from tillhouse.plans.withdrawal import withdraw_resent_files
from tillhouse.quality.drift import diff_dimensions
from tillhouse.quality.integrity import VIOLATION_CONDITION, build_integrity_report
from tillhouse.schema import FEED_SCHEMA, SOURCE_A, SOURCE_B
from tillhouse.session import start_session
from tillhouse.sources.csv_exports import read_exports
from tillhouse.sources.jdbc import Database, RelationalSource
from tillhouse.storage.catalog import run_query
from tillhouse.storage.scratch import (
    checkpoint,
    mark_scratch_finished,
    list_finished_scratch_folders,
)
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import exports, feed
from tillhouse.streaming.replay import read_parquet_stream
from tillhouse.streaming.sink import await_all

MAX_DISPLAY_ROWS = 50


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    options.command(options)
    if spark := SparkSession.getActiveSession():
        mark_scratch_finished(spark)


def run(options: Namespace) -> None:
    """Go from CSV exports to staging, star and reports in one step."""
    warehouse = _open_warehouse(options)
    build_from_exports(
        warehouse, _find_source_exports(warehouse, options), options.strict
    )


def load_csv(options: Namespace) -> None:
    """Replace both staging tables from CSV exports."""
    warehouse = _open_warehouse(options)
    staging.load_exports(
        warehouse, _find_source_exports(warehouse, options), options.strict
    )


def load_databases(options: Namespace) -> None:
    """Replace both staging tables from the source databases."""
    sources = {
        source: RelationalSource(_load_database_config(connection), table)
        for source, (connection, table) in (
            (SOURCE_A, options.a),
            (SOURCE_B, options.b),
        )
    }
    staging.load_relational(_open_warehouse(options), sources)


def build(options: Namespace) -> None:
    """Rebuild the star and the reports from the staging tables."""
    warehouse = _open_warehouse(options)
    Rebuild(warehouse, options.resume).run(
        staging.staged_rows(warehouse), options.typed_source
    )


def apply_feed(options: Namespace) -> None:
    """Add a batch of the feed to the star and the reports, without rereading earlier sales."""
    warehouse = _open_warehouse(options)
    batch = warehouse.spark.read.schema(FEED_SCHEMA).parquet(options.feed)
    staged = partial(staging.staged_rows, warehouse)
    for update in (
        updates.STAR_AND_REPORTS,
        *(updates.LIVE_UPDATES if options.live else ()),
    ):
        update.run(warehouse, staged, batch)


def compact(options: Namespace) -> None:
    """Merge the pieces that batches have left in the star into files in key order."""
    compact_star(_open_warehouse(options), options.file_mb * 2**20)


def withdraw_resent(options: Namespace) -> None:
    """Take out the rows of each export that was sent again, under its name in another folder."""
    withdraw_resent_files(
        _open_warehouse(options), F.substring_index("file_name", "/", -1)
    )


def diff(options: Namespace) -> None:
    """Show the dimension members that differ from those of an earlier warehouse."""
    warehouse = _open_warehouse(options)
    changes = diff_dimensions(Warehouse(warehouse.spark, options.earlier), warehouse)
    _write_or_show(changes.where("change_type <> 'same'"), options.out)


def follow_feed(options: Namespace) -> None:
    """Stream the feed into typed sales, product figures, customer profiles and feed health."""
    warehouse = _open_warehouse(options)
    messages = read_parquet_stream(warehouse.spark, options.feed, FEED_SCHEMA)

    def products() -> DataFrame:
        return StoredModel(warehouse.read).describe(
            PRODUCT, "product_name", "product_category"
        )

    streams = (
        feed.keep_typed_sales,
        feed.keep_undated_messages,
        partial(feed.keep_product_sales, products=products),
        feed.keep_customer_profiles,
        feed.keep_feed_health,
    )
    await_all([start(warehouse, messages, every=options.every) for start in streams])


def follow_exports(options: Namespace) -> None:
    """Load CSV exports as they appear in each source's folder, for the next build to take in."""
    warehouse = _open_warehouse(options)
    folders = {SOURCE_A: options.a, SOURCE_B: options.b}
    staging.report_rejected_files(exports.record_unwatched_files(warehouse, folders))
    files = exports.read_export_stream(warehouse.spark, folders)
    streams = (exports.load_arriving_files, exports.record_refused_files)
    await_all([start(warehouse, files, options.every) for start in streams])


def check(options: Namespace) -> None:
    """Show what every table holds, and fail unless the keys of the star are sound."""
    warehouse = _open_warehouse(options)
    _show_totals(published_summary(warehouse, *warehouse.tables()))
    keys = checkpoint(build_integrity_report(warehouse))
    _show(keys)
    if not keys.where(VIOLATION_CONDITION).isEmpty():
        raise SystemExit("the star has broken keys")


def sql(options: Namespace) -> None:
    """Run a statement over tables named like star.fact_sales."""
    warehouse = _open_warehouse(options)
    for catalog, connection in options.attach:
        _load_database_config(connection).attach(warehouse.spark, catalog)
    _write_or_show(run_query(warehouse, options.statement), options.out)


def publish(options: Namespace) -> None:
    """Copy the reports, and on request the star, to a relational database."""
    wanted = (*tables.REPORTS, *(tables.STAR if options.star else ()))
    copies = publish_tables(
        _open_warehouse(options), _load_database_config(options.connection), wanted
    )
    _show_totals(table_summary(copies))


def unused(options: Namespace) -> None:
    """List the paths that no current table needs, for a retention job to expire."""
    warehouse = _open_warehouse(options)
    for path in (
        *warehouse.unused_paths(),
        *list_finished_scratch_folders(warehouse.spark),
    ):
        print(path)


def jobs(options: Namespace) -> None:
    """List the jobs and what each does."""
    for name, function in JOBS.items():
        print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")


def job(options: Namespace) -> None:
    """Run one job on a folder of input tables, or on a warehouse."""
    function = JOBS[options.name]
    if (
        options.warehouse
        and "warehouse_dir" not in inspect.signature(function).parameters
    ):
        raise SystemExit(
            f"{options.name} reads only input tables, so it takes no --warehouse"
        )
    if not (options.data or options.warehouse):
        raise SystemExit("name a folder of input tables, or a --warehouse")
    where = {"warehouse_dir": options.warehouse} if options.warehouse else {}
    _write_or_show(
        function(_create_session(options), options.data, **where), options.out
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(function: Callable, on_warehouse: bool = True) -> Callable:
        name = function.__name__.replace("_", "-")
        summary = function.__doc__
        added = commands.add_parser(name, help=summary, description=summary)
        added.set_defaults(command=function)
        if on_warehouse:
            added.add_argument("warehouse", help="the warehouse's folder")
        return added.add_argument

    out_help = (
        "write every row to this new Parquet folder instead of showing the first few"
    )
    every_help = (
        "keep running, with a batch at this interval; by default, catch up and stop"
    )

    for takes in (command(run), command(load_csv)):
        takes(
            "--a",
            nargs="+",
            required=True,
            metavar="PATH",
            help="source A's files or folders",
        )
        takes(
            "--b",
            nargs="+",
            required=True,
            metavar="PATH",
            help="source B's files or folders",
        )
        takes(
            "--strict", action="store_true", help="stop at a file that cannot be loaded"
        )

    takes = command(load_databases)
    for source in ("--a", "--b"):
        takes(source, nargs=2, required=True, metavar=("CONNECTION_FILE", "TABLE"))

    takes = command(build)
    takes(
        "--resume",
        action="store_true",
        help="keep the tables that a stopped run finished",
    )
    takes(
        "--no-typed-source",
        dest="typed_source",
        action="store_false",
        help="skip that table",
    )

    takes = command(apply_feed)
    takes("feed", help="Parquet files of feed messages")
    takes(
        "--live", action="store_true", help="also update the tables of the live layer"
    )

    takes = command(compact)
    takes(
        "--file-mb",
        type=int,
        default=TARGET_FILE_BYTES // 2**20,
        help="the size to aim at",
    )

    command(withdraw_resent)

    takes = command(diff)
    takes("earlier", help="the folder of the warehouse to compare with")
    takes("--out", help=out_help)

    takes = command(follow_feed)
    takes("feed", help="the folder in which Parquet files of messages appear")
    takes("--every", help=every_help)

    takes = command(follow_exports)
    takes("--a", required=True, metavar="FOLDER")
    takes("--b", required=True, metavar="FOLDER")
    takes("--every", help=every_help)

    command(check)

    takes = command(sql)
    takes("statement")
    takes(
        "--attach",
        nargs=2,
        action="append",
        default=[],
        metavar=("CATALOG", "CONNECTION_FILE"),
        help="also reach a database's tables, as CATALOG.schema.table",
    )
    takes("--out", help=out_help)

    takes = command(publish)
    takes("connection", metavar="CONNECTION_FILE")
    takes("--star", action="store_true", help="copy the dimensions and the fact too")

    command(unused)
    command(jobs, on_warehouse=False)

    takes = command(job, on_warehouse=False)
    takes("name", choices=JOBS, metavar="name")
    takes(
        "data",
        nargs="?",
        help="the folder of input tables; analyses of a warehouse need none",
    )
    takes(
        "--warehouse", help="the warehouse that the job reads, or keeps its tables in"
    )
    takes("--out", help=out_help)
    return parser


def _create_session(options: Namespace) -> SparkSession:
    return start_session(
        options.master, dict(pair.split("=", 1) for pair in options.conf)
    )


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(_create_session(options), options.warehouse)


def _find_source_exports(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return read_exports(warehouse.spark, {SOURCE_A: options.a, SOURCE_B: options.b})


def _load_database_config(connection_file: str) -> Database:
    """Connections come from JSON files, which keeps passwords off the command line."""
    return Database(**json.loads(Path(connection_file).read_text("utf-8")))


def _write_or_show(rows: DataFrame, out: str | None) -> None:
    if out:
        rows.write.parquet(out)
    else:
        _show(rows)


def _show_totals(summary: DataFrame) -> None:
    totals = summary.select("layer", "table_name", "row_count", "revenue_sum")
    _show(totals.orderBy("layer", "table_name"))


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)

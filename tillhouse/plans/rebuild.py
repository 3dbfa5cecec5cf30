"""Resumable full rebuild of the star schema and reports, published atomically."""

import hashlib
import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.plans import marts, staging, star, tables
from tillhouse.plans.model import SalesModel, StoredModel
from tillhouse.plans.verification import log_contents
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import read_positioned
from tillhouse.storage.warehouse import Part, Table, Warehouse

_LAST_PUBLISHED_RUN = "rebuild"

log = logging.getLogger(__name__)


class Rebuild:
    """A single rebuild run. With ``resume``, continues the latest run if it is incomplete.

    Once a table is fully written, a checkpoint with its input fingerprint is recorded under
    ``_runs/<number>``. Later attempts reuse tables whose input files are unchanged and ignore all
    other output. Readers keep seeing the previous run until ``publish``.
    """

    def __init__(self, warehouse: Warehouse, resume: bool = False):
        self.warehouse = warehouse
        runs_dir = warehouse.root / "_runs"
        published_run = warehouse.mark(_LAST_PUBLISHED_RUN) or 0
        latest_run = max([published_run, *map(int, runs_dir.names())])
        self.number = (
            latest_run if resume and latest_run > published_run else latest_run + 1
        )
        self._journal = runs_dir / str(self.number)
        self._finished: dict[Table, Part] = {}
        self._built_by: dict[Table, int] = {}
        self.attempt = 1 + sum(
            name.startswith("attempt-") for name in self._journal.names()
        )
        application_id = warehouse.spark.sparkContext.applicationId
        self._journal.create_json(f"attempt-{self.attempt}.json", application_id)

    def run(self, staged: DataFrame, keep_typed: bool = True) -> None:
        """Build the star schema and reports from the staged rows, and publish them.

        The typed source is the only table that needs all fifty columns sorted, and no report reads
        it. If ``keep_typed`` is false, it is skipped and any earlier version is unpublished.
        """
        typed_tables = (tables.TYPED_SOURCE,)
        self.build(staged, *tables.STAR, *(typed_tables if keep_typed else ()))
        self.build_reports()
        self.publish(withdraw=() if keep_typed else typed_tables)

    def build(self, staged: DataFrame, *target_tables: Table) -> None:
        """Build star schema tables or the typed source concurrently, including dependencies."""
        self._check_input(staged)
        specs = (
            star.TABLE_SPECS_WITH_TYPED_SOURCE
            if tables.TYPED_SOURCE in target_tables
            else star.TABLE_SPECS
        )

        def build_tables(batch: Iterable[Table]) -> list[DataFrame]:
            return run_concurrently(
                self.warehouse.spark, *(partial(build_table, t) for t in batch)
            )

        def build_table(table: Table) -> DataFrame:
            builder, dependencies = specs[table]
            inputs = (staged, *build_tables(dependencies))
            if not self._reuse(table, fingerprint := _fingerprint_files(*inputs)):
                self._write(table, fingerprint, builder(*inputs))
            return self.read(table)

        upstream_tables = {
            dependency for table in target_tables for dependency in specs[table].needs
        }
        build_tables(table for table in target_tables if table not in upstream_tables)

    def build_reports(self, model: SalesModel | None = None) -> None:
        """Build the eight reports, by default from the star schema in four fact table scans."""
        model = model or StoredModel(self.read)
        fingerprint = _fingerprint_files(*model.inputs())
        reused_tables = [
            table for table in tables.REPORTS if self._reuse(table, fingerprint)
        ]
        pending_tables = [
            table for table in tables.REPORTS if table not in reused_tables
        ]
        marts.build_all(
            model, lambda table, df: self._write(table, fingerprint, df), pending_tables
        )

    def publish(self, withdraw: Iterable[Table] = ()) -> None:
        """Atomically replace every table that this run has built."""
        if tables.FACT_SALES in self._finished:
            withdraw = (
                *withdraw,
                tables.APPLIED_MESSAGES,
                *tables.SALES_TOTALS.values(),
            )
        marks = {_LAST_PUBLISHED_RUN: self.number}
        self.warehouse.publish(
            replace=self._finished.values(), withdraw=withdraw, marks=marks
        )

    def read(self, table: Table) -> DataFrame:
        """Read this run's version of a table, falling back to the published version."""
        part = self._finished.get(table)
        return self.warehouse.scan(part) if part else self.warehouse.read(table)

    def attempt_that_built(self, table: Table) -> int:
        """Return the 1-based number of the attempt that wrote a completed table."""
        return self._built_by[table]

    def _reuse(self, table: Table, fingerprint: str) -> bool:
        """Reuse an earlier attempt's table if its input fingerprint matches. Return True if reused."""
        if not self._journal.has(_checkpoint_file_name(table, fingerprint)):
            return False
        record = self._journal.read_json(_checkpoint_file_name(table, fingerprint))
        self._finished[table] = Part(table, record["folder"], record["schema"])
        self._built_by[table] = record["attempt"]
        log.info("kept %s from attempt %d", table.name, record["attempt"])
        return True

    def _write(self, table: Table, fingerprint: str, df: DataFrame) -> None:
        part = self.warehouse.write(table, df)
        record = {"folder": part.folder, "schema": part.schema, "attempt": self.attempt}
        self._journal.create_json(_checkpoint_file_name(table, fingerprint), record)
        self._finished[table], self._built_by[table] = part, self.attempt
        log.info("built %s", table.name)

    def _check_input(self, staged: DataFrame) -> None:
        """Fail if the run's input files changed, so the operator knows nothing can be reused."""
        if not self._journal.has("input.json"):
            self._journal.create_json("input.json", _fingerprint_files(staged))
        elif self._journal.read_json("input.json") != _fingerprint_files(staged):
            raise ValueError(
                f"run {self.number} began on other input files; start a new run"
            )


def rebuild_tables(
    warehouse: Warehouse, staged: DataFrame, *target_tables: Table
) -> None:
    """Rebuild the given star schema tables and all existing derived tables in one commit.

    New input can reassign a dimension's surrogate keys or drop its members. Stale tables would
    then attribute their sales to the wrong stores, dates and suppliers.
    """
    existing_tables = set(warehouse.tables())
    existing_reports = existing_tables.intersection(tables.REPORTS)
    tables_to_build = {
        *target_tables,
        *existing_tables.intersection(tables.DERIVED_TABLES),
    } - existing_reports
    run = Rebuild(warehouse)
    run.build(staged, *tables_to_build)
    if existing_reports and tables_to_build.issuperset(tables.STAR):
        run.build_reports()
    run.publish(withdraw=existing_reports)


def ensure_star(warehouse: Warehouse, data_dir: str) -> None:
    """Build the star schema from the staging tables in ``data_dir``, unless it already exists."""
    if not warehouse.has(*tables.STAR):
        rebuild_tables(
            warehouse, read_positioned(warehouse.spark, data_dir), *tables.STAR
        )


def rebuild_reports(warehouse: Warehouse, model: SalesModel | None = None) -> None:
    """Rebuild and publish the eight reports, by default from the published star schema."""
    run = Rebuild(warehouse)
    run.build_reports(model)
    run.publish()


def build_from_exports(
    warehouse: Warehouse, files: DataFrame, strict: bool = False
) -> DataFrame:
    """Load CSV exports, run a full rebuild, and return a summary of each table.

    Stops at the first failed stage. Logs rejected files, row counts for each source and table,
    and the top products as a final sanity check.
    """
    staging.load_exports(warehouse, files, strict)
    for source, table in tables.STAGING.items():
        log.info("source %s has %d rows", source, warehouse.read(table).count())

    Rebuild(warehouse).run(staging.staged_rows(warehouse, with_arrivals=False))
    return log_contents(warehouse).select(
        "layer", "table_name", "row_count", "revenue_sum"
    )


def _fingerprint_files(*dfs: DataFrame) -> str:
    """Hash the input file paths of ``dfs``. Files are immutable, so this identifies the data."""
    paths = sorted(path for df in dfs for path in df.inputFiles())
    return hashlib.sha256("\n".join(paths).encode()).hexdigest()


def _checkpoint_file_name(table: Table, fingerprint: str) -> str:
    return f"{table.name}-{fingerprint}.json"

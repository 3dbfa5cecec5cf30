"""Helpers for comparing Spark results with their reference SQL and with each other."""

import math
import re
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillhouse import definitions

INPUT_TABLES = (
    "staging_a",
    "staging_b",
    "sale_feed",
    "csv_files",
    "restored_star_keys",
)


def run_reference_sql(name: str, data_dir: str, staged: str = "staged") -> list[dict]:
    """Run the named SQL definition in DuckDB on the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(table)
        result = conn.sql(definitions.statement(name, staged))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, preserving row order."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted(
        (tuple(map(_normalize_value, row.values())) for row in rows), key=nulls_last
    )


def read_in_file_order(df: DataFrame) -> list[dict]:
    """Read a table's Parquet files with PyArrow in path order, preserving on-disk row order."""
    paths = sorted(urlparse(uri).path for uri in df.inputFiles())
    return [row for path in paths for row in pq.ParquetFile(path).read().to_pylist()]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final plan, after AQE has pruned empty branches."""
    df.collect()
    return physical_plan(df).partition("== Initial Plan ==")[0]


def shuffle_keys(plan: str) -> list[set[str]]:
    """Return the hash partitioning columns of each shuffle in a plan, last shuffle first."""
    matches = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in matches]


def nulls_last(values) -> list:
    """Return a row sort key that orders nulls last."""
    return [(value is None, value) for value in values]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding error."""
    actual, expected = (
        collect_dicts(x) if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _normalize_rows(actual), _normalize_rows(expected)
    ):
        assert actual_row.keys() == expected_row.keys()
        close_floats = {
            name: actual_row[name]
            for name in expected_row
            if _floats_close(actual_row[name], expected_row[name])
        }
        assert actual_row == expected_row | close_floats


def _normalize_rows(rows: list[dict]) -> list[dict]:
    def sort_key(row: dict) -> list:
        return nulls_last(
            float(f"{v:.9g}") if isinstance(v, float) else v for v in row.values()
        )

    return sorted(
        ({name: _normalize_value(row[name]) for name in sorted(row)} for row in rows),
        key=sort_key,
    )


def _floats_close(left, right) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return both_floats and math.isclose(left, right, rel_tol=1e-12)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return float(value) if isinstance(value, Decimal) else value

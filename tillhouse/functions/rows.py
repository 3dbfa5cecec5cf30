"""Row-level expressions for hashing, sort keys and avoiding repeated evaluation."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.literals import literal_array


def row_hash(columns: Sequence[str]) -> Column:
    """Compute a 64-bit hash of the columns that also reflects which of them are null."""
    return F.expr(
        f"xxhash64({', '.join(f'`{name}`, `{name}` IS NULL' for name in columns)})"
    )


def sort_key(columns: Sequence[str]) -> Column:
    """Build a struct that sorts rows by the given columns in order, nulls last."""
    fields = (
        f"`{name}` IS NULL AS absent{i}, `{name}` AS value{i}"
        for i, name in enumerate(columns)
    )
    return F.expr(f"struct({', '.join(fields)})")


def literal_sort_keys(schema: StructType, rows: Iterable[tuple]) -> Column:
    """Build an array literal containing the ``sort_key`` of each given row."""
    key_schema = StructType()
    for i, field in enumerate(schema):
        key_schema.add(f"absent{i}", "boolean").add(f"value{i}", field.dataType)
    keys = ([part for value in row for part in (value is None, value)] for row in rows)
    return literal_array([dict(zip(key_schema.names, key)) for key in keys], key_schema)


def sort_key_field(key: Column, columns: Sequence[str], name: str) -> Column:
    """Extract one column's value from a ``sort_key`` built from ``columns``."""
    return key[f"value{columns.index(name)}"]


def evaluate_once(expr: Column, name: str) -> Column:
    """Wrap ``expr`` so that it is evaluated once per row, regardless of downstream filters.

    Spark pushes a filter below a projection by copying the projected expression into it, which
    would run a parser twice on every row. A generator blocks this predicate pushdown.
    """
    return F.explode(F.array(expr)).alias(name)

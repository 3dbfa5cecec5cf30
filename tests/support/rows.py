"""Builders for test input rows. All names and addresses in the tests are fictional."""

import csv
import io
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schema import (
    EXPORT_FILE_SCHEMA,
    FEED_SCHEMA,
    RESTORED_KEY_SCHEMA,
    SALE_COLUMNS,
    SALE_SCHEMA,
)

BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=timezone.utc)

_DEFAULT_SALE = {
    **{name: name.replace("_", " ") for name in SALE_COLUMNS},
    "id": 1,
    "customer_age": "40",
    "product_price": "5.00",
    "product_rating": "4.0",
    "product_reviews": "10",
    "sale_date": "5/4/2021",
    "sale_customer_id": "1",
    "sale_seller_id": "1",
    "sale_product_id": "1",
    "sale_quantity": "1",
    "sale_total_price": "5.00",
}


def make_sale(**overrides) -> dict:
    """Build a raw sale from valid defaults and overrides, casting non-null text fields to str."""
    assert overrides.keys() <= _DEFAULT_SALE.keys()
    row = _DEFAULT_SALE | overrides
    return {name: v if name == "id" or v is None else str(v) for name, v in row.items()}


def make_message(
    message_id: int, sent_at: datetime = BASE_TIMESTAMP, source: str = "a", **overrides
) -> dict:
    """Build a feed message containing one sale."""
    return {
        "message_id": message_id,
        "sent_at": sent_at,
        "source": source,
        **make_sale(**overrides),
    }


def make_csv_text(rows, header=SALE_COLUMNS, line_end="\n") -> str:
    """Serialize rows as CSV, with the columns in ``header`` order."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header, lineterminator=line_end)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def make_exports(*sources_and_contents) -> list[dict]:
    """Build export file records from (source, content) pairs, with file IDs starting at 1."""
    return [
        {
            "file_id": file_id,
            "source": source,
            "file_name": f"{file_id}.csv",
            "content": content,
        }
        for file_id, (source, content) in enumerate(sources_and_contents, 1)
    ]


def write_tables(
    folder: Path, a=(), b=(), feed=(), files=(), next_feed=(), pieces: int = 1
) -> str:
    """Write each input table round-robin across ``pieces`` files and return the directory path."""
    tables = {
        "staging_a": (a, SALE_SCHEMA),
        "staging_b": (b, SALE_SCHEMA),
        "sale_feed": (feed, FEED_SCHEMA),
        "sale_feed_next": (next_feed, FEED_SCHEMA),
        "restored_star_keys": ((), RESTORED_KEY_SCHEMA),
        "csv_files": (files, EXPORT_FILE_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        for file_index in range(pieces):
            path = folder / f"{name}.parquet" / f"{file_index}.parquet"
            write_rows(path, list(rows)[file_index::pieces], schema)
    return str(folder)


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def write_rows(path: Path, rows: list[dict], schema) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)

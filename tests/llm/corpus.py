"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

import os
import random
from collections.abc import Callable
from functools import partial
from itertools import combinations
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import make_df
from tillhouse import definitions
from tillhouse.session import run_concurrently

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "two\twords\n",
    "Éa éa   🐟 \x00 中文",
    "12 34 !!",
    "x" * 70_000,
    " ".join(f"w{i}" for i in range(30_000)),
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "id",
    "found",
    "page",
    "bucket",
    "draw",
    "lines",
    "_salt",
    "odd.name",
)


def make_documents_df(spark: SparkSession, texts, num_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from the texts, with ``doc_id`` starting at 0."""
    return make_df(
        spark, list(enumerate(texts)), "doc_id long, text string"
    ).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column containing its own name."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(rows: list[dict]) -> bool:
    """Return whether the columns added by ``with_conflicting_columns`` are unchanged."""
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words with skewed frequencies: a few are common and most are rare."""
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy of the words with random replacements, insertions and deletions."""
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randrange(2)] = words(rng, rng.randrange(2), 10**6)
    return edited


def find_similar_pairs(sets: list[set], percent: int) -> list[tuple[int, int]]:
    """Return index pairs (i < j) of non-empty sets with Jaccard similarity >= ``percent`` / 100."""
    return [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if left
        and (100 + percent) * len(left & right) >= percent * (len(left) + len(right))
    ]


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample table directory for a scale factor, such as ``sf0.1``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_reference_sql(query_name: str, data_dir: str) -> list[dict]:
    """Run a SQL definition in DuckDB on the documents in ``data_dir`` and return its rows."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        result = conn.sql(definitions.statement(query_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_cases_in_parallel(
    spark: SparkSession, run_case: Callable, cases: list[tuple]
) -> dict:
    """Map each case to its result. Cases run concurrently, as one alone leaves most cores idle."""
    return dict(
        zip(
            cases,
            run_concurrently(spark, *(partial(run_case, *case) for case in cases)),
        )
    )

"""A warehouse is a directory of Parquet tables, versioned by numbered releases.

Jobs write each result to a new directory, ``<layer>/<table>/<part>``, and then publish a release:
a small manifest listing the parts of every table. Readers use the latest release, so a job's tables
become visible atomically, and a failed job can be retried without cleanup. Nothing is overwritten
or deleted; ``unused_paths`` lists what can be expired.

A warehouse supports one writer application at a time and any number of concurrent readers.
"""

import threading
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.storage.files import Folder
from tillhouse.storage.scratch import new_scratch_path

# A keyed table is compacted into a single part once it has this many change parts.
MAX_CHANGE_PARTS = 16

_publish_lock = threading.Lock()


@dataclass(frozen=True)
class Table:
    """A warehouse table, identified by layer and name.

    Rows added to a table with a ``key`` are upserted, replacing all earlier rows with the same key.
    Rows added to any other table are appended.
    """

    layer: str
    name: str
    key: tuple[str, ...] = ()


@dataclass(frozen=True)
class Part:
    """A directory of fully written Parquet files, visible only once a release references it."""

    table: Table
    folder: str
    schema: str


class Warehouse:
    """Reads and writes the tables under ``root``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root or new_scratch_path(spark, "warehouse"))
        self._releases = self.root / "_releases"

    def tables(self) -> list[Table]:
        """Return all published tables."""
        entries = self._release()["tables"].items()
        return [
            Table(entry["layer"], name, tuple(entry["key"])) for name, entry in entries
        ]

    def has(self, *tables: Table) -> bool:
        """Return whether all of the given tables are published."""
        return {table.name for table in tables} <= self._release()["tables"].keys()

    def parts(self, table: Table) -> list[Part]:
        """Return the published parts of a table, oldest first."""
        entry = self._release()["tables"].get(table.name)
        if entry is None:
            raise LookupError(
                f"{self.root.path} has no table {table.layer}.{table.name}"
            )
        return [Part(table, folder, entry["schema"]) for folder in entry["folders"]]

    def read(self, table: Table) -> DataFrame:
        """Read a published table, merging upserts on read if it has a key."""
        base_part, *added_parts = self.parts(table)
        if not (table.key and added_parts):
            return self.scan(base_part, *added_parts)
        key = list(table.key)
        base_df = self.scan(base_part)
        unchanged_df = base_df.join(
            self.scan(*added_parts).select(key), key, "left_anti"
        )
        return unchanged_df.select(base_df.columns).unionByName(
            self._latest_changes(added_parts, key)
        )

    def read_added(self, table: Table) -> DataFrame:
        """Read the rows appended since the table was last replaced, skipping the base part."""
        base_part, *added_parts = self.parts(table)
        return (
            self.scan(*added_parts)
            if added_parts
            else self.scan(base_part).where(F.lit(False))
        )

    def scan(self, *parts: Part) -> DataFrame:
        """Read parts that share a schema, whether or not they are published."""
        return self.spark.read.schema(parts[-1].schema).parquet(
            *map(self.path_of, parts)
        )

    def path_of(self, part: Part) -> str:
        """Return a part's full path, which is under the root unless the part is linked."""
        return (
            part.folder
            if urlparse(part.folder).scheme
            else f"{self.root.path}/{part.folder}"
        )

    def link(self, table: Table, path: str, schema: StructType) -> Part:
        """Return an unpublished part referencing external Parquet files without copying them."""
        return Part(table, Folder(self.spark, path).path, _schema_to_ddl(schema))

    def write(self, table: Table, rows: DataFrame) -> Part:
        """Write ``rows`` to a new unpublished part, preserving row order."""
        folder = _new_part_path(table)
        rows.write.parquet(f"{self.root.path}/{folder}")
        return Part(table, folder, _schema_to_ddl(rows.schema))

    def write_routed(
        self,
        rows: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[Table, Sequence[str]],
    ) -> list[Part]:
        """Write parts of several tables in one pass, routing each row by ``target_table``."""
        folder = _new_part_path(next(iter(columns_by_table)))
        routed_df = rows.withColumn("table", target_table)
        routed_df.write.partitionBy("table").parquet(f"{self.root.path}/{folder}")
        parts = [
            Part(
                table,
                f"{folder}/table={table.name}",
                _schema_to_ddl(rows.select(*columns).schema),
            )
            for table, columns in columns_by_table.items()
        ]
        for part in parts:
            (self.root / part.folder).create()
        return parts

    def publish(
        self,
        replace: Iterable[Part] = (),
        add: Iterable[Part] = (),
        withdraw: Iterable[Table] = (),
        marks: Mapping[str, int] | None = None,
    ) -> None:
        """Commit the given changes atomically as a new release.

        ``marks`` are counters saved in the same commit, such as a stream's last applied batch ID.
        """
        with _publish_lock:
            release = self._release()
            tables = release["tables"]
            for table in withdraw:
                tables.pop(table.name, None)
            for part in replace:
                tables[part.table.name] = _entry(part, None)
            for part in add:
                tables[part.table.name] = _entry(part, tables.get(part.table.name))
            release["marks"].update(marks or {})
            release["number"] += 1
            self._releases.create_json(f"{release['number']:010d}.json", release)

    def stream_folder(self, table: Table, schema: StructType) -> str:
        """Publish a table as the output of Spark's streaming file sink, and return its path.

        The sink keeps its own metadata log there, which readers use to find committed files.
        """
        folder = f"{table.layer}/{table.name}/stream"
        if not self.has(table):
            (self.root / folder).create()
            self.publish(replace=[Part(table, folder, _schema_to_ddl(schema))])
        return f"{self.root.path}/{folder}"

    def mark(self, name: str) -> int | None:
        """Return the published value of a counter, or ``None`` if it is unset."""
        return self._release()["marks"].get(name)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace a table's contents with ``rows``, and return a scan of the written data."""
        part = self.write(table, rows)
        self.publish(replace=[part])
        return self.scan(part)

    def add(self, *parts: Part, marks: Mapping[str, int] | None = None) -> None:
        """Publish parts as appends or upserts to their tables, without modifying existing files."""
        parts_to_add = [part for part in parts if self.is_changed_by(part)]
        if parts_to_add or marks:
            self.publish(add=parts_to_add, marks=marks)
        for table in {part.table for part in parts_to_add if part.table.key}:
            if len(self.parts(table)) > MAX_CHANGE_PARTS:
                self.replace(table, self.read(table))

    def is_changed_by(self, part: Part) -> bool:
        """Return whether publishing a part would add any rows, columns or a new table."""
        schema_matches = (
            self.has(part.table) and self.parts(part.table)[0].schema == part.schema
        )
        return not (schema_matches and self.scan(part).isEmpty())

    def unused_paths(self) -> list[str]:
        """List old releases and the parts of published tables unreferenced by the latest release.

        They are superseded or uncommitted, and can be expired once no job or reader is using them.
        """
        tables = self.tables()
        referenced_dirs = {
            "/".join(part.folder.split("/")[:3])
            for t in tables
            for part in self.parts(t)
        }
        table_dirs = (f"{table.layer}/{table.name}" for table in tables)
        part_dirs = (
            f"{table_dir}/{name}"
            for table_dir in table_dirs
            for name in (self.root / table_dir).names()
        )
        orphan_paths = [
            f"{self.root.path}/{folder}"
            for folder in part_dirs
            if folder not in referenced_dirs
        ]
        return orphan_paths + [
            f"{self._releases.path}/{name}" for name in self._releases.names()[:-1]
        ]

    def _release(self) -> dict:
        if latest := self._releases.last_name():
            return self._releases.read_json(latest)
        return {"number": 0, "tables": {}, "marks": {}}

    def _latest_changes(self, parts: Sequence[Part], key: list[str]) -> DataFrame:
        if len(parts) == 1:
            return self.scan(*parts)
        part_dfs = (
            self.scan(part).withColumn("_part", F.lit(i))
            for i, part in enumerate(parts)
        )
        recency_rank = F.rank().over(Window.partitionBy(key).orderBy(F.desc("_part")))
        changes_df = reduce(DataFrame.unionByName, part_dfs).withColumn(
            "_age", recency_rank
        )
        return changes_df.where("_age = 1").drop("_part", "_age")


def _new_part_path(table: Table) -> str:
    return f"{table.layer}/{table.name}/{uuid.uuid4().hex}"


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


def _entry(part: Part, earlier: dict | None) -> dict:
    """Build a table's release entry. Schema evolution is limited to appending columns."""
    if earlier and not part.schema.startswith(earlier["schema"]):
        raise ValueError(
            f"{part.table.name} has columns {earlier['schema']}, not {part.schema}"
        )
    return {
        "layer": part.table.layer,
        "key": part.table.key,
        "schema": part.schema,
        "folders": [*(earlier["folders"] if earlier else ()), part.folder],
    }

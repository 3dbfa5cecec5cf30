"""Exactly-once streaming sinks for warehouse tables.

A stream runs a micro-batch every ``trigger_interval``, such as ``"1 minute"``; without one, it
processes the available data and stops. Checkpoints are stored in the warehouse by table name.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.session import is_single_machine
from tillhouse.storage.warehouse import Table, Warehouse

# A message may be redelivered at any time, so these streams deduplicate by id without a watermark.
# RocksDB keeps that unbounded state on disk, off the heap. Explicit session config takes precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_stream_start_lock = threading.Lock()


def start_append_stream(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a stream that appends ``df`` to a table."""
    writer = df.writeStream.format("parquet")
    writer = writer.option("path", warehouse.stream_folder(table, df.schema))
    return _start_stream(warehouse, table, writer, trigger_interval)


def start_upsert_stream(
    warehouse: Warehouse,
    table: Table,
    updates_df: DataFrame,
    trigger_interval: str | None = None,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Start or resume a stream that upserts aggregate updates into a keyed table.

    ``transform_batch`` is applied to each micro-batch before writing. The batch id is committed
    along with its rows, so replaying a batch is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Write even on replay: the batch must be evaluated to rebuild the stream's state.
        part = warehouse.write(table, transform_batch(batch_df))
        if warehouse.mark(table.name) != batch_id:
            warehouse.add(part, marks={table.name: batch_id})

    writer = updates_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return _start_stream(warehouse, table, writer, trigger_interval)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                q for q in active_queries if not q.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _start_stream(
    warehouse: Warehouse,
    table: Table,
    writer: DataStreamWriter,
    trigger_interval: str | None,
) -> StreamingQuery:
    writer = writer.option(
        "checkpointLocation", f"{warehouse.root.path}/_streams/{table.name}"
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _state_store_defaults_applied(warehouse.spark):
        return writer.start()


@contextmanager
def _state_store_defaults_applied(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for config keys the session has not set.

    A query copies the session config at startup, so the defaults are only needed until then.
    """
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_single_machine(spark):
        # Each partition opens its own state store, so the default of 200 would be mostly overhead.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _stream_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)

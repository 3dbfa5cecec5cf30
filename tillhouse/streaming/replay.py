"""Replay an archived table through streaming queries, to backfill tables or test restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.storage.files import Folder
from tillhouse.storage.scratch import new_scratch_path
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.sink import await_all

FILE_STREAM_OPTIONS = {
    # Cap the micro-batch size so that a large backlog is committed incrementally.
    "maxBytesPerTrigger": 64 * 2**30,
    # By default Spark ignores files over a week older than the newest, which backfills often have.
    "maxFileAge": "1000000d",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files arriving in a directory or any of its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.options(**FILE_STREAM_OPTIONS).parquet(path)


def replay_archive(
    warehouse: Warehouse,
    archive_df: DataFrame,
    *query_factories: Callable[[Warehouse, DataFrame], StreamingQuery],
    num_runs: int = 2,
) -> None:
    """Replay every row of ``archive_df``, unchanged, through each streaming query.

    The rows are split randomly across ``num_runs`` runs. The queries stop after each run and
    resume from their checkpoints in the next.
    """
    spark = archive_df.sparkSession
    replay_dir = Folder(spark, new_scratch_path(spark, "replay"))
    pending_dir = replay_dir / "waiting"
    input_dir = replay_dir / "arrived"
    assigned_df = archive_df.withColumn("sitting", F.floor(F.rand(seed=0) * num_runs))
    assigned_df.write.partitionBy("sitting").parquet(pending_dir.path)
    input_dir.create()
    for partition in (f"sitting={run_index}" for run_index in range(num_runs)):
        if pending_dir.has(partition):
            pending_dir.move(partition, input_dir, partition)
        else:
            archive_df.limit(0).write.parquet(f"{input_dir.path}/{partition}")
        stream_df = read_parquet_stream(spark, input_dir.path, archive_df.schema)
        await_all(
            [start_query(warehouse, stream_df) for start_query in query_factories]
        )

"""Stream sources and an idempotent snapshot sink.

Every job keeps Spark's checkpoint of consumed input, and its sink writes each
micro-batch as snapshot number ``batch_id``.  A replayed batch finds its
snapshot committed and does nothing, so stops, restarts and replays never lose
or double-count input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery.schemas import TABLES
from rookery.session import configure
from rookery.sources.tables import committed_snapshots, write_snapshot


def table_source(path: str) -> str:
    """A stream source path for a stored table: its folder, or a glob matching
    only the one file when the table is a single Parquet file."""
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return path[: -len(".parquet")] + "[.]parquet"
    return path


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream of files (new files are new input)."""
    configure(spark)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_source(path))


def has_version(spark: SparkSession, table_root: str, version: int) -> bool:
    return any(v == version for v, _ in committed_snapshots(spark, table_root))


def snapshot_sink(table_root: str):
    """foreachBatch function writing each micro-batch result as snapshot ``batch_id``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if has_version(spark, table_root, batch_id):
            return
        write_snapshot(batch, table_root, batch_id)

    return sink


def start(writer, checkpoint: str, processing_time: str | None = None):
    """Start a stream and return its query.

    With ``processing_time`` (such as '1 minute') the stream keeps running and
    picks up new files at that interval; without it, it drains the input
    available now and stops.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    return writer.trigger(availableNow=True).start()


def run_available(writer, checkpoint: str) -> None:
    """Start a stream that drains the input available now, and wait for it."""
    query = start(writer, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

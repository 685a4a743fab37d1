"""File streams, exactly-once sinks and snapshot tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

COMMITS = "commits"
COMMIT_SCHEMA = "version long, path string"

# Files taken into one micro-batch; a large backlog is worked off in several batches.
DEFAULT_MAX_FILES_PER_TRIGGER = 1000


def arriving_files(spark: SparkSession, landing: str, schema: T.StructType, file_format: str = "parquet",
                   max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
                   options: dict | None = None) -> DataFrame:
    """A stream over the files that appear under ``landing`` (one level of sub-folders included).

    The schema is declared, never inferred, so every batch has the same types.
    """
    reader = spark.readStream.format(file_format).schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(landing)


def _trigger(writer, once: bool, interval: str):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)


def append_to_table(rows: DataFrame, table: str, checkpoint: str, once: bool = True,
                    interval: str = "1 minute", name: str | None = None) -> StreamingQuery:
    """Append each batch's rows to a Parquet table.

    The file sink records every committed batch in the table's own log, and
    readers of the table see only committed files, so rows are added exactly
    once across failures and restarts.
    """
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, once, interval).start(table)


def _commits(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{table}/{COMMITS}")
    except AnalysisException:  # the commit list does not exist before the first batch
        return None


def _snapshot_writer(table: str):
    def write(batch: DataFrame, epoch: int) -> None:
        attempt = f"{table}/epoch={epoch}/attempt={uuid.uuid4().hex}"
        batch.write.parquet(attempt)
        spark = batch.sparkSession
        # Versions belong to the table: epochs start again when a job gets a new checkpoint.
        commits = _commits(spark, table)
        latest = commits.agg(F.max("version")).first()[0] if commits else None
        commit = spark.createDataFrame([((latest or 0) + 1, attempt)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(f"{table}/{COMMITS}")
    return write


def keep_snapshot(totals: DataFrame, table: str, checkpoint: str, once: bool = True,
                  interval: str = "1 minute", name: str | None = None) -> StreamingQuery:
    """Keep the complete result of a streaming aggregation as the latest snapshot of ``table``.

    Every micro-batch writes the full current result to a fresh folder and then
    records it in the table's commit list.  A batch replayed after a failure
    writes an identical snapshot under a new folder, so a snapshot is never
    half-read and nothing is counted twice.  The aggregation state itself is
    kept in ``checkpoint``.
    """
    writer = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_snapshot_writer(table)))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, once, interval).start()


def start_batches(rows: DataFrame, checkpoint: str, write, once: bool = True,
                  interval: str = "1 minute") -> StreamingQuery:
    """Hand each micro-batch and its number to ``write``, which must bear being called again with the same batch."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, once, interval).start()


def read_snapshot(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The latest committed snapshot of a table kept by ``keep_snapshot`` (empty before the first batch)."""
    commits = _commits(spark, table)
    latest = commits.orderBy(F.desc("version")).first() if commits else None
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest["path"])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with ``once=True`` to process everything available, then raise its error if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")

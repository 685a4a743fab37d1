"""Results computed once and kept as files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quipu.session import shared_root

# A side of a join is broadcast only when its written row count is at most this.
DEFAULT_BROADCAST_ROWS = 1_000_000


def written_once(df: DataFrame, packed: bool = True) -> DataFrame:
    """Compute ``df`` now, keep it as Parquet in the shared folder and return the written table.

    Unlike a cached frame it belongs to this call alone: later queries on the same files compute from the files.
    Without ``packed`` values are written at full width.  Spark deals files to tasks by size, so a task then gets about
    as many bytes in memory as on disk, not many times more.
    """
    path = f"{shared_root(df.sparkSession)}/computed/{uuid.uuid4().hex}"
    writer = df.write if packed else df.write.option("compression", "none").option("parquet.enable.dictionary", "false")
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Compute a small side once and broadcast it only when its size is proven small.

    The side is written once and counted; one of at most ``max_rows`` rows is
    marked for broadcast.  With a larger one the join is a shuffle join
    (adaptive execution still splits skewed keys).
    """
    written = written_once(df)
    return F.broadcast(written) if written.count() <= max_rows else written

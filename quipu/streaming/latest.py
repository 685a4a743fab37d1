"""Tables that keep the latest version of every key, updated as batches of rows arrive.

A table is dealt into buckets by key.  A batch adds one file of changes to each bucket that it touches; a bucket with many
of them is rewritten as one whole file.  Readers take the latest version of each key over a bucket's files.  As taking a
maximum twice changes nothing, a batch that runs again after a failure does no harm.

Each commit is one small file that names all files of the table, so readers see whole batches only.  Files that a commit
no longer names stay, since earlier readers may still use them.  A table has one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quipu.operators.relational import latest_row_per_key
from quipu.streaming.core import start_batches

FILES_SCHEMA = "bucket int, path string, version long"
BUCKETS = 64
MOST_CHANGES = 8  # files of a bucket before it is rewritten as one


def table_files(spark: SparkSession, table: str) -> tuple[int, list]:
    """The number of the latest commit (0 before the first) and the files that it names, a few for each bucket."""
    try:
        commits = spark.read.schema(FILES_SCHEMA).parquet(f"{table}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, []
    latest = commits.agg(F.max("version")).first()[0] or 0
    return latest, commits.where(F.col("version") == latest).select("bucket", "path").collect()


def _write(rows: DataFrame, table: str) -> list[tuple[int, str]]:
    """Write rows that have a column ``bucket``, one file for each; the buckets and their folders."""
    folder = f"{table}/rows/{uuid.uuid4().hex}"
    rows.repartition("bucket").write.partitionBy("bucket").parquet(folder)
    written = rows.sparkSession.read.schema("bucket int").option("basePath", folder).parquet(folder)
    return [(r.bucket, f"{folder}/bucket={r.bucket}") for r in written.distinct().collect()]


def merge_latest(batch: DataFrame, table: str, key: list[str], version: list[str], buckets: int = BUCKETS) -> None:
    """Add the rows of ``batch`` to ``table``; of each key the row with the largest ``version`` counts.

    ``key`` and ``version`` together are all columns.  Nulls are equal in keys and below every value in versions.
    ``buckets`` may change between batches.
    """
    spark = batch.sparkSession
    in_bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
    changes = _write(latest_row_per_key(batch, key, version).withColumn("bucket", in_bucket), table)
    if not changes:
        return
    number, files = table_files(spark, table)
    files = [(f.bucket, f.path) for f in files] + changes
    held = {}
    for bucket, path in files:
        held.setdefault(bucket, []).append(path)
    full = {bucket for bucket, paths in held.items() if len(paths) > MOST_CHANGES}
    if full:
        rows = spark.read.schema(batch.schema).parquet(*[path for bucket, path in files if bucket in full])
        files = [f for f in files if f[0] not in full] + _write(
            latest_row_per_key(rows, key, version).withColumn("bucket", in_bucket), table)
    spark.createDataFrame([(*f, number + 1) for f in files], FILES_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{table}/commits")


def read_latest(spark: SparkSession, table: str, schema: T.StructType, key: list[str], version: list[str]) -> DataFrame:
    """The latest version of every key in a table kept by ``keep_latest`` (empty before the first batch)."""
    _, files = table_files(spark, table)
    if not files:
        return spark.createDataFrame([], schema)
    return latest_row_per_key(spark.read.schema(schema).parquet(*[f.path for f in files]), key, version)


def keep_latest(rows: DataFrame, table: str, checkpoint: str, key: list[str], version: list[str], once: bool = True,
                interval: str = "1 minute") -> StreamingQuery:
    """Keep the latest version of every key of a stream in ``table``.  A batch writes its own rows and the buckets that
    have grown full; the stream itself has no state."""
    return start_batches(rows, checkpoint, lambda batch, _: merge_latest(batch, table, key, version), once, interval)

"""Files that each hold one JSON array of records.

Spark's JSON writer produces JSON Lines, and reading JSON Lines with
``multiLine`` silently returns one row per file.  Here each input partition is
written as files that each hold one array: records are serialised on the JVM with
``to_json`` (accented text stays as characters, null fields are kept), and a
tiny per-partition step adds the brackets and commas.  No shuffle is needed.  A
file with an array is always read by one task, so a partition with many records
is written as several files.
The bracket-and-comma step works on Arrow batches with Arrow's own string
kernels, so no record becomes a Python object.
"""

from __future__ import annotations

from typing import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORDS_PER_FILE = 100_000

def _as_array_lines(size: int):
    """Records as lines of arrays of ``size`` records: the first of an array follows ``[``, every other one ``,``, and a
    line ``]`` closes it.  The last array of a partition may be shorter; a partition without records becomes ``[]``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lines(values: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([values], ["value"])

        held, written = 0, False  # records of the open array, and whether there was one before
        for batch in batches:
            records = batch.column("record")
            while len(records):
                part, records = records.slice(0, size - held), records.slice(size - held)
                if not held:
                    yield lines(pc.binary_join_element_wise("[", part.slice(0, 1), ""))
                yield lines(pc.binary_join_element_wise(",", part.slice(0 if held else 1), ""))
                held, written = held + len(part), True
                if held == size:
                    yield lines(pa.array(["]"]))
                    held = 0
        if held or not written:
            yield lines(pa.array(["]" if held else "[]"]))
    return run


def write_json_records(df: DataFrame, path: str, mode: str = "errorifexists", array: bool = True,
                       records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write ``df`` as JSON array files of at most ``records_per_file`` records, with null fields kept.

    With ``array=False`` the files are JSON Lines (one record per line) instead.
    """
    if not array:
        df.write.mode(mode).option("ignoreNullFields", "false").json(path)
        return
    records = df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                                  {"ignoreNullFields": "false"}).alias("record"))
    lines = records.mapInArrow(_as_array_lines(records_per_file), "value string")
    # A full array has one line more than records, so every file ends where its array does.
    lines.write.mode(mode).option("maxRecordsPerFile", records_per_file + 1).text(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | None = None,
                      array: bool = True) -> DataFrame:
    """Read files that each hold one JSON array; every array element becomes a row.
    With ``array=False`` read JSON Lines."""
    reader = spark.read.option("multiLine", array)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)

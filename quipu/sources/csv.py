"""CSV sources and sinks.

Raw exports arrive as CSV with a header, separated by commas or semicolons, in
UTF-8 or Latin-1.  Columns are found by their header, so extra and reordered
columns do no harm.  Where encodings or headers differ between files, a first
pass over the lines describes every file - whether all its bytes are valid
UTF-8, and where its header puts each column - and the second reads each row by
the description of its file; no list of files reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quipu.sources.written import checked_broadcast, written_once

LATIN_1 = "ISO-8859-1"  # Spark rejects the alias "latin1"
UTF_8 = "UTF-8"

# Text keeps its leading and trailing blanks (` VT`, `LIMA `), and quotes inside quoted text are doubled.
_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def _text(raw: DataFrame, position: int) -> Column:
    name = raw.columns[position].replace("`", "``")
    return F.col(f"`{name}`")


def _by_header(raw: DataFrame, names: list[str], schema: T.StructType, text=_text) -> DataFrame:
    """The columns of ``schema`` from text columns with the given header names; what does not parse is null."""
    places = {name.lstrip("\ufeff").strip(): i for i, name in enumerate(names)}
    missing = [f.name for f in schema.fields if f.name not in places]
    if missing:
        raise ValueError(f"columns missing from the CSV header: {', '.join(missing)}")
    return raw.select([(text(raw, places[f.name]) if isinstance(f.dataType, T.StringType)
                        else text(raw, places[f.name]).try_cast(f.dataType)).alias(f.name) for f in schema.fields])


def read_csv(spark: SparkSession, paths, schema: T.StructType | None = None, sep: str = ",",
             encoding: str = UTF_8, header: bool = True) -> DataFrame:
    """CSV files.  With a ``schema`` its columns are taken by header name, or by place without a header;
    without one, types are inferred.  Files read together must have the same header."""
    reader = (spark.read.option("header", header).option("sep", sep).option("encoding", encoding)
              .option("enforceSchema", False).options(**_OPTIONS))
    if schema is None:
        return reader.option("inferSchema", True).csv(paths)
    if not header:
        return reader.schema(schema).csv(paths)
    raw = reader.csv(paths)
    return _by_header(raw, raw.columns, schema)


def describe_files(spark: SparkSession, path: str, columns: list[str], sep: str = ",") -> DataFrame:
    """One row for each CSV file under ``path``: ``file``, ``utf8``, ``width`` and the ``places`` of the ``columns``.

    A file is UTF-8 if all its bytes are valid UTF-8, else Latin-1.  A place counts from 1; 0 is a missing column.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"))
    # Tasks number their rows in reading order, so the lowest number in a file's first block is its header.
    header = F.min(F.when(F.col("block") == 0, F.struct("row", F.col("value").cast("binary").alias("bytes"))))
    files = written_once(lines.groupBy("file").agg(F.bool_and(F.is_valid_utf8("value")).alias("utf8"),
                                                   header.alias("header")))
    text = F.when(F.col("utf8"), F.decode("header.bytes", UTF_8)).otherwise(F.decode("header.bytes", LATIN_1))
    files = files.select("file", "utf8", F.ltrim(text, F.lit("\ufeff")).alias("header")).withColumn(
        "width", F.size(F.split("header", f"[{sep}]")))
    most = files.agg(F.max("width")).first()[0] or 1
    fields = F.from_csv("header", ", ".join(f"h{i} string" for i in range(most)), {"sep": sep, "escape": '"'})
    names = F.transform(F.array(*[fields[f"h{i}"] for i in range(most)]), lambda n: F.trim(n))
    places = F.array(*[F.array_position("names", F.lit(c)).cast("int") for c in columns])
    return files.withColumn("names", names).select("file", "utf8", "width", places.alias("places"))


def read_csv_any_encoding(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Every CSV file under ``path``, sub-folders included, with the columns of ``schema``; what does not parse is null.

    Files may differ in their encoding (UTF-8 or Latin-1), in the order of their columns and in further columns.  A
    file that lacks a column of ``schema`` is an error.  The rows are parsed now, once, and kept as Parquet: jobs read
    them several times, and a filter on a column would otherwise decode it again for each mention.
    """
    columns = [f.name for f in schema.fields]
    files = describe_files(spark, path, columns, sep)
    lacking = files.where(F.array_contains("places", 0)).orderBy("file").first()
    if lacking:
        missing = [c for c, place in zip(columns, lacking.places) if not place]
        raise ValueError(f"columns missing from the header of {lacking.file}: {', '.join(missing)}")
    width = files.agg(F.max("width")).first()[0] or 1
    fields = [f"c{i}" for i in range(width)]
    raw = (spark.read.schema(", ".join(f"{c} string" for c in fields)).option("header", True).option("sep", sep)
           .option("encoding", LATIN_1).option("recursiveFileLookup", True).options(**_OPTIONS).csv(path))
    rows = raw.select(F.array(*fields).alias("fields"), F.col("_metadata.file_path").alias("file")).join(
        checked_broadcast(files), "file")

    def field(i: int, kind: T.DataType) -> Column:
        read = F.element_at("fields", F.col("places")[i])
        if not isinstance(kind, T.StringType):
            return read.try_cast(kind)  # numbers and dates are ASCII, alike in both encodings
        beyond_ascii = F.octet_length(read) > F.length(read)
        return F.when(F.col("utf8") & beyond_ascii, F.decode(F.encode(read, LATIN_1), UTF_8)).otherwise(read)

    return written_once(rows.select([field(i, f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]))


def read_csv_lenient(spark: SparkSession, paths, schema: T.StructType, required: list[str],
                     sep: str = ",") -> DataFrame:
    """Read with ``schema`` but keep only rows whose ``required`` fields parse.

    Every field is first read as text, then cast with ``try_cast``; a row
    whose required field is missing or does not parse is skipped, as a
    hand-written mapper would skip a short or malformed line.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = read_csv(spark, paths, schema=as_text, sep=sep)
    typed = raw.select([
        (F.col(f.name) if isinstance(f.dataType, T.StringType)
         else F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})")).alias(f.name)
        for f in schema.fields])
    for name in required:
        typed = typed.where(F.col(name).isNotNull())
    return typed


def write_csv(df: DataFrame, path: str, sep: str = ",", encoding: str = UTF_8, mode: str = "errorifexists",
              single_file: bool = False, partition_by: list[str] | None = None) -> None:
    """Write with a header, keeping blanks around text.  ``single_file`` is for small reports only;
    ``partition_by`` writes one sub-folder per value, so later reads filtering on it skip the others."""
    out = df.coalesce(1) if single_file else df
    writer = (out.write.mode(mode).option("header", True).option("sep", sep).option("encoding", encoding)
              .options(**_OPTIONS))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)

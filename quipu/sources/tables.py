"""The four raw exports and their declared schemas.

Raw tables are read with a declared schema rather than an inferred one, so a
file whose values happen to look like timestamps or numbers never changes the
column types downstream (``HORA`` of the accident reports is text, not a time).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quipu.sources.csv import read_csv_any_encoding

SEISMIC_EVENTS = "seismic_events"
ROAD_ACCIDENTS = "road_accidents"
SCHOOL_CENSUS = "school_census"
POWER_BILLING = "power_billing"

_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SEISMIC_SCHEMA = _schema([
    ("FECHA_UTC", _L), ("HORA_UTC", _L), ("FECHA_CORTE", _L), ("UBIGEO", _S), ("ANIO", _L),
    ("DEPARTAMENTO", _S), ("PROVINCIA", _S), ("TIPO", _S), ("FRECUENCIA_PRINCIPAL", _D),
    ("DURACION", _D), ("ENERGIA", _D), ("VOLCAN", _S),
])

# Every field of an accident report is text; typing happens in the cleaning step.
ACCIDENTS_SCHEMA = _schema([(name, _S) for name in (
    "FECHA", "DEPARTAMENTO", "MODALIDAD", "CODIGO_VIA", "KILOMETRO", "FALLECIDOS", "HERIDOS", "HORA")])

CENSUS_SCHEMA = _schema(
    [("cod_mod", _L)]
    + [(name, _S) for name in ("cen_edu", "nivel", "gestion", "dpto", "prov", "dist", "area")]
    + [(name, _L) for name in (
        "docentes_hombres", "docentes_mujeres", "docentes_nombrados", "docentes_contratados", "docentes_total",
        "docentes_25_menos_anios", "docentes_26_35_anios", "docentes_36_45_anios", "docentes_46_55_anios",
        "docentes_56_65_anios", "docentes_66_a_mas_anios")]
)

BILLING_SCHEMA = _schema([
    ("MES_FACTURACION", _S), ("FECHA_EMISION", _S), ("FECHA_CORTE", _S), ("COD_EMPRESA", _S),
    ("RAZON_SOCIAL", _S), ("GRUPO", _S), ("COD_TARIFA", _L), ("ATARIFA", _S), ("USO", _S),
    ("COD_SIS_ELECTR", _S), ("SUMINISTROS", _L), ("PROMEDIO_CONSUMO", _D),
])

RAW_SCHEMAS = {
    SEISMIC_EVENTS: SEISMIC_SCHEMA,
    ROAD_ACCIDENTS: ACCIDENTS_SCHEMA,
    SCHOOL_CENSUS: CENSUS_SCHEMA,
    POWER_BILLING: BILLING_SCHEMA,
}


# Columns of the CSV exports are parted by commas, except:
RAW_SEPARATORS = {ROAD_ACCIDENTS: ";"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder: ``<dir>/<name>.parquet``, or for a raw export without it ``<dir>/<name>.csv``.

    The four raw exports are read with their declared schema; any other table
    with the schema stored in its files.  CSV columns are found by their header.
    """
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(table_path(tables_dir, name))
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_csv_any_encoding(spark, f"{tables_dir.rstrip('/')}/{name}.csv", schema,
                                 RAW_SEPARATORS.get(name, ","))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table; with ``partition_by`` one sub-folder per value, so reads that
    filter on those columns prune whole folders."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)

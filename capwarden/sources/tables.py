"""Table scans of the landed extracts with their declared schemas and column contract."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from capwarden import specs

PAGES_AT_ONCE = 16
# Bytes of a compressed column that the scan of pages keeps in one piece.
PIECE_BYTES = 256 * 1024


class ColumnContractError(ValueError):
    """A source lacks a column its contract declares."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None, **options) -> DataFrame:
    """Reads one landed table; ``columns`` prunes the scan to the named columns, ``options`` go to the reader."""
    df = spark.read.options(**options).parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def conform(df: DataFrame, schema: T.StructType, exclude=()) -> DataFrame:
    """Applies a column contract: every declared column must exist (case-sensitive), extras are
    dropped, and the result has the declared order and types."""
    present = set(df.columns)
    wanted = [f for f in schema.fields if f.name not in exclude]
    missing = [f.name for f in wanted if f.name not in present]
    if missing:
        raise ColumnContractError(f"missing source columns: {', '.join(missing)}")
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in wanted])


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    """Registry extract (provider sites) under its declared all-text schema."""
    return conform(read_table(spark, root, "provider_sites"), specs.REGISTRY_SCHEMA)


def read_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Installed-capacity extract under its declared all-text schema."""
    return conform(read_table(spark, root, "capacity_reports"), specs.CAPACITY_SCHEMA)


def read_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Raw API pages, ``PAGES_AT_ONCE`` of them in a task's memory at a time.

    A page body has megabytes, and Spark's scans hold 4,096 rows at once unless
    the session says otherwise.  The scan therefore belongs to a session of its
    own with the same settings but for this one, and is handed over as a view.

    All bodies of a row group may be unpacked into one array, which needs as much
    free memory in a row.  The packed bytes are therefore read in small pieces
    that the garbage collector can move; it leaves large ones where they are.
    """
    scans, name = spark.newSession(), f"feed_pages_{uuid.uuid4().hex}"
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            scans.conf.set(key, value)
    scans.conf.set("spark.sql.parquet.columnarReaderBatchSize", PAGES_AT_ONCE)
    pieces = {"parquet.read.allocation.size": PIECE_BYTES, "parquet.hadoop.vectored.io.enabled": False}
    read_table(scans, root, "feed_pages", **pieces).createGlobalTempView(name)
    shared = f"{spark.conf.get('spark.sql.globalTempDatabase')}.{name}"
    pages = spark.table(shared)
    spark.catalog.dropGlobalTempView(name)
    return pages


def read_run_history(spark: SparkSession, root: str) -> DataFrame:
    return conform(read_table(spark, root, "run_history"), specs.RUN_LOG_SCHEMA)


def run_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The columns the capacity fact needs, read with the declared schema; the scan reads only them."""
    return read_capacity(spark, root).select("ingest_ord", "nit_ips", "nom_grupo_capacidad",
                                             "nom_descripcion_capacidad", "num_cantidad_capacidad_instalada",
                                             "fecha_corte")


def run_conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """The registry extract under its column contract: declared columns, in order, as text."""
    return read_registry(spark, root)


def stream_table(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """The table ``name`` under ``root`` as a stream, be it one file or a folder of part files.

    Spark streams folders only, so a single file is picked out of ``root`` by its name.
    """
    path = f"{root}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)

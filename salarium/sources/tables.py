"""Table access: Parquet inputs, headed CSV, managed tables and views."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Scan headed CSV files.  Without a schema the types are inferred (an extra pass).

    Columns are matched by the names in the header, whatever their order.  A
    header that lacks a column or has an unknown one is refused, and so are
    files whose headers differ in order.  Quoted fields may hold commas,
    doubled quotes and line breaks, so each file is read by one task; text
    keeps its outer spaces and backslashes.
    """
    reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"', mode="FAILFAST", enforceSchema=False)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    wanted = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    header = reader.csv(path).columns  # reads the first lines only
    if sorted(header) != sorted(wanted.names):
        raise ValueError(f"the header has {sorted(header)}, not {sorted(wanted.names)}")
    return reader.schema(StructType([wanted[name] for name in header])).csv(path).select(*wanted.names)


_MOVING = threading.Lock()


def save_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the managed table ``name`` with ``df`` and return a reader of it.

    An in-memory catalog forgets its tables when the session ends, but their
    folders stay.  If one is in the way, the database's new tables go to a
    fresh folder under the warehouse, and the old files are left alone.  With
    a lasting catalog such a folder is an error.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.saveAsTable(name)
    except PySparkException as exc:
        if "LOCATION_ALREADY_EXISTS" not in str(exc) or spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            raise
        with _MOVING:
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            spark.sql(f"ALTER DATABASE {spark.catalog.currentDatabase()} SET LOCATION '{warehouse}/tables-{uuid.uuid4().hex}'")
            writer.saveAsTable(name)
    spark.catalog.refreshTable(name)
    return scan_table(spark, name)


def create_view(spark: SparkSession, name: str, select_sql: str, persistent: bool = True) -> DataFrame:
    """``CREATE OR REPLACE VIEW name AS select_sql`` and return the view.

    A persistent view may only read catalog tables; use ``persistent=False``
    for a session-scoped view over temporary data.
    """
    kind = "VIEW" if persistent else "TEMPORARY VIEW"
    spark.sql(f"CREATE OR REPLACE {kind} {name} AS {select_sql}")
    return scan_table(spark, name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table or view by name."""
    return spark.table(name)


def list_columns(spark: SparkSession, name: str) -> DataFrame:
    """Column names of a table or view, one ``col_name`` row each."""
    return spark.sql(f"SHOW COLUMNS IN {name}")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    The directory comes from the session: the configured
    ``spark.checkpoint.dir`` (stable across applications, so streaming
    progress survives restarts), else the one set with
    ``SparkContext.setCheckpointDir``.  Only a local-mode session without
    either gets a fresh private folder, so streaming progress and snapshots
    always live on storage every executor can reach.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="salarium-"))
        base = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    base = base.rstrip("/")
    return "/".join([base, *parts]) if parts else base


def values_frame(spark: SparkSession, names: Sequence[str], rows: Sequence[Sequence]) -> DataFrame:
    """A small DataFrame of literal rows, built inside the JVM (a local relation).

    For declared vocabularies and grids; no data passes through Python
    workers.  ``rows`` must not be empty.
    """
    structs = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))

"""Reading input tables and writing versioned output tables.

Output tables are directories of immutable versions::

    <table>/v000001/...   <- older version
    <table>/v000002/...   <- current: newest version with a _SUCCESS marker

A writer puts each new version in a fresh directory; Spark's commit protocol
writes ``_SUCCESS`` only after every task has committed, so readers resolving
the current version see either the old table or the complete new one, never a
half-applied merge.  Old versions are kept for readers still using them and
for rollback; removing them is a retention decision left to the operator.

Listing goes through Hadoop's FileSystem API, so the same code works on HDFS,
object stores and local disks.  One writer per table is assumed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail.schemas import BRONZE_SCHEMA

_VERSION = re.compile(r"^v(\d{6,})$")


def read_input(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``tables_dir``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_states(spark: SparkSession, path: str) -> DataFrame:
    """Read a bronze table by path with its declared schema (no inference)."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(path)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def _versions(spark: SparkSession, root: str) -> list[int]:
    """All version numbers under ``root``, complete or not, in order."""
    fs, hroot, _ = _fs_and_path(spark, root)
    if not fs.exists(hroot):
        return []
    names = [_VERSION.match(x.getPath().getName()) for x in fs.listStatus(hroot) if x.isDirectory()]
    return sorted(int(x.group(1)) for x in names if x)


def _version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:06d}"


def claim_version(spark: SparkSession, root: str) -> int:
    """The next free version number, kept from later writers even if its version is never completed."""
    version = max(_versions(spark, root), default=0) + 1
    fs, path, _ = _fs_and_path(spark, _version_path(root, version))
    fs.mkdirs(path)
    return version


def current_version_path(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version of a table, or None if there is none."""
    paths = (_version_path(root, x) for x in reversed(_versions(spark, root)))
    return next((x for x in paths if path_exists(spark, f"{x}/_SUCCESS")), None)


def stage(df: DataFrame, root: str, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a hidden staging folder under ``root`` and read it back.

    Cuts lineage on shared storage: later actions read the staged files instead
    of recomputing, and a lost executor does not send the job back to its
    inputs.  Returns the staged DataFrame and its folder, which the caller
    removes with ``remove_own_folder`` once it is no longer needed.
    """
    path = f"{root.rstrip('/')}/_staging/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path), path


def staged_before(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, str] | None:
    """What an earlier try of the same step staged in full under ``name``, if it did."""
    path = f"{root.rstrip('/')}/_staging/{name}"
    return (spark.read.parquet(path), path) if path_exists(spark, f"{path}/_SUCCESS") else None


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder the caller created earlier in the same run.

    Only for scratch output the pipeline itself wrote (such as a micro-batch's
    staging folder); never for a path that came from an argument or the data.
    """
    fs, hpath, _ = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What a job has written to ``path``; no rows if it had nothing to write."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def table_exists(spark: SparkSession, root: str) -> bool:
    return current_version_path(spark, root) is not None


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The current version of a versioned table."""
    path = current_version_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version of table {root}")
    return spark.read.parquet(path)


def commit_table(df: DataFrame, root: str, partition_by: Sequence[str] = (),
                 version: int | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root``; returns its path.

    ``version`` completes a version that was claimed before.
    """
    spark = df.sparkSession
    if version is None:
        version = max(_versions(spark, root), default=0) + 1
    path = _version_path(root, version)
    write_partitioned(df, path, partition_by)
    if partition_by and spark.read.schema(df.schema).parquet(path).isEmpty():
        # No rows make no partitions and so no files; one empty file keeps the columns.
        spark.createDataFrame([], df.schema).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str) -> None:
    """Overwrite ``path``, with the rows of a partition gathered first.

    Each partition then gets one file, or several if it is large, rather than
    one from every task.
    """
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("overwrite").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_partitioned(df: DataFrame, path: str,
                       partition_by: Sequence[str] = ("ingest_date", "ingest_hour")) -> None:
    """Append rows to a partitioned Parquet table (the batch path into bronze), those of a partition gathered first.

    Do not mix batch appends into a folder that a streaming file sink owns:
    readers of such a folder follow the sink's commit log and would not see them.
    """
    df.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def register_table(spark: SparkSession, name: str, root: str) -> DataFrame:
    """Expose the current version of a table under a catalog name for ``spark.table``/SQL."""
    df = read_table(spark, root)
    df.createOrReplaceTempView(name)
    return df


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table by catalog name."""
    return spark.table(name)


def work_root(spark: SparkSession) -> str:
    """Shared folder for the pipeline's output tables: the session's warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/contrail"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder named by the cluster in ``spark.checkpoint.dir``.

    When the session has none (a bare local session), a folder under the
    warehouse is registered so that lineage cuts and stream checkpoints still
    land on shared storage.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")

"""Streaming sources over landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail.sources.tables import is_folder


def stream_files(spark: SparkSession, directory: str, schema: T.StructType,
                 file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files landing in ``directory``.

    The file source tracks processed files in the query's checkpoint, so each
    landed file is read exactly once across restarts.  ``file_glob`` limits the
    source to matching file names.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(directory)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet table ``name``, be it one file or a folder of part files.

    Spark streams folders only, so a single file is watched for in its parent.
    """
    file = f"{name}.parquet"
    path = f"{tables_dir.rstrip('/')}/{file}"
    if is_folder(spark, path):
        return stream_files(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return stream_files(spark, tables_dir, schema, file, max_files_per_trigger)


def apply_trigger(writer, every: str | None, available_now: bool):
    """Process what is available and stop, or run a micro-batch every ``every``."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=every or "60 seconds")

"""Building a Spark session configured for the pipeline."""

from __future__ import annotations

import shutil
import tempfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

# Settings the pipeline relies on.  UTC keeps dates and hours of epoch times
# stable; AQE coalesces small shuffle partitions and splits skewed ones.
PIPELINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state on local disk with changes logged, rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Starting point for large clusters (hundreds of executors, tens of TB of
# bronze).  Shuffles start wide and adaptive execution coalesces them to about
# 256 MB per task; Parquet scans split at 256 MB; a shuffle partition five times
# the median and above 512 MB counts as skewed and is split in joins.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
}


def build_session(app_name: str = "contrail", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the pipeline's settings applied.

    ``master`` is only set when given, so a cluster submit keeps its own.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**PIPELINE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


#: Applications whose executors have the package.
_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Let the executors' Python workers import this package, once per application."""
    application = spark.sparkContext.applicationId
    if application not in _sent:
        spark.sparkContext.addPyFile(_archive())
        _sent.add(application)


@lru_cache(maxsize=1)
def _archive() -> str:
    package = Path(__file__).resolve().parent
    return shutil.make_archive(f"{tempfile.mkdtemp(prefix='contrail-')}/contrail", "zip", package.parent, package.name)

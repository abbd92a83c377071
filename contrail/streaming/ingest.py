"""Live ingest: landed feed bodies to the bronze table, exactly once.

Each micro-batch parses the bodies that landed since the last batch on the
executors, stamps the batch time as ``ingested_at`` and appends the reports to
bronze, partitioned by ingest date and hour.  The file sink's commit log and
the source's checkpoint make a restart neither lose nor repeat a body.  A
body landed twice under two ids is two inputs and contributes twice.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from contrail.schemas import BRONZE_COLUMNS
from contrail.sources.snapshots import parse_payloads
from contrail.sources.tables import read_written
from contrail.streaming.sources import apply_trigger

METRICS_NAME = "ingest_batch"


def bronze_rows(bodies: DataFrame) -> DataFrame:
    """Reports of a stream of bodies, ingested at the micro-batch time."""
    return parse_payloads(bodies, ingested=F.current_timestamp()).select(*BRONZE_COLUMNS)


def ingest_stream(bodies: DataFrame, bronze_path: str, checkpoint: str,
                  every: str = "60 seconds", available_now: bool = False) -> StreamingQuery:
    """Start the ingest query; the row count of each batch is observed as a metric."""
    rows = bronze_rows(bodies).observe(METRICS_NAME, F.count(F.lit(1)).alias("rows"))
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy("ingest_date", "ingest_hour")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return apply_trigger(writer, every, available_now).start()


class BatchCounts(StreamingQueryListener):
    """Appends the counts of every ingest micro-batch to a Parquet table as the batch ends.

    A query's own progress list forgets all but its latest batches.
    """

    SCHEMA = "run_id string, batch_id long, bodies_read long, rows_ingested long"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.ended = spark, path, threading.Event()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        observed = (progress.observedMetrics or {}).get(METRICS_NAME)
        if observed is not None:
            row = (str(progress.runId), int(progress.batchId), int(progress.numInputRows), int(observed["rows"]))
            self.spark.createDataFrame([row], self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.set()


def ingest_landed(bodies: DataFrame, bronze_path: str, checkpoint: str, counts_path: str) -> DataFrame:
    """Ingest all bodies that have landed, then stop; returns batch_id, bodies_read and rows_ingested of this run.

    The counts of every batch are kept in the table at ``counts_path``.
    """
    spark = bodies.sparkSession
    counts = BatchCounts(spark, counts_path)
    spark.streams.addListener(counts)
    try:
        query = ingest_stream(bodies, bronze_path, checkpoint, available_now=True)
        query.awaitTermination()
        counts.ended.wait(60)
    finally:
        spark.streams.removeListener(counts)
    batches = read_written(spark, counts_path, T.StructType.fromDDL(counts.SCHEMA)).where(F.col("run_id") == str(query.runId))
    return batches.select("batch_id", "bodies_read", "rows_ingested").distinct()

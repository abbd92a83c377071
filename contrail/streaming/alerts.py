"""Live alerts: single-report anomalies raised as bronze reports arrive.

Emergency squawks, extreme vertical rates and unusual speeds look at one
report only, so the stream needs no state between reports: every batch is a
stateless projection, appended to the alerts table.  The source checkpoint
and the file sink's commit log evaluate each report exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.anomalies import single_report_anomalies
from contrail.streaming.sources import apply_trigger


def alert_stream(states: DataFrame, alerts_path: str, checkpoint: str,
                 every: str = "60 seconds", available_now: bool = False) -> StreamingQuery:
    writer = (
        single_report_anomalies(states).writeStream.format("parquet")
        .option("path", alerts_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return apply_trigger(writer, every, available_now).start()

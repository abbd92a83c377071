"""Incidents: the repeated anomalies of an aircraft, merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import INCIDENTS, IncidentRules

#: From the least to the gravest.
SEVERITIES = ("MEDIUM", "HIGH", "CRITICAL")


def anomaly_incidents(anomalies: DataFrame, rules: IncidentRules = INCIDENTS) -> DataFrame:
    """One row per run of anomalies of one aircraft and type without a longer break than ``rules.quiet_s``.

    Anomalies of one snapshot time are merged before the window, so the window
    of an address that many vehicles share holds one row per snapshot time.
    Anomalies without an address count as one aircraft's.
    """
    rank = F.array_position(F.array(*map(F.lit, SEVERITIES)), F.col("anomaly_severity"))
    moments = anomalies.groupBy("icao24", "anomaly_type", "api_timestamp").agg(F.max(rank).alias("rank"), F.max("callsign").alias("callsign"))
    order = Window.partitionBy("icao24", "anomaly_type").orderBy("api_timestamp")
    breaks = (F.col("api_timestamp") - F.lag("api_timestamp").over(order) > rules.quiet_s).cast("int")
    return (
        moments.withColumn("breaks", F.coalesce(breaks, F.lit(0)))
        .withColumn("incident", F.sum("breaks").over(order))
        .groupBy("icao24", "anomaly_type", "incident")
        .agg(F.min("api_timestamp").alias("start_ts"), F.max("api_timestamp").alias("end_ts"), F.count("*").alias("report_count"),
             F.max("rank").alias("rank"), F.max("callsign").alias("callsign"))
        .select("icao24", "anomaly_type", "start_ts", "end_ts", "report_count",
                F.get(F.array(*map(F.lit, SEVERITIES)), (F.col("rank") - 1).cast("int")).alias("anomaly_severity"), "callsign")
    )

"""Trend marts over the gold tables, published as views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import MARTS, MartRules

AIRPORT_MART = "fct_airport_daily"
ANOMALY_MART = "fct_anomaly_summary"


def _by_airport():
    return Window.partitionBy("airport_icao").orderBy("flight_date")


def rolling_movements(stats: DataFrame, rules: MartRules = MARTS) -> DataFrame:
    """rolling_avg: mean total_movements over this row and up to 6 before it, per airport."""
    frame = _by_airport().rowsBetween(-(rules.rolling_rows - 1), Window.currentRow)
    return stats.withColumn("rolling_avg", F.avg("total_movements").over(frame))


def day_over_day(stats: DataFrame) -> DataFrame:
    """day_over_day_change: total_movements minus the airport's previous row; null on its first."""
    return stats.withColumn(
        "day_over_day_change", F.col("total_movements") - F.lag("total_movements").over(_by_airport())
    )


def fct_airport_daily(stats: DataFrame, rules: MartRules = MARTS) -> DataFrame:
    """Daily airport stats plus a rolling average and the change from the previous row.

    Both windows count rows, not days: missing dates are skipped, and an
    airport's first rows use shorter frames.  They share one window spec, so
    one exchange serves both; each airport holds one row per day of history.
    """
    return day_over_day(rolling_movements(stats, rules))


def anomaly_counts(anomalies: DataFrame, date_col: str = "detection_date") -> DataFrame:
    """Occurrences per date, type and severity; null values form their own groups."""
    return anomalies.groupBy(date_col, "anomaly_type", "anomaly_severity").agg(
        F.count(F.lit(1)).alias("occurrence_count")
    )


def flag_high_alert_days(counts: DataFrame, date_col: str = "detection_date") -> DataFrame:
    """high_alert_day: true on every row of a date with any severity exactly 'CRITICAL'."""
    per_date = Window.partitionBy(date_col)
    critical = F.coalesce(F.col("anomaly_severity") == F.lit("CRITICAL"), F.lit(False))
    return counts.withColumn("high_alert_day", F.max(critical).over(per_date))


def fct_anomaly_summary(anomalies: DataFrame, date_col: str = "detection_date") -> DataFrame:
    """Anomaly counts per date, type and severity with the high-alert flag."""
    return flag_high_alert_days(anomaly_counts(anomalies, date_col), date_col)


def anomaly_counts_by_event_date(anomalies: DataFrame) -> DataFrame:
    """The anomaly summary bucketed by the UTC day the reports happened."""
    from contrail.functions.clock import epoch_date

    dated = anomalies.withColumn("event_date", epoch_date(F.col("api_timestamp")))
    return fct_anomaly_summary(dated, "event_date")


def publish_marts(airport_mart: DataFrame | None = None,
                  anomaly_mart: DataFrame | None = None) -> None:
    """Make the marts queryable by name with ``spark.sql``."""
    if airport_mart is not None:
        airport_mart.createOrReplaceTempView(AIRPORT_MART)
    if anomaly_mart is not None:
        anomaly_mart.createOrReplaceTempView(ANOMALY_MART)

"""The nightly batch: bronze -> silver -> gold -> marts, with its gates and tests.

Each step is a function of DataFrames and table locations, so a scheduler can
run them separately (with retries) or ``run_nightly_batch`` can run them in
order.  Every table write goes through ``commit_table``: readers see the old
version until the new one is complete.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.config import QUALITY
from contrail.operators import marts, quality, rollups
from contrail.operators.anomalies import detect_anomalies
from contrail.operators.merge import assert_unique_keys, merge_by_key
from contrail.operators.segments import reconstruct_flights
from contrail.schemas import CONGESTION_KEYS, FLIGHT_COLUMNS
from contrail.sources.tables import commit_table, read_table, remove_own_folder, stage, table_exists


@dataclass(frozen=True)
class Warehouse:
    """Locations of the pipeline's output tables under one root folder."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    @property
    def flights(self) -> str:
        return self.path("silver_flights")

    @property
    def anomalies(self) -> str:
        return self.path("silver_anomalies")

    @property
    def airport_stats(self) -> str:
        return self.path("daily_airport_stats")

    @property
    def carriers(self) -> str:
        return self.path("carrier_performance")

    @property
    def congestion(self) -> str:
        return self.path("airspace_congestion")


def replay_run_time(states: DataFrame) -> dt.datetime:
    """The nightly run that follows the newest ingest day: 02:00 UTC the day after it.

    Used as the default clock when a job is replayed over a stored bronze
    table.  One max over the ingest partition column.
    """
    newest = states.agg(F.max("ingest_date")).first()[0]
    day = (newest or dt.date(1970, 1, 1)) + dt.timedelta(days=1)
    return dt.datetime(day.year, day.month, day.day, 2, 0, 0, tzinfo=dt.timezone.utc)


def run_silver(states: DataFrame, airports: DataFrame, flights_root: str,
               existing: DataFrame | None = None) -> DataFrame:
    """Rebuild flights from bronze and merge them into the silver flights table.

    Stops when the bronze schema is wrong or the rebuilt flights repeat a
    flight_id.  The target is ``existing`` when given, else the table's current
    version; a missing table is created, partitioned by flight_date.
    """
    quality.enforce_schema(states)
    spark = states.sparkSession
    # The rebuilt flights feed a key check and the merge: stage them once on
    # shared storage so neither recomputes them from bronze.
    rebuilt, staged_at = stage(reconstruct_flights(states, airports), flights_root, f"rebuilt-{uuid.uuid4().hex}")
    assert_unique_keys(rebuilt, ["flight_id"], "rebuilt flights")
    if existing is not None:
        target = existing.select(*FLIGHT_COLUMNS)
    elif table_exists(spark, flights_root):
        target = read_table(spark, flights_root).select(*FLIGHT_COLUMNS)
    else:
        target = rebuilt.limit(0)
    merged = merge_by_key(target, rebuilt.select(*FLIGHT_COLUMNS), ["flight_id"])
    commit_table(merged, flights_root, ["flight_date"])
    remove_own_folder(spark, staged_at)
    return read_table(spark, flights_root).select(*FLIGHT_COLUMNS)


def run_anomalies(states: DataFrame, anomalies_root: str, detected_at: dt.datetime) -> DataFrame:
    """Detect anomalies over raw bronze and replace the anomalies table whole; a wrong bronze schema stops it."""
    quality.enforce_schema(states)
    found = detect_anomalies(states, F.lit(detected_at).cast("timestamp"))
    commit_table(found, anomalies_root, ["detection_date"])
    return read_table(states.sparkSession, anomalies_root).select(*found.columns)


def run_airport_stats(flights: DataFrame, stats_root: str) -> DataFrame:
    stats = rollups.daily_airport_stats(flights)
    commit_table(stats, stats_root, ["flight_date"])
    return read_table(flights.sparkSession, stats_root).select(*stats.columns)


def run_carriers(flights: DataFrame, carriers_root: str) -> DataFrame:
    perf = rollups.carrier_performance(flights)
    commit_table(perf, carriers_root, ["flight_date"])
    return read_table(flights.sparkSession, carriers_root).select(*perf.columns)


def merge_congestion(cells: DataFrame, congestion_root: str,
                     existing: DataFrame | None = None) -> DataFrame:
    """Merge fresh congestion cells into the congestion table, null cells matched safely.

    A missing table is created, partitioned by hour_date.
    """
    spark = cells.sparkSession
    if existing is not None:
        target = existing
    elif table_exists(spark, congestion_root):
        target = read_table(spark, congestion_root)
    else:
        target = None
    merged = cells if target is None else merge_by_key(target.select(*cells.columns), cells, CONGESTION_KEYS)
    commit_table(merged, congestion_root, ["hour_date"])
    return read_table(spark, congestion_root).select(*cells.columns)


def run_gold(flights: DataFrame, states: DataFrame, wh: Warehouse) -> dict[str, DataFrame]:
    """Rebuild airport and carrier tables from silver; merge fresh congestion from bronze."""
    return {
        "daily_airport_stats": run_airport_stats(flights, wh.airport_stats),
        "carrier_performance": run_carriers(flights, wh.carriers),
        "airspace_congestion": merge_congestion(rollups.airspace_congestion(states), wh.congestion),
    }


def build_marts(airport_stats: DataFrame, anomalies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build both marts and publish them as views."""
    airport_mart = marts.fct_airport_daily(airport_stats)
    anomaly_mart = marts.fct_anomaly_summary(anomalies)
    marts.publish_marts(airport_mart, anomaly_mart)
    return airport_mart, anomaly_mart


_REPORT_SCHEMA = "step int, name string, status string, detail string"


def run_nightly_batch(spark: SparkSession, states: DataFrame, airports: DataFrame,
                      existing_flights: DataFrame | None, wh: Warehouse,
                      as_of: dt.date, detected_at: dt.datetime,
                      min_rows: int = QUALITY.min_daily_rows) -> DataFrame:
    """Volume gate, silver flights, anomalies, gold tables, marts and their tests, in order.

    Returns one report row per step.  A failed gate stops the run: later steps
    are reported as skipped and nothing is written.  Failing mart tests raise
    ``QualityCheckFailed`` after all six have run.
    """
    steps = ["volume_gate", "silver_flights", "anomalies", "gold_tables", "marts", "mart_tests"]
    report: list[tuple[int, str, str, str]] = []
    gate = quality.check_daily_volume(states, as_of, min_rows).first()
    gate_detail = f"{gate['row_count']} rows on {gate['check_date']}, minimum {gate['min_rows']}"
    if not gate["passed"]:
        report.append((1, steps[0], "failed", gate_detail))
        report += [(i + 2, s, "skipped", "stopped by the volume gate") for i, s in enumerate(steps[1:])]
        return spark.createDataFrame(report, _REPORT_SCHEMA)
    report.append((1, steps[0], "passed", gate_detail))
    flights = run_silver(states, airports, wh.flights, existing_flights)
    report.append((2, steps[1], "done", wh.flights))
    anomalies = run_anomalies(states, wh.anomalies, detected_at)
    report.append((3, steps[2], "done", wh.anomalies))
    gold = run_gold(flights, states, wh)
    report.append((4, steps[3], "done", ", ".join(gold)))
    airport_mart, anomaly_mart = build_marts(gold["daily_airport_stats"], anomalies)
    report.append((5, steps[4], "done", f"{marts.AIRPORT_MART}, {marts.ANOMALY_MART}"))
    tests = quality.mart_tests(airport_mart, anomaly_mart)
    quality.enforce_report(tests, "mart tests", "test_name")
    report.append((6, steps[5], "passed", "6 tests"))
    return spark.createDataFrame(report, _REPORT_SCHEMA)



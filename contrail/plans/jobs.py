"""Runnable jobs over a folder of input tables.

Each function takes a session and the folder holding the Parquet tables
(``live_states``, ``snapshots``, ``airports``, ``flight_log``,
``anomaly_log``) and returns the job's result as a DataFrame.  Jobs that
write tables put them under a fresh run folder in the session's warehouse and
return the rows read back from what they committed.

Jobs that need a clock (run time, "now", an as-of date) default to replaying
the nightly run that follows the newest ingest day (see ``replay_run_time``),
so a replay over stored data is deterministic.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import airport_ops, anomalies as anom
from contrail.operators import baselines, delays, marts, outlines, quality, rollups, shared_addresses, states as st
from contrail.operators import segments as seg
from contrail.operators.airports import state_nearest_airport as nearest_airport_of_positions
from contrail.operators.connections import best_connections as connections_of
from contrail.operators.corridors import common_corridors as corridors_of
from contrail.operators.holding import holding_loops as loops_of
from contrail.operators.incidents import anomaly_incidents as incidents_of
from contrail.operators.separation import separation_losses as losses_of
from contrail.operators.turnarounds import turnarounds as turnarounds_of
from contrail.plans import nightly
from contrail.plans.incremental import FlightStore
from contrail.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, CONGESTION_COLUMNS, SNAPSHOT_SCHEMA
from contrail.sources.snapshots import parse_snapshots as parse_snapshot_rows
from contrail.sources.snapshots import rejected_snapshots
from contrail.sources.tables import checkpoint_root, commit_table, read_input, read_table, read_written, work_root
from contrail.streaming import alerts as live_alerts
from contrail.streaming import congestion as live_congestion
from contrail.streaming import ingest as live_ingest
from contrail.streaming import silences as live_silences
from contrail.streaming.sources import stream_table


def _run_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def _run_root(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run's output tables, under the session's warehouse."""
    return f"{work_root(spark)}/{job}/{run_id or _run_id()}"


def _stream_run(spark: SparkSession, job: str) -> tuple[str, str]:
    """Output folder and checkpoint folder of one run of a streaming job.

    The checkpoint lives in the cluster's checkpoint folder, under the same run id.
    """
    run_id = _run_id()
    return _run_root(spark, job, run_id), f"{checkpoint_root(spark)}/{job}/{run_id}"


def _states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "live_states")


def _airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "airports")


def _flight_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "flight_log")


def _anomaly_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "anomaly_log")


def _as_timestamp(value: dt.datetime):
    return F.lit(value).cast("timestamp")


# ---------------------------------------------------------------- anomalies

def emergency_squawks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports squawking 7500, 7600 or 7700, as CRITICAL anomalies."""
    return anom.emergency_squawks(_states(spark, tables_dir))


def extreme_vertical_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airborne reports climbing or descending faster than 25 m/s."""
    return anom.extreme_vertical_rates(_states(spark, tables_dir))


def unusual_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airborne reports above 350 m/s, or below 50 m/s above 6000 m."""
    return anom.unusual_speeds(_states(spark, tables_dir))


def rapid_altitude_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airborne reports more than 500 m below the previous altitude, still above 1000 m."""
    return anom.rapid_altitude_drops(_states(spark, tables_dir))


def signal_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airborne reports after 5 to 60 minutes of silence from the same transponder."""
    return anom.signal_gaps(_states(spark, tables_dir))


def detect_anomalies(spark: SparkSession, tables_dir: str,
                     detected_at: dt.datetime | None = None) -> DataFrame:
    """The nightly anomaly job: all five rules, stamped, replacing the anomalies table."""
    states = _states(spark, tables_dir)
    run_time = detected_at or nightly.replay_run_time(states)
    root = _run_root(spark, "detect_anomalies")
    return nightly.run_anomalies(states, f"{root}/silver_anomalies", run_time)


def anomaly_counts_by_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly counts per day the reports happened, with a critical-day flag."""
    found = anom.find_anomalies(_states(spark, tables_dir))
    return marts.anomaly_counts_by_event_date(found).select(
        "event_date", "anomaly_type", "anomaly_severity", "occurrence_count", "high_alert_day"
    )


def anomaly_summary_from_states(spark: SparkSession, tables_dir: str,
                                detected_at: dt.datetime | None = None) -> DataFrame:
    """Detect anomalies, replace the anomalies table, then publish and return the summary mart."""
    stored = detect_anomalies(spark, tables_dir, detected_at)
    summary = marts.fct_anomaly_summary(stored)
    marts.publish_marts(anomaly_mart=summary)
    return summary


def anomalies_by_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored anomalies attached to the flights they occurred in, per type and severity."""
    return rollups.anomalies_by_flight(_anomaly_log(spark, tables_dir), _flight_log(spark, tables_dir))


def anomalies_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalies per route and type with the share of the route's flights affected."""
    return rollups.anomalies_by_route(_anomaly_log(spark, tables_dir), _flight_log(spark, tables_dir))


def anomalies_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalies per carrier, run date, type and severity, with aircraft involved."""
    return rollups.anomalies_by_carrier(_anomaly_log(spark, tables_dir))


def mart_anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The anomaly summary mart over the stored anomalies, published as a view."""
    summary = marts.fct_anomaly_summary(_anomaly_log(spark, tables_dir))
    marts.publish_marts(anomaly_mart=summary)
    return summary


def anomaly_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated anomalies of an aircraft merged into incidents; stops on a bronze schema mismatch."""
    states = _states(spark, tables_dir)
    quality.enforce_schema(states)
    return incidents_of(anom.find_anomalies(states))


def altitude_speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airborne reports whose altitude or speed is far from the past week's in the same piece of airspace."""
    return baselines.altitude_speed_outliers(_states(spark, tables_dir))


def separation_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters in which two airborne aircraft came closer than the separation minima."""
    return losses_of(read_input(spark, tables_dir, "terminal_states"))


def holding_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft that circle near an airport, from the fast terminal-area feed."""
    return loops_of(read_input(spark, tables_dir, "terminal_states"), _airports(spark, tables_dir))


# ---------------------------------------------------------------- reports and flights

def dedupe_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report per aircraft and snapshot time, preferring a located, latest copy."""
    return st.dedupe_states(_states(spark, tables_dir))


def clean_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated reports with an aircraft and a usable position."""
    return st.clean_states(_states(spark, tables_dir))


def split_shared_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports with the number of the vehicle that sent them, where several share one transponder address."""
    return shared_addresses.split_shared_addresses(_states(spark, tables_dir))


def track_outlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The few reports of each flight from which its position at any report follows within 2 km."""
    return outlines.track_outlines(_states(spark, tables_dir))


def common_corridors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest series of one-degree cells that at least 1% of the flights follow one after the other."""
    return corridors_of(_states(spark, tables_dir))


def states_in_bbox(spark: SparkSession, tables_dir: str, lamin: float | None = None,
                   lamax: float | None = None, lomin: float | None = None,
                   lomax: float | None = None) -> DataFrame:
    """Reports inside an optional latitude/longitude box (bounds inclusive)."""
    return st.states_in_bbox(_states(spark, tables_dir), lamin, lamax, lomin, lomax)


def segment_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight starts, segment numbers and flight ids of every cleaned report."""
    return seg.segment_states(_states(spark, tables_dir))


def flight_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every segment summarised as a flight record, before the validity filter."""
    return seg.flight_segments(_states(spark, tables_dir), _airports(spark, tables_dir))


def state_nearest_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest airport within 50 km of every distinct reported position."""
    return nearest_airport_of_positions(_states(spark, tables_dir), _airports(spark, tables_dir))


def reconstruct_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all valid flights from bronze and write them as the silver flights table.

    Stops on a bronze schema mismatch; replaces the table whole, partitioned by flight_date.
    """
    states = _states(spark, tables_dir)
    quality.enforce_schema(states)
    flights = seg.reconstruct_flights(states, _airports(spark, tables_dir))
    root = _run_root(spark, "reconstruct_flights")
    commit_table(flights, f"{root}/silver_flights", ["flight_date"])
    return read_table(spark, f"{root}/silver_flights").select(*flights.columns)


def incremental_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take bronze in day by day, each run with that day's reports and the stored state; returns the flights table."""
    states, airports = _states(spark, tables_dir), _airports(spark, tables_dir)
    store = FlightStore(spark, _run_root(spark, "incremental_flights"))
    for (day,) in states.select("ingest_date").distinct().orderBy("ingest_date").collect():
        store.take_in(states.where(F.col("ingest_date") == day), airports)
    return store.flights()


def upsert_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild flights from bronze and merge them by flight_id into the existing flights."""
    root = _run_root(spark, "upsert_flights")
    return nightly.run_silver(_states(spark, tables_dir), _airports(spark, tables_dir),
                              f"{root}/silver_flights", existing=_flight_log(spark, tables_dir))


def route_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, aircraft, mean duration and distance per directed airport pair."""
    return rollups.route_stats(_flight_log(spark, tables_dir))


def aircraft_daily_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, minutes and distance per aircraft and day."""
    return rollups.aircraft_daily_utilization(_flight_log(spark, tables_dir))


def turnarounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time on the ground between a landing and the next take-off from the same airport."""
    return turnarounds_of(_states(spark, tables_dir), _airports(spark, tables_dir))


def on_time_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delays and on-time rates per airport, carrier and direction, against the timetable."""
    return airport_ops.on_time_performance(_flight_log(spark, tables_dir), read_input(spark, tables_dir, "timetable"))


def delay_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each flight's departure delay came from the aircraft's flight before, and where it began."""
    return delays.delay_propagation(_flight_log(spark, tables_dir), read_input(spark, tables_dir, "timetable"))


def best_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The connections between all airports, changes included, that no other connection of the day beats."""
    return connections_of(read_input(spark, tables_dir, "timetable"))


def airport_ops_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements, turnarounds and nearby anomalies per airport and day; stops on a bronze schema mismatch."""
    states, airports = _states(spark, tables_dir), _airports(spark, tables_dir)
    quality.enforce_schema(states)
    stats = rollups.daily_airport_stats(seg.reconstruct_flights(states, airports))
    return airport_ops.airport_ops_report(stats, turnarounds_of(states, airports), anom.find_anomalies(states), airports)


# ---------------------------------------------------------------- gold and marts

def daily_airport_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily airport table from the silver flights, replacing the table whole."""
    root = _run_root(spark, "daily_airport_stats")
    return nightly.run_airport_stats(_flight_log(spark, tables_dir), f"{root}/daily_airport_stats")


def carrier_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily carrier table from the silver flights, replacing the table whole."""
    root = _run_root(spark, "carrier_performance")
    return nightly.run_carriers(_flight_log(spark, tables_dir), f"{root}/carrier_performance")


def mart_airport_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport trend mart over the silver flights, published as a view."""
    mart = marts.fct_airport_daily(rollups.daily_airport_stats(_flight_log(spark, tables_dir)))
    marts.publish_marts(airport_mart=mart)
    return mart


def mart_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six data tests on both marts, one row per test."""
    airport_mart = marts.fct_airport_daily(rollups.daily_airport_stats(_flight_log(spark, tables_dir)))
    anomaly_mart = marts.fct_anomaly_summary(_anomaly_log(spark, tables_dir))
    return quality.mart_tests(airport_mart, anomaly_mart)


def airspace_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct airborne aircraft, mean altitude and speed per cell, date and hour."""
    return rollups.airspace_congestion(_states(spark, tables_dir))


def approx_airspace_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airspace congestion with sketched distinct aircraft counts."""
    return rollups.approx_airspace_congestion(_states(spark, tables_dir))


def upsert_congestion(spark: SparkSession, tables_dir: str, table_root: str) -> DataFrame:
    """Merge freshly computed congestion cells from bronze into the congestion table at ``table_root``.

    The table is created, partitioned by hour_date, when absent; cells are
    matched null-safely on (hour_date, ingest_hour, grid_lat, grid_lon).
    """
    return nightly.merge_congestion(rollups.airspace_congestion(_states(spark, tables_dir)), table_root)


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild airport and carrier tables from silver flights; merge fresh congestion.

    Returns one row per gold table: its name, location and committed row count.
    """
    wh = nightly.Warehouse(_run_root(spark, "gold_refresh"))
    gold = nightly.run_gold(_flight_log(spark, tables_dir), _states(spark, tables_dir), wh)
    paths = {"daily_airport_stats": wh.airport_stats, "carrier_performance": wh.carriers,
             "airspace_congestion": wh.congestion}
    rows = [(name, paths[name], df.count()) for name, df in gold.items()]
    return spark.createDataFrame(rows, "table_name string, location string, row_count long")


def nightly_airport_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge rebuilt flights into silver, rebuild airport stats, publish the trend mart."""
    wh = nightly.Warehouse(_run_root(spark, "nightly_airport_trends"))
    flights = nightly.run_silver(_states(spark, tables_dir), _airports(spark, tables_dir), wh.flights,
                                 existing=_flight_log(spark, tables_dir))
    stats = nightly.run_airport_stats(flights, wh.airport_stats)
    mart = marts.fct_airport_daily(stats)
    marts.publish_marts(airport_mart=mart)
    return mart


def nightly_carrier_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge rebuilt flights into silver, then rebuild the carrier table."""
    wh = nightly.Warehouse(_run_root(spark, "nightly_carrier_performance"))
    flights = nightly.run_silver(_states(spark, tables_dir), _airports(spark, tables_dir), wh.flights,
                                 existing=_flight_log(spark, tables_dir))
    return nightly.run_carriers(flights, wh.carriers)


def nightly_batch_run(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                      min_rows: int | None = None) -> DataFrame:
    """The whole nightly run in order; returns one report row per step."""
    states = _states(spark, tables_dir)
    run_time = nightly.replay_run_time(states)
    as_of = as_of or run_time.date()
    wh = nightly.Warehouse(_run_root(spark, "nightly_batch_run"))
    kwargs = {} if min_rows is None else {"min_rows": min_rows}
    return nightly.run_nightly_batch(spark, states, _airports(spark, tables_dir), _flight_log(spark, tables_dir),
                                     wh, as_of, run_time, **kwargs)


# ---------------------------------------------------------------- ingest and streams

def parse_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed feed body parsed into typed reports with ingest partitions."""
    return parse_snapshot_rows(read_input(spark, tables_dir, "snapshots"))


def quarantine_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every feed body and state array that ingest skips to a quarantine table, with the reason."""
    root = _run_root(spark, "quarantine_snapshots")
    commit_table(rejected_snapshots(read_input(spark, tables_dir, "snapshots")), f"{root}/quarantine")
    return read_table(spark, f"{root}/quarantine")


def _run_stream(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed snapshots into a bronze table and return what was appended."""
    root, checkpoint = _stream_run(spark, "stream_ingest_snapshots")
    bodies = stream_table(spark, tables_dir, "snapshots", SNAPSHOT_SCHEMA)
    live_ingest.ingest_landed(bodies, f"{root}/live_states", checkpoint, f"{root}/batches")
    return spark.read.schema(BRONZE_SCHEMA).parquet(f"{root}/live_states").select(*BRONZE_COLUMNS)


def ingest_batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live ingest over the landed snapshots and report rows appended per micro-batch."""
    root, checkpoint = _stream_run(spark, "ingest_batch_metrics")
    bodies = stream_table(spark, tables_dir, "snapshots", SNAPSHOT_SCHEMA, max_files_per_trigger=1)
    return live_ingest.ingest_landed(bodies, f"{root}/live_states", checkpoint, f"{root}/batches")


def stream_anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream bronze reports through the single-report rules into an alerts table."""
    root, checkpoint = _stream_run(spark, "stream_anomaly_alerts")
    reports = stream_table(spark, tables_dir, "live_states", BRONZE_SCHEMA)
    q = live_alerts.alert_stream(reports, f"{root}/alerts", checkpoint, available_now=True)
    _run_stream(q)
    return read_written(spark, f"{root}/alerts", anom.single_report_anomalies(reports).schema).select(*anom.ANOMALY_COLUMNS)


def stream_silence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream bronze reports into the table of silence alerts and return its final state."""
    root, checkpoint = _stream_run(spark, "stream_silence_alerts")
    reports = stream_table(spark, tables_dir, "live_states", BRONZE_SCHEMA)
    _run_stream(live_silences.silence_stream(reports, root, checkpoint, available_now=True))
    return live_silences.silence_alerts(spark, root)


def stream_live_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream bronze reports into the live congestion table and return its final cells."""
    root, checkpoint = _stream_run(spark, "stream_live_congestion")
    reports = stream_table(spark, tables_dir, "live_states", BRONZE_SCHEMA)
    q = live_congestion.live_congestion_stream(
        reports, f"{root}/cell_aircraft", f"{root}/airspace_congestion", checkpoint, available_now=True)
    _run_stream(q)
    cells = live_congestion.cells_from_pairs(live_congestion.cell_aircraft_totals(_states(spark, tables_dir)))
    return read_written(spark, f"{root}/airspace_congestion", cells.schema).select(*CONGESTION_COLUMNS)


# ---------------------------------------------------------------- checks

def bronze_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-by-field comparison of bronze with the expected 22-field schema."""
    return quality.check_schema(_states(spark, tables_dir))


def bronze_volume_gate(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                       min_rows: int = quality.QUALITY.min_daily_rows) -> DataFrame:
    """Reports ingested the day before ``as_of`` against the nightly minimum."""
    states = _states(spark, tables_dir)
    as_of = as_of or nightly.replay_run_time(states).date()
    return quality.check_daily_volume(states, as_of, min_rows)


def bronze_freshness(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None,
                     max_age_s: int = quality.QUALITY.max_age_s) -> DataFrame:
    """Age of the newest ingested report and whether the feed is healthy."""
    states = _states(spark, tables_dir)
    now = now or nightly.replay_run_time(states)
    return quality.check_freshness(states, now, max_age_s)

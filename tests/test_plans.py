"""Physical-plan properties: no Python evaluation, pruned and pushed scans, bounded shuffles."""

from __future__ import annotations

import datetime as dt

import pytest

from contrail.operators import quality
from contrail.operators.states import states_in_bbox
from contrail.plans import jobs
from contrail.sources.tables import read_input

PLANNED = ["dedupe_states", "clean_states", "segment_states", "flight_segments", "state_nearest_airport",
           "emergency_squawks", "rapid_altitude_drops", "signal_gaps", "anomaly_counts_by_event_date",
           "airspace_congestion", "approx_airspace_congestion", "route_stats", "anomalies_by_flight",
           "anomalies_by_route", "anomalies_by_carrier", "mart_airport_daily", "mart_anomaly_summary",
           "parse_snapshots", "mart_tests"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_box_filter_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    df = states_in_bbox(read_input(spark, sf001, "live_states"), lamin=40.0, lamax=50.0, lomin=-5.0)
    plan = _plan(df)
    assert "GreaterThanOrEqual(latitude,40.0)" in plan and "LessThanOrEqual(latitude,50.0)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.airspace_congestion(spark, sf001))
    read_schema = [line for line in plan.split("\n") if "ReadSchema" in line or "FileScan" in line][0]
    assert "callsign" not in read_schema and "sensors" not in read_schema


def test_volume_gate_filters_on_the_ingest_partition(spark, sf001, tmp_path):
    states = read_input(spark, sf001, "live_states")
    bronze = str(tmp_path / "bronze")
    states.write.partitionBy("ingest_date", "ingest_hour").parquet(bronze)
    gated = quality.check_daily_volume(spark.read.parquet(bronze), dt.date(2026, 3, 10))
    plan = _plan(gated)
    assert "PartitionFilters: [isnotnull(ingest_date" in plan
    want = states.where("ingest_date = date'2026-03-09'").count()
    assert gated.first().row_count == want


def test_flight_building_scans_bronze_once(spark, sf001):
    from contrail.operators.segments import summarize_track_pieces
    from contrail.operators.states import clean_states

    plan = _plan(summarize_track_pieces(clean_states(read_input(spark, sf001, "live_states"))))
    assert plan.count("FileScan parquet") == 1
    # Reports cross two exchanges (dedupe, pieces); the third carries partial
    # flight records, and the final merge reuses its partitioning.
    assert plan.count("Exchange hashpartitioning(icao24") == 3

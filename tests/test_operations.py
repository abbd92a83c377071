"""Turnarounds, incidents, separation losses, rejected feed bodies, punctuality and the airport report."""

from __future__ import annotations

import json
import math
from collections import defaultdict

from contrail.operators.airport_ops import on_time_performance
from contrail.operators.holding import holding_loops
from contrail.operators.incidents import anomaly_incidents
from contrail.operators.separation import separation_losses
from contrail.operators.states import clean_states
from contrail.operators.turnarounds import turnarounds
from contrail.plans import jobs
from contrail.sources.tables import read_input
from rows import state, states_df, track


def _km(a, b) -> float:
    (lat1, lon1), (lat2, lon2) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 12742 * math.asin(math.sqrt(min(1, h)))


def test_turnarounds_match_a_walk_along_each_track(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        states, airports = read_input(spark, tables, "live_states"), read_input(spark, tables, "airports").collect()

        def nearest(report):
            km, _, icao = min((_km((report.latitude, report.longitude), (a.lat, a.lon)), a.ordinal, a.icao) for a in airports)
            return icao if km <= 50 else None

        tracks = defaultdict(list)
        for r in clean_states(states).where("on_ground IS NOT NULL").orderBy("icao24", "api_timestamp").collect():
            tracks[r.icao24].append(r)
        expected = set()
        for icao, reports in tracks.items():
            landed = None
            for before, r in zip(reports, reports[1:]):
                if r.on_ground and not before.on_ground:
                    landed = r if r.api_timestamp - before.api_timestamp <= 600 else None
                elif before.on_ground and not r.on_ground:
                    if landed and r.api_timestamp - before.api_timestamp <= 600 and nearest(landed) and nearest(landed) == nearest(before):
                        expected.add((icao, nearest(landed), landed.api_timestamp, r.api_timestamp))
                    landed = None
        found = jobs.turnarounds(spark, tables).collect()
        assert expected
        assert {tuple(r)[:4] for r in found} == expected and len(found) == len(expected)


def test_a_stay_is_a_turnaround_only_if_both_ends_were_seen(spark):
    airports = spark.createDataFrame([("EGLL", 51.4775, -0.4614, 1)], "icao string, lat double, lon double, ordinal int")
    air, ground = {"on_ground": False}, {"on_ground": True}
    rows = track("aaaaaa", 3000, [dict(air), dict(ground), {"on_ground": None}, dict(ground), dict(air)])
    rows += track("bbbbbb", 3000, [{**air, "at": 3000}, {**ground, "at": 3600}, {**ground, "at": 90000}, {**air, "at": 90600}])
    rows += track("cccccc", 3000, [{**air, "at": 3000}, {**ground, "at": 3601}, {**air, "at": 3700}])
    rows += track("dddddd", 3000, [dict(ground), dict(air), dict(ground)])
    found = turnarounds(states_df(spark, rows), airports).orderBy("icao24").collect()
    assert [tuple(r) for r in found] == [("aaaaaa", "EGLL", 3060, 3240, 3.0), ("bbbbbb", "EGLL", 3600, 90600, 1450.0)]


def test_incidents_merge_repeats_until_a_long_break(spark):
    rows = [("a", "X", t, severity, sign) for t, severity, sign in [
        (0, "MEDIUM", None), (600, "CRITICAL", "BAW1"), (600, "CRITICAL", "BAW1"), (1200, "HIGH", None), (1801, "HIGH", None)]]
    rows += [(None, "X", 0, "MEDIUM", None), (None, "X", 60, "MEDIUM", None), ("a", "Y", 0, "HIGH", None)]
    found = anomaly_incidents(spark.createDataFrame(rows, "icao24 string, anomaly_type string, api_timestamp long, anomaly_severity string, callsign string"))
    assert {tuple(r) for r in found.collect()} == {
        ("a", "X", 0, 1200, 3, "CRITICAL", "BAW1"), ("a", "X", 1801, 1801, 1, "HIGH", None),
        (None, "X", 0, 60, 2, "MEDIUM", None), ("a", "Y", 0, 0, 1, "HIGH", None),
    }


def test_separation_losses_match_a_comparison_of_all_pairs(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        at = defaultdict(list)
        for r in clean_states(read_input(spark, tables, "terminal_states")).collect():
            if r.on_ground is False and r.baro_altitude is not None and not math.isnan(r.baro_altitude):
                at[r.api_timestamp].append(r)
        times = defaultdict(dict)
        for t, reports in at.items():
            for a in reports:
                for b in reports:
                    km = _km((a.latitude, a.longitude), (b.latitude, b.longitude))
                    if a.icao24 < b.icao24 and km < 9.26 and abs(a.baro_altitude - b.baro_altitude) < 300:
                        times[a.icao24, b.icao24][t] = km
        expected = []
        for pair, found in times.items():
            run = []
            for t in [*sorted(found), None]:
                if run and (t is None or t - run[-1] > 60):
                    expected.append((*pair, run[0], run[-1], len(run), round(min(found[x] for x in run), 6)))
                    run = []
                run.append(t)
        result = sorted((*tuple(r)[:5], round(r.closest_km, 6)) for r in jobs.separation_losses(spark, tables).collect())
        assert expected and result == sorted(expected)


def test_separation_holds_at_the_date_line_and_the_pole(spark):
    rows = [state(icao24=i, latitude=lat, longitude=lon) for i, lat, lon in [
        ("a", 10.0, 179.99), ("b", 10.0, -179.99), ("c", 89.99, 0.0), ("d", 89.99, 180.0), ("e", 10.0, 179.8)]]
    rows.append(state(icao24="f", latitude=10.0, longitude=179.99, baro_altitude=3300.0))
    found = separation_losses(states_df(spark, rows + rows))
    assert {tuple(r)[:2] for r in found.collect()} == {("a", "b"), ("c", "d")}


def test_punctuality_matches_each_plan_once(spark):
    flights = spark.createDataFrame(
        [("f1", "KVA1", "AAAA", "BBBB", 3600, 7200), ("f2", "KVA1", "AAAA", "CCCC", 90000, 93600), ("f3", "KVA1", "AAAA", "BBBB", 9000, 12600), ("f4", None, "AAAA", "BBBB", 3600, 7200)],
        "flight_id string, callsign string, origin_airport string, dest_airport string, departure_ts long, arrival_ts long")
    plans = spark.createDataFrame(
        [(1, "KVA1", "AAAA", "BBBB", 3000, 6000), (2, "KVA1", "AAAA", "BBBB", 88200, 92000)],
        "schedule_id long, callsign string, origin_airport string, dest_airport string, sched_departure_ts long, sched_arrival_ts long")
    found = {(r.airport_icao, r.direction): tuple(r)[3:] for r in on_time_performance(flights, plans).collect()}
    assert found == {("AAAA", "departure"): (2, 0, 20.0, 30.0, 0.5), ("BBBB", "arrival"): (2, 1, 20.0, 20.0, 0.0)}


def test_airport_report_adds_up(spark, sf001):
    report = jobs.airport_ops_report(spark, sf001).collect()
    flights = jobs.reconstruct_flights(spark, sf001)
    assert len({(r.report_date, r.airport_icao) for r in report}) == len(report)
    assert sum(r.num_departures for r in report) == flights.where("origin_airport IS NOT NULL").count()
    assert sum(r.num_arrivals for r in report) == flights.where("dest_airport IS NOT NULL").count()
    assert sum(r.turnarounds for r in report) == jobs.turnarounds(spark, sf001).count()
    assert all((r.avg_ground_minutes is None) == (r.turnarounds == 0) and r.critical_anomalies <= r.anomalies for r in report)


def test_only_a_full_circle_near_an_airport_is_a_loop(spark):
    airports = spark.createDataFrame([("EGLL", 51.4775, -0.4614, 1)], "icao string, lat double, lon double, ordinal int")
    hold = [0, 60, 120, 180, 180, 180, 180, 240, 300, 0, 0, 0]
    tracks = {"circle": [*hold, *hold], "direct": [90] * 24, "weaves": [0, 90, 180, 90] * 6, "remote": [*hold, *hold]}
    rows = [r for name, headings in tracks.items() for r in track(
        name, 3000, [{"true_track": float(h), "latitude": 10.0 if name == "remote" else 51.4775} for h in headings], step=20)]
    rows += track("silent", 3000, [{"true_track": float(h), "at": 3000 + 20 * i + 300 * (i > 5)} for i, h in enumerate(hold)])
    found = holding_loops(states_df(spark, rows + rows), airports).collect()
    assert [(r.icao24, r.airport_icao, r.direction, r.loops) for r in found] == [("circle", "EGLL", "right", 2)]

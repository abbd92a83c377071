"""Best connections and common corridors on dense made-up timetables and tracks, against their SQL."""

from __future__ import annotations

import random

from compare import compare, duckdb_for
from rows import states_df, track

from contrail.operators.connections import best_connections
from contrail.operators.corridors import common_corridors
from contrail.plans.oracle import load_oracle_sql

DAY = 1775001600  # a midnight in UTC
TIMETABLE = "schedule_id long, callsign string, origin_airport string, dest_airport string, sched_departure_ts long, sched_arrival_ts long"


def _same_as_sql(result, table, name: str, folder, job: str) -> None:
    table.toPandas().to_parquet(f"{folder}/{name}.parquet")
    assert not compare(result, duckdb_for(str(folder)), load_oracle_sql()[job])


def test_connections_with_many_changes(spark, tmp_path):
    rng = random.Random(31)
    rows = []
    for i in range(90):
        leaves = DAY + 300 * rng.randrange(2 * 288)
        at = rng.randrange(8)  # flights go to neighbours only, so longer trips take changes
        rows.append((i, "X", "ABCDEFGH"[at], "ABCDEFGH"[(at + rng.choice([0, 1, 1, 1, -1])) % 8], leaves, leaves + 300 * rng.randint(-1, 15)))
    rows += [(100, "X", *rows[0][2:]), (101, None, None, "A", DAY, DAY + 600)]
    timetable = spark.createDataFrame(rows, TIMETABLE)
    found = best_connections(timetable)
    assert max(r.num_flights for r in found.collect()) > 3
    _same_as_sql(found, timetable, "timetable", tmp_path, "best_connections")


def test_a_slower_first_flight_can_save_a_change(spark):
    # A-B-C-D and A-C-D have the same times, though A-B-C reaches C before the direct flight does.
    plan = [("A", "B", 0, 30), ("B", "C", 60, 80), ("A", "C", 0, 100), ("C", "D", 140, 200)]
    rows = [(i, "X", a, b, DAY + 60 * out, DAY + 60 * back) for i, (a, b, out, back) in enumerate(plan)]
    found = {(r.origin_airport, r.dest_airport): r for r in best_connections(spark.createDataFrame(rows, TIMETABLE)).collect()}
    assert found["A", "D"].num_flights == 2
    assert (found["A", "C"].num_flights, found["A", "C"].arrival_ts) == (2, DAY + 60 * 80)


def test_corridors_of_crossing_tracks(spark, tmp_path):
    rng = random.Random(32)
    rows = []
    for i in range(230):
        lat, lon, points = rng.randint(-1, 1), rng.randint(-1, 1), []
        for _ in range(rng.randint(2, 14)):
            points.append({"latitude": lat + rng.random(), "longitude": lon + rng.random()})
            lat, lon = (lat + rng.choice([0, 1]), lon) if rng.random() < 0.8 else (lat, lon + 1)
        rows += track(f"a{i:05x}", DAY, points)
    states = states_df(spark, rows + rows[:50])
    found = common_corridors(states)
    assert max(r.num_cells for r in found.collect()) > 6  # takes three rounds
    _same_as_sql(found, states, "live_states", tmp_path, "common_corridors")

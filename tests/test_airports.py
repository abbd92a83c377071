"""Great-circle distance and the nearest-airport lookup."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from contrail.functions.geo import haversine_km
from contrail.operators.airports import airport_cells, nearest_airport_columns


def _dist(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))


def test_paris_to_london(spark):
    df = spark.createDataFrame([(49.0097, 2.5478, 51.4775, -0.4614), (None, 2.5, 51.0, 0.0)], "a double, b double, c double, d double")
    out = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert abs(out[0] - 347.9) < 1.0 and out[1] is None


def _lookup(spark, points, airports):
    ap = spark.createDataFrame(airports, "icao string, lat double, lon double, ordinal int")
    pts = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(points)], "id int, lat double, lon double")
    out = nearest_airport_columns(pts, "lat", "lon", "p", airport_cells(ap))
    return {r.id: r.p_airport for r in out.collect()}


def test_hit_and_miss(spark):
    airports = [("GMMX", 31.6069, -8.0363, 1)]
    got = _lookup(spark, [(31.6069, -8.0363), (26.241408, -7.900925), (None, 1.0), (float("nan"), 1.0)], airports)
    assert got == {0: "GMMX", 1: None, 2: None, 3: None}


def test_fifty_km_boundary_and_ties(spark):
    airports = [("AAAA", 0.0, 0.0, 2), ("BBBB", 0.0, 0.0, 1)]
    deg = math.degrees(50.0 / 6371.0)
    got = _lookup(spark, [(deg * 0.999, 0.0), (deg * 1.001, 0.0)], airports)
    assert got == {0: "BBBB", 1: None}


def test_lookup_equals_brute_force_everywhere(spark):
    rng = random.Random(3)
    airports = [(f"A{i:03d}", rng.uniform(-89.9, 89.9), rng.uniform(-180, 180), i) for i in range(60)]
    airports += [("POLE", 89.9, 10.0, 61), ("WRAP", 10.0, 179.9, 62)]
    points = []
    for _ in range(400):
        _, la, lo, _ = rng.choice(airports)
        points.append((max(-90.0, min(90.0, la + rng.uniform(-0.6, 0.6))), ((lo + rng.uniform(-0.6, 0.6) + 180) % 360) - 180))
    points += [(89.95, -170.0), (10.0, -179.95)]
    got = _lookup(spark, points, airports)
    for i, (la, lo) in enumerate(points):
        best = min(((_dist(la, lo, a, b), o, c) for c, a, b, o in airports))
        want = best[2] if best[0] <= 50.0 else None
        assert got[i] == want, (la, lo, got[i], want)


def test_positions_are_distinct_with_signed_zero_merged(spark):
    from rows import state, states_df

    from contrail.operators.airports import state_nearest_airport

    rows = [state(latitude=0.0, longitude=-0.0), state(latitude=-0.0, longitude=0.0), state(latitude=0.0, longitude=0.0),
            state(latitude=None), state(latitude=float("nan"))]
    airports = spark.createDataFrame([("ZERO", 0.1, 0.1, 1)], "icao string, lat double, lon double, ordinal int")
    out = state_nearest_airport(states_df(spark, rows), airports).collect()
    assert len(out) == 1 and out[0].airport_icao == "ZERO"
    assert abs(out[0].distance_km - 15.72) < 0.05

"""Vehicles under shared addresses, and altitude and speed baselines, against plain computations."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pyarrow as pa
from rows import state, states_df

from contrail.config import VEHICLES
from contrail.operators import shared_addresses
from contrail.operators.baselines import airspace_measures, altitude_speed_outliers
from contrail.operators.shared_addresses import split_shared_addresses
from contrail.sources.tables import read_input


def _metres(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(math.sqrt(min(h, 1))))


def _one_by_one(reports: set[tuple]) -> set[tuple]:
    """Number the vehicles of each address in one pass over all its reports."""
    out = set()
    for icao in {r[0] for r in reports}:
        vehicles: dict[int, tuple] = {}
        mine = [r[1:] for r in reports if r[0] == icao]
        for at in sorted({r[0] for r in mine}):
            left = sorted(r[1:] for r in mine if r[0] == at)
            pairs = sorted(
                (_metres(v[1:], p), n, *p) for n, v in vehicles.items() for p in left
                if at - v[0] <= 600 and _metres(v[1:], p) <= 350 * (at - v[0]))
            used = set()
            for _, n, *p in pairs:
                if n not in used and tuple(p) in left:
                    used.add(n)
                    left.remove(tuple(p))
                    vehicles[n] = (at, *p)
                    out.add((icao, at, *p, n))
            for p in left:
                vehicles[len(vehicles) + 1] = (at, *p)
                out.add((icao, at, *p, len(vehicles)))
    return out


def test_vehicles_are_told_apart(spark):
    """Made-up vehicles under one address: in one area, far away, over the antimeridian, and with silences."""
    rng, rows = random.Random(1), []
    for lat, lon, speed in [(50.0, 1.0, 0.02), (50.3, 1.2, 0.0), (50.1, 1.1, 0.01), (-20.0, 179.9, 0.03), (60.0, -100.0, 0.0), (89.9, 10.0, 0.0)]:
        at = 1_775_000_000
        for i in range(60):
            at += 60 * rng.choice([1, 1, 1, 2, 12 if rng.random() < 0.3 else 1])
            x = (lon + speed * i + 180) % 360 - 180
            rows.append(state(icao24="000000", api_timestamp=at, latitude=round(lat + rng.random() / 500, 4), longitude=round(x, 4)))
    rows += [state(icao24="abc123", api_timestamp=1_775_000_000 + 60 * i, latitude=10 + i / 10) for i in range(20)]
    rows += [*rows[::3], state(latitude=None), state(icao24=None), state(longitude=float("nan"))]
    reports = {(r["icao24"], r["api_timestamp"], r["latitude"], r["longitude"]) for r in rows[:380]}
    found = [tuple(r) for r in split_shared_addresses(states_df(spark, rows)).collect()]
    assert len(found) == len(reports) and set(found) == _one_by_one(reports)


def _followed(reports: set[tuple]) -> set[tuple]:
    """Each report with the first one of its vehicle, from small batches that cut through times."""
    rows = [(icao, 0, 0, *r) for icao, *r in sorted(reports)]
    names = ["icao24", "region", "part", "api_timestamp", "latitude", "longitude"]
    table = pa.table([list(x) for x in zip(*rows, strict=True)], names)
    return {tuple(r.values()) for batch in shared_addresses._follow(VEHICLES)(iter(table.to_batches(70))) for r in batch.to_pylist()}


def test_crowded_times():
    """Made-up crowds at two places, of which some vehicles fall silent, and a lone vehicle that once jumps too far."""
    rng, reports = random.Random(4), set()
    for i in range(6):
        for n in range(rng.randint(90, 130)):
            reports.add(("000000", 60 * i, round(50 + n % 2 / 2 + rng.random() / 20, 4), round(rng.random() / 20, 4)))
    reports |= {("abc123", 60 * i, 10 + i / 10 + (5 if i == 90 else 0), 0.0) for i in range(200)}
    numbered = _one_by_one(reports)
    firsts = {}
    for icao, at, lat, lon, vehicle in sorted(numbered):
        firsts.setdefault((icao, vehicle), (at, lat, lon))
    assert _followed(reports) == {(*r[:4], *firsts[r[0], r[4]]) for r in numbered}


def test_work_grows_with_the_reports(monkeypatch):
    """Neither does a crowd compare all vehicles with all reports, nor a lone vehicle search at each time."""
    compared, searches, metres, assign = [], [], shared_addresses._metres, shared_addresses.assign
    monkeypatch.setattr(shared_addresses, "_metres", lambda *x: compared.append(metres(*x)) or compared[-1])
    monkeypatch.setattr(shared_addresses, "assign", lambda *x: searches.append(x) or assign(*x))
    _followed({("000000", at, n / 2000, 0.0) for at in (0, 60) for n in range(2000)})
    assert sum(x.size for x in compared) < 200_000  # of 4,000,000 pairs
    searches.clear()
    _followed({("abc123", 60 * i, i / 100, 0.0) for i in range(2000)})
    assert len(searches) < 100


def test_stored_shared_address(spark, data_root):
    states = read_input(spark, f"{data_root}/sf0.001", "live_states").where("icao24 = '000000'")
    found = {tuple(r) for r in split_shared_addresses(states).collect()}
    assert found == _one_by_one({r[:4] for r in found}) and len({r[4] for r in found}) > 1


def test_outliers_against_exact_quartiles(spark):
    """Made-up reports of nine days in one cell, crowded enough for the sketch to leave values out."""
    rng, rows = np.random.default_rng(5), []
    start = int(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc).timestamp())
    for i in range(9 * 800):
        altitude = float(rng.normal(9000, 300)) if rng.random() > 0.01 else float(rng.choice([100.0, 20000.0]))
        rows.append(state(icao24=f"{i % 50:06x}", api_timestamp=start + i * 108, baro_altitude=altitude, velocity=None if i % 3 else 200.0))
    rows += [state(icao24="ffffff", api_timestamp=start + 8 * 86400 + i, latitude=10.0, baro_altitude=1.0) for i in range(49)]  # no baseline
    states = states_df(spark, rows)
    found = {(r.icao24, r.api_timestamp, r.measure): r for r in altitude_speed_outliers(states).collect()}
    measured = airspace_measures(states).toPandas()
    weeks = {
        key: measured[(measured.cell_lat == key[0]) & (measured.measure == key[1]) & (measured.date < key[2]) & (measured.date >= key[2] - dt.timedelta(days=7))]
        for key in set(zip(measured.cell_lat, measured.measure, measured.date))}
    expected = 0
    for r in measured.itertuples():
        week = weeks[r.cell_lat, r.measure, r.date]
        got = found.pop((r.icao24, r.api_timestamp, r.measure), None)
        if len(week) < 50 or r.measure == "velocity":
            assert got is None
            continue
        if got:
            q1, q3 = got.low + 3 * (got.high - got.low) / 7, got.high - 3 * (got.high - got.low) / 7
            assert abs((week.value <= q1).mean() - 0.25) < 0.02 and abs((week.value <= q3).mean() - 0.75) < 0.02
        least, most = np.quantile(week.value, [0.25, 0.75])
        wide = 3 * (most - least)
        if abs(r.value - 9000) > 3000:
            assert got is not None and not least - wide <= r.value <= most + wide
            expected += 1
    assert expected > 20 and not found

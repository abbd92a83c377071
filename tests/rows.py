"""Builders for small bronze inputs used by the unit tests."""

from __future__ import annotations

from contrail.schemas import BRONZE_SCHEMA

# A normal airborne report that triggers no anomaly rule.
NORMAL = {
    "icao24": "abc123", "callsign": "BAW123", "origin_country": "United Kingdom",
    "time_position": 1775058950, "last_contact": 1775058950, "longitude": -0.4614,
    "latitude": 51.4775, "baro_altitude": 3000.0, "on_ground": False, "velocity": 200.0,
    "true_track": 90.0, "vertical_rate": 0.0, "sensors": None, "geo_altitude": 2900.0,
    "squawk": "1234", "spi": False, "position_source": 0, "category": 0,
    "api_timestamp": 1775058950, "ingested_at": "2026-04-01T15:55:50Z",
    "ingest_date": None, "ingest_hour": 15,
}


def state(**overrides) -> dict:
    import datetime as dt

    row = dict(NORMAL)
    row["ingest_date"] = dt.date(2026, 4, 1)
    row.update(overrides)
    return row


def states_df(spark, rows: list[dict]):
    cols = [f.name for f in BRONZE_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], BRONZE_SCHEMA)


def track(icao: str, start: int, points: list[dict], step: int = 60) -> list[dict]:
    """Reports of one aircraft every ``step`` seconds, each with its own overrides."""
    out = []
    for i, p in enumerate(points):
        ts = p.pop("at", start + i * step)
        out.append(state(icao24=icao, api_timestamp=ts, time_position=ts, last_contact=ts, **p))
    return out

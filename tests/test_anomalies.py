"""The five anomaly rules: positive cases, every threshold edge and detail text."""

from __future__ import annotations

import random

from rows import state, states_df, track

from contrail.config import TrackLayout
from contrail.operators import anomalies as A


def _rows(df):
    return sorted((r.icao24, r.api_timestamp, r.anomaly_type, r.anomaly_severity, r.detail) for r in df.collect())


def test_normal_report_triggers_nothing(spark):
    assert A.find_anomalies(states_df(spark, [state()])).count() == 0


def test_emergency_squawks_by_code_on_ground_too(spark):
    df = states_df(spark, [
        state(squawk="7500", on_ground=True, api_timestamp=1),
        state(squawk="7600", api_timestamp=2),
        state(squawk="7700", api_timestamp=3),
        state(squawk=" 7700", api_timestamp=4),
        state(squawk=None, api_timestamp=5),
    ])
    out = _rows(A.emergency_squawks(df))
    assert [r[4] for r in out] == [
        "Squawk 7500 detected — Hijack in progress",
        "Squawk 7600 detected — Radio communication failure",
        "Squawk 7700 detected — General emergency declared",
    ]
    assert {r[3] for r in out} == {"CRITICAL"}


def test_vertical_rate_edges(spark):
    rates = [25.0, float("nan"), 25.1, 40.0, -40.1, 45.0, -30.0]
    rows = [state(vertical_rate=v, api_timestamp=i) for i, v in enumerate(rates)]
    rows.append(state(vertical_rate=60.0, on_ground=True, api_timestamp=99))
    rows.append(state(vertical_rate=60.0, on_ground=None, api_timestamp=98))
    out = {r[1]: (r[3], r[4]) for r in _rows(A.extreme_vertical_rates(states_df(spark, rows)))}
    assert out == {
        2: ("HIGH", "Extreme vertical rate detected — 25.1m/s"),
        3: ("HIGH", "Extreme vertical rate detected — 40.0m/s"),
        4: ("CRITICAL", "Extreme vertical rate detected — 40.1m/s"),
        5: ("CRITICAL", "Extreme vertical rate detected — 45.0m/s"),
        6: ("HIGH", "Extreme vertical rate detected — 30.0m/s"),
    }


def test_unusual_speed_edges(spark):
    cases = [(350.0, 10000.0), (400.0, None), (50.0, 7000.0), (49.0, 6000.0), (351.0, 3000.0),
             (49.0, 6001.0), (float("nan"), 9000.0), (200.0, 3000.0)]
    rows = [state(velocity=v, baro_altitude=a, api_timestamp=i) for i, (v, a) in enumerate(cases)]
    out = {r[1]: r[4] for r in _rows(A.unusual_speeds(states_df(spark, rows)))}
    assert out == {
        4: "Unusual speed detected — velocity 351.0 m/s exceeds maximum threshold",
        5: "Unusual speed detected — velocity 49.0 m/s too low at 6001.0m altitude",
    }


def test_rapid_altitude_drop_edges(spark):
    rows = track("aaa111", 1000, [
        {"baro_altitude": 8000.0}, {"baro_altitude": 1200.0},          # drop of 6800: fires
        {"baro_altitude": 3000.0}, {"baro_altitude": 2500.0},          # drop of exactly 500: no
        {"baro_altitude": 3000.0}, {"baro_altitude": None},
        {"baro_altitude": 2499.0},                                       # 501 across a null: fires
        {"baro_altitude": 2000.0}, {"baro_altitude": 1000.0},          # 499, then ends at 1000: no
        {"baro_altitude": 9000.0}, {"baro_altitude": float("nan")}, {"baro_altitude": 2000.0},
    ], step=30)
    out = [r[4] for r in _rows(A.rapid_altitude_drops(states_df(spark, rows)))]
    assert out == [
        "Rapid altitude drop detected — from 8000.0m to 1200.0m",
        "Rapid altitude drop detected — from 3000.0m to 2499.0m",
        "Rapid altitude drop detected — from 9000.0m to 2000.0m",
    ]


def test_signal_gap_edges(spark):
    gaps = [300, 301, 3599, 3600, 0, 600]
    at, points = 0, []
    for g in gaps:
        at += g
        points.append({"at": at})
    rows = track("bbb222", 0, [{"at": 0}] + points)
    out = sorted(r[1] for r in _rows(A.signal_gaps(states_df(spark, rows))))
    assert out == [300 + 301, 300 + 301 + 3599, 300 + 301 + 3599 + 3600 + 600]
    detail = _rows(A.signal_gaps(states_df(spark, rows)))[0][4]
    assert detail == "Signal gap detected — 301 since last contact"


def test_gap_rule_needs_airborne_report_after_the_gap(spark):
    rows = track("ccc333", 0, [{"on_ground": True}, {"at": 1000, "on_ground": True},
                               {"at": 2000, "on_ground": None}, {"at": 3000, "on_ground": False}])
    out = [r[1] for r in _rows(A.signal_gaps(states_df(spark, rows)))]
    assert out == [3000]


def _brute_force(rows):
    """The rules as defined: one sort of each track, previous row by position."""
    import math

    from contrail.schemas import BRONZE_COLUMNS

    def key(r):
        rest = [c for c in BRONZE_COLUMNS if c not in ("api_timestamp", "ingested_at")]
        def k(v):
            if v is None:
                return (0, 0)
            if isinstance(v, float) and math.isnan(v):
                return (1, float("inf"), 1)
            if isinstance(v, list):
                return (1, tuple(v))
            return (1, v)
        return (r["api_timestamp"], r["ingested_at"], *[k(r[c]) for c in rest])

    out = []
    by_track = {}
    for r in rows:
        by_track.setdefault(r["icao24"], []).append(r)
    for trk in by_track.values():
        trk.sort(key=key)
        prev_ts = None
        prev_alt = None
        for r in trk:
            alt = r["baro_altitude"]
            usable = alt is not None and not math.isnan(alt)
            if usable:
                if prev_alt is not None and alt - prev_alt < -500 and r["on_ground"] is False and alt > 1000:
                    out.append((r["icao24"], r["api_timestamp"], "RAPID_ALTITUDE_DROP", prev_alt, alt))
                prev_alt = alt
            if prev_ts is not None:
                gap = r["api_timestamp"] - prev_ts
                if 300 < gap < 3600 and r["on_ground"] is False:
                    out.append((r["icao24"], r["api_timestamp"], "SIGNAL_GAP", gap, None))
            prev_ts = r["api_timestamp"]
    return sorted(out, key=str)


def test_track_rules_equal_a_single_sorted_pass(spark):
    """Snapshot-split context equals one window over the whole track, hot address included."""
    rng = random.Random(7)
    rows = []
    for icao in ["000000"] * 6 + ["d1", "d2", None]:
        t = 0
        for _ in range(40):
            t += rng.choice([0, 60, 60, 420, 900, 4000])
            rows.append(state(
                icao24=icao, api_timestamp=t,
                baro_altitude=rng.choice([None, float("nan"), 500.0, 1500.0, 3000.0, 9000.0]),
                on_ground=rng.choice([False, False, True, None]),
                ingested_at=f"2026-03-01T00:00:{rng.randint(10, 59)}Z",
                callsign=rng.choice(["X1", "X2", None]),
            ))
    rows += rows[:15]  # exact duplicates
    df = states_df(spark, rows)
    got = []
    for r in A.rapid_altitude_drops(df).collect():
        prev = float(r.detail.split("from ")[1].split("m to")[0])
        got.append((r.icao24, r.api_timestamp, r.anomaly_type, prev, r.baro_altitude))
    for r in A.signal_gaps(df).collect():
        got.append((r.icao24, r.api_timestamp, r.anomaly_type, int(r.detail.split("— ")[1].split(" ")[0]), None))
    assert sorted(got, key=str) == _brute_force(rows)


def test_fused_detection_equals_union_of_rules(spark, sf001):
    from contrail.sources.tables import read_input

    states = read_input(spark, sf001, "live_states")
    fused = A.find_anomalies(states)
    parts = [A.emergency_squawks, A.rapid_altitude_drops, A.extreme_vertical_rates, A.unusual_speeds, A.signal_gaps]
    union = parts[0](states)
    for p in parts[1:]:
        union = union.unionByName(p(states))
    assert fused.count() == union.count()
    assert fused.exceptAll(union).count() == 0 and union.exceptAll(fused).count() == 0


def test_detection_stamp(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    when = dt.datetime(2026, 3, 22, 23, 30, tzinfo=dt.timezone.utc)
    out = A.detect_anomalies(states_df(spark, [state(squawk="7700")]), F.lit(when).cast("timestamp")).collect()
    assert out[0].detection_date == dt.date(2026, 3, 22)
    assert list(out[0].asDict()) == ["icao24", "callsign", "latitude", "longitude", "baro_altitude", "api_timestamp",
                                     "anomaly_type", "anomaly_severity", "detail", "detected_at", "detection_date"]


def test_piece_width_changes_no_result(spark, sf001):
    """The widest piece holds whole tracks, so it is one sorted pass over each."""
    states = spark.read.parquet(f"{sf001}/live_states.parquet")

    def context(piece_s):
        found = A.with_track_context(states, TrackLayout(piece_s=piece_s))
        return found.groupBy("icao24", "api_timestamp", "ingested_at", "_prev_alt", "_gap").count()

    whole = context(1 << 40)
    assert whole.where("_gap > 0").count() > 0
    for piece_s in (60, 3600):
        assert context(piece_s).exceptAll(whole).isEmpty() and whole.exceptAll(context(piece_s)).isEmpty()

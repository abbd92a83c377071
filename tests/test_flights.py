"""Deduplication, segmentation, flight summaries and the validity filter."""

from __future__ import annotations

import datetime as dt

from rows import state, states_df, track

from contrail.operators import segments as S
from contrail.operators import states as ST


def _airports(spark, rows=None):
    rows = rows or [("EGLL", 51.4775, -0.4614, 1), ("LFPG", 49.0097, 2.5478, 2)]
    return spark.createDataFrame(rows, "icao string, lat double, lon double, ordinal int")


def test_identical_duplicates_collapse(spark):
    df = states_df(spark, [state(), state()])
    assert ST.dedupe_states(df).count() == 1


def test_dedupe_prefers_located_then_latest_ingest(spark):
    rows = [
        state(latitude=None, ingested_at="2026-04-01T18:00:00Z", callsign="NOPOS"),
        state(ingested_at="2026-04-01T16:00:00Z", callsign="OLD"),
        state(ingested_at="2026-04-01T17:00:00.5Z", callsign="NEW"),
        state(latitude=float("nan"), ingested_at="2026-04-01T19:00:00Z", callsign="NAN"),
        state(icao24=None, callsign="A"), state(icao24=None, callsign="B"),
    ]
    out = {(r.icao24, r.api_timestamp): r.callsign for r in ST.dedupe_states(states_df(spark, rows)).collect()}
    assert out == {("abc123", 1775058950): "NEW", (None, 1775058950): "A"}
    again = ST.dedupe_states(ST.dedupe_states(states_df(spark, rows)))
    assert again.count() == 2


def test_clean_drops_unlocated_and_null_aircraft(spark):
    rows = [state(api_timestamp=1, latitude=None), state(api_timestamp=2, icao24=None), state(api_timestamp=3)]
    assert [r.api_timestamp for r in ST.clean_states(states_df(spark, rows)).collect()] == [3]


def _segments(spark, rows):
    out = S.segment_states(states_df(spark, rows)).collect()
    return {(r.icao24, r.api_timestamp): (r.is_new_flight, r.segment, r.flight_id) for r in out}


def test_segment_scenarios(spark):
    ground, air = {"on_ground": True}, {"on_ground": False}
    abc = track("abc123", 1775058000, [dict(ground), dict(ground), dict(air), dict(air)])
    abc += track("abc123", 1775058000 + 180 + 730, [dict(air), dict(air)])
    xyz = track("xyz999", 1775058000, [dict(air), dict(air), dict(air)])
    seg = _segments(spark, abc + xyz)
    ids = sorted({v[2] for v in seg.values()})
    assert ids == ["abc123_1", "abc123_2", "abc123_3", "xyz999_1"]
    assert sum(1 for v in seg.values() if v[2] == "abc123_2") == 2


def test_segment_edges(spark):
    rows = track("e1", 0, [{"at": 0}, {"at": 600}, {"at": 1201}])                # 600 no split, 601 split
    rows += track("e2", 0, [{"on_ground": True}, {"on_ground": None}, {"on_ground": False}])  # null is no take-off
    rows += track("e3", 0, [{"on_ground": False}, {"on_ground": True}, {"on_ground": True}])  # landing no boundary
    rows += track("e4", 0, [{"on_ground": True}, {"on_ground": False}])          # take-off starts a flight
    seg = _segments(spark, rows)
    assert [seg[("e1", t)][1] for t in (0, 600, 1201)] == [1, 1, 2]
    assert {v[1] for k, v in seg.items() if k[0] in ("e2", "e3")} == {1}
    assert [seg[("e4", t)][1] for t in (0, 60)] == [1, 2]
    assert all(v[0] is not None for v in seg.values())


def test_flight_summary_and_validity(spark):
    # 2 ground reports, 9 airborne, 1 ground, 60 s apart: segments of 2 and 10 reports.
    alts = [0.0, 0.0, 2000.0, 4000.0, 6000.0, 8000.0, 8000.0, 6000.0, 4000.0, 2000.0, 1000.0, 0.0]
    pts = []
    for i, a in enumerate(alts):
        lat = 49.0097 + (51.4775 - 49.0097) * i / 11
        lon = 2.5478 + (-0.4614 - 2.5478) * i / 11
        pts.append({"on_ground": i in (0, 1, 11), "baro_altitude": a, "velocity": 100.0 + i,
                    "latitude": lat, "longitude": lon, "callsign": None if i == 2 else "AFR1"})
    rows = track("flx001", 1775058950, pts)
    flights = {r.flight_id: r for r in S.flight_segments(states_df(spark, rows), _airports(spark)).collect()}
    assert set(flights) == {"flx001_1", "flx001_2"}
    f = flights["flx001_2"]
    assert f.state_count == 10 and f.duration_min == 9.0 and f.callsign is None
    assert f.flight_date == dt.date(2026, 4, 1)
    assert f.dest_airport == "EGLL" and f.origin_airport is None
    assert f.max_altitude == 8000.0
    valid = S.reconstruct_flights(states_df(spark, rows), _airports(spark)).collect()
    assert [r.flight_id for r in valid] == ["flx001_2"]


def test_validity_bounds_are_inclusive(spark):
    ten_in_300s = track("ok0001", 0, [{} for _ in range(10)], step=30)[:9] + track("ok0001", 300, [{}])
    short = track("sh0001", 0, [{} for _ in range(10)], step=33)[:9] + track("sh0001", 299, [{}])
    sparse = track("sp0001", 0, [{} for _ in range(9)], step=60)
    ids = [r.flight_id for r in S.reconstruct_flights(states_df(spark, ten_in_300s + short + sparse), _airports(spark)).collect()]
    assert ids == ["ok0001_1"]


def test_segmentation_ignores_row_order_and_duplicates(spark, sf001):
    from contrail.sources.tables import read_input

    states = read_input(spark, sf001, "live_states")
    shuffled = states.unionByName(states.limit(500)).repartition(13)
    a = S.segment_states(states)
    b = S.segment_states(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_equals_dedupe_then_filter(spark, data_root):
    from contrail.sources.tables import read_input

    for folder in ("sf0.01", "odd"):
        states = read_input(spark, f"{data_root}/{folder}", "live_states")
        a = ST.clean_states(states)
        b = ST.drop_unlocated(ST.dedupe_states(states))
        assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_piecewise_segmentation_equals_one_window_per_track(spark, data_root):
    from contrail.config import TrackLayout
    from contrail.sources.tables import read_input

    cols = ["icao24", "api_timestamp", "is_new_flight", "segment", "flight_id"]
    for folder in ("sf0.01", "odd"):
        clean = ST.clean_states(read_input(spark, f"{data_root}/{folder}", "live_states"))
        whole = S.assign_flight_ids(S.flag_flight_starts(clean)).select(*cols)
        for piece_s in (45, 600, 3600, 86400):
            pieces = S.segment_clean_states(clean, layout=TrackLayout(piece_s=piece_s)).select(*cols)
            assert pieces.count() == whole.count()
            assert pieces.exceptAll(whole).count() == 0, piece_s


def test_piecewise_flight_summary_equals_row_level_summary(spark, data_root):
    from pyspark.sql import functions as F

    from contrail.config import TrackLayout
    from contrail.sources.tables import read_input

    for folder in ("sf0.01", "odd"):
        clean = ST.clean_states(read_input(spark, f"{data_root}/{folder}", "live_states"))
        want = S.summarize_flights(S.assign_flight_ids(S.flag_flight_starts(clean)))
        exact = [c for c in want.columns if c not in ("avg_altitude", "avg_speed")]
        for piece_s in (45, 3600, 86400):
            got = S.summarize_track_pieces(clean, layout=TrackLayout(piece_s=piece_s))
            assert got.count() == want.count()
            assert got.select(*exact).exceptAll(want.select(*exact)).count() == 0, piece_s
            j = got.alias("g").join(want.alias("w"), "flight_id")
            for c in ("avg_altitude", "avg_speed"):
                off = j.where(~F.col(f"g.{c}").eqNullSafe(F.col(f"w.{c}"))
                              & ~(F.abs(F.col(f"g.{c}") - F.col(f"w.{c}")) <= 1e-9 * F.abs(F.col(f"w.{c}")))).count()
                assert off == 0, (piece_s, c)

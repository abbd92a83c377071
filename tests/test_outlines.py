"""Track outlines: the error bound, which reports are kept, and the way round the earth."""

from __future__ import annotations

import math

from rows import state, states_df

from contrail.operators.outlines import track_outlines
from contrail.operators.segments import segment_clean_states
from contrail.operators.states import clean_states
from contrail.sources.tables import read_input


def _km_off(a, b, r) -> float:
    """Distance of report ``r`` (time, lat, lon) from an even flight from ``a`` to ``b``."""
    share, east = (r[0] - a[0]) / (b[0] - a[0]), b[2] - a[2]
    east -= 360 * (east > 180) - 360 * (east <= -180)
    lat1, lon1, lat2, lon2 = map(math.radians, (a[1] + share * (b[1] - a[1]), a[2] + share * east, r[1], r[2]))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def _halve(track: list[tuple]) -> list[tuple]:
    """The outline by its rule, one part within the other."""
    if len(track) < 3:
        return track
    away = [_km_off(track[0], track[-1], r) for r in track[1:-1]]
    if max(away) <= 2:
        return [track[0], track[-1]]
    cut = away.index(max(away)) + 1
    return _halve(track[:cut + 1])[:-1] + _halve(track[cut:])


def _tracks(rows) -> dict[str, list[tuple]]:
    out: dict[str, list[tuple]] = {}
    for flight, *report in sorted(map(tuple, rows)):
        out.setdefault(flight, []).append(tuple(report))
    return out


def test_stored_tracks(spark, data_root):
    states = read_input(spark, f"{data_root}/sf0.001", "live_states")
    columns = ["flight_id", "api_timestamp", "latitude", "longitude"]
    tracks = _tracks(segment_clean_states(clean_states(states)).select(*columns).collect())
    outlines = _tracks(track_outlines(states).select(*columns).collect())
    assert outlines == {flight: _halve(track) for flight, track in tracks.items()}
    assert sum(map(len, outlines.values())) < sum(map(len, tracks.values())) / 2


def test_even_and_standing_tracks_give_two_reports(spark):
    start = 1_775_000_000
    rows = [state(icao24="aaaaaa", api_timestamp=start + 60 * i, latitude=0.0, longitude=(179.5 + i / 10 + 180) % 360 - 180) for i in range(11)]
    rows += [state(icao24="bbbbbb", api_timestamp=start + 60 * i) for i in range(9)] * 2
    rows += [state(icao24="cccccc", api_timestamp=start)]
    got = _tracks(track_outlines(states_df(spark, rows)).collect())
    assert {k: [(r[0] - start) // 60 for r in v] for k, v in got.items()} == {"aaaaaa_1": [0, 10], "bbbbbb_1": [0, 8], "cccccc_1": [0]}

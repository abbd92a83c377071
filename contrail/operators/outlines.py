"""Short outlines of flight tracks, for storing and drawing them, with a guaranteed error."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from contrail.config import AIRPORTS, OUTLINES, OutlineRules
from contrail.operators.segments import segment_clean_states
from contrail.operators.states import clean_states
from contrail.session import send_package


def off_course_km(at: np.ndarray, lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """How far each report lies from an even flight between the first and the last, at its own time.

    Longitude goes the shorter way round, eastward if both are equal.
    """
    share = (at - at[0]) / (at[-1] - at[0])
    east = 180 - (180 - (lon[-1] - lon[0])) % 360
    lat1, lon1 = np.radians(lat[0] + share * (lat[-1] - lat[0])), np.radians(lon[0] + share * east)
    lat2, lon2 = np.radians(lat), np.radians(lon)
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * AIRPORTS.earth_radius_km * np.arcsin(np.sqrt(np.minimum(a, 1)))


def _outline(max_km: float):
    def outline(track: pd.DataFrame) -> pd.DataFrame:
        track = track.sort_values("api_timestamp")
        at, lat, lon = (track[x].to_numpy() for x in ("api_timestamp", "latitude", "longitude"))
        kept, open_parts = {0, len(at) - 1}, [(0, len(at) - 1)]
        while open_parts:
            first, last = open_parts.pop()
            if last - first < 2:
                continue
            part = slice(first, last + 1)
            away = off_course_km(at[part], lat[part], lon[part])[1:-1]
            if away.max() > max_km:
                farthest = first + 1 + int(away.argmax())  # the earliest of equals
                kept.add(farthest)
                open_parts += [(first, farthest), (farthest, last)]
        return track.iloc[sorted(kept)]

    return outline


def track_outlines(states: DataFrame, rules: OutlineRules = OUTLINES) -> DataFrame:
    """The reports of each flight from which its position at any report follows within ``rules.max_km``.

    Between two kept reports an even flight is assumed.  Where that is too far
    off, the report farthest from it is kept as well.  A flight has one report a
    snapshot at most, so a task holds a flight's times and positions, however
    many vehicles report under its address.
    """
    send_package(states.sparkSession)
    reports = segment_clean_states(clean_states(states)).select("flight_id", "api_timestamp", "latitude", "longitude")
    return reports.groupBy("flight_id").applyInPandas(_outline(rules.max_km), reports.schema)

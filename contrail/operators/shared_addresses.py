"""Telling apart the vehicles that send under one transponder address.

Reports are taken in the order of time, and each goes to the vehicle closest by
that could have got there.  That is one long chain for a busy address, so it is
first cut where no vehicle can have crossed: in space, where the reported
places fall into regions further apart than the longest way between two
reports, and in time, at silences after which every track has ended.  Each part
is then followed as a sorted stream that remembers only the vehicles seen last.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import AIRPORTS, VEHICLES, VehicleRules
from contrail.functions.geo import is_finite_coordinate
from contrail.session import send_package

_KEY = ["icao24", "region", "part"]
_REPORT = "icao24 string, api_timestamp long, latitude double, longitude double"
#: Each report with the first one of its vehicle.
_FOLLOWED = f"{_REPORT}, start_ts long, start_lat double, start_lon double"
#: A vehicle: its first report and its last one.
_SEEN = np.dtype([("start_ts", "i8"), ("start_lat", "f8"), ("start_lon", "f8"), ("ts", "i8"), ("lat", "f8"), ("lon", "f8")])
#: How many pairs to compare at once for each vehicle and report, where a shorter distance can leave some out.
_PAIRS_EACH = 16


def _regions(cubes: pd.DataFrame) -> pd.DataFrame:
    """Join an address's cubes of space that lie side by side; vehicles can't leave such a region unseen.

    The cubes are as wide as a vehicle can get between two reports.  The earth's
    surface runs through some tens of thousands of them at most.
    """
    left = set(zip(cubes["x"], cubes["y"], cubes["z"]))
    found, region = [], 0
    while left:
        reached = [left.pop()]
        while reached:
            x, y, z = reached.pop()
            found.append((cubes["icao24"].iloc[0], x, y, z, region))
            beside = {(x + i, y + j, z + k) for i, j, k in product((-1, 0, 1), repeat=3)} & left
            left -= beside
            reached += beside
        region += 1
    return pd.DataFrame(found, columns=["icao24", "x", "y", "z", "region"])


def _metres(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return np.rint(2000 * AIRPORTS.earth_radius_km * np.arcsin(np.sqrt(np.minimum(a, 1))))


def _match(vehicles: np.ndarray, places: np.ndarray, away: np.ndarray, joined: np.ndarray) -> None:
    """Join pairs from the closest on, each vehicle and each place once, and note each place's vehicle."""
    order, found, taken = np.lexsort((places, vehicles, away)), {}, set()
    for vehicle, place in zip(vehicles[order].tolist(), places[order].tolist(), strict=True):
        if vehicle not in taken and place not in found:
            found[place] = vehicle
            taken.add(vehicle)
    joined[list(found)] = list(found.values())


def assign(seen: np.ndarray, at: int, lat: np.ndarray, lon: np.ndarray, rules: VehicleRules) -> np.ndarray:
    """For each report of one time, the place in ``seen`` of the vehicle it continues, or -1.

    ``seen`` (see ``_SEEN``) is in the order of the vehicles' numbers; the reports
    are ordered by position.  The closest pairs are joined first.  So a crowd is
    searched within a short distance first, and then further and further for what
    is left, which spares comparing all vehicles with all reports.
    """
    joined = np.full(len(lat), -1)
    vehicles, places, furthest, searched = np.arange(len(seen)), np.arange(len(lat)), rules.max_speed * rules.silence_s, 0.0
    while len(vehicles) and len(places):
        within, few = furthest, _PAIRS_EACH * (len(vehicles) + len(places))
        if len(vehicles) * len(places) <= few:
            v, p = np.repeat(vehicles, len(places)), np.tile(places, len(vehicles))
        else:
            while True:
                band = np.degrees((within + 1) / (1000 * AIRPORTS.earth_radius_km))
                first = np.searchsorted(lat[places], seen["lat"][vehicles] - band)
                n = np.searchsorted(lat[places], seen["lat"][vehicles] + band, "right") - first
                if n.sum() <= few or within / 4 <= max(searched, 1):
                    break
                within /= 4
            v = np.repeat(vehicles, n)
            p = places[np.arange(len(v)) + np.repeat(first - np.cumsum(n) + n, n)]
        away = _metres(seen["lat"][v], seen["lon"][v], lat[p], lon[p])
        near = away <= np.minimum(within, rules.max_speed * (at - seen["ts"][v]))
        if near.any():
            _match(v[near], p[near], away[near], joined)
        if within == furthest:
            break
        free = np.ones(len(seen), bool)
        free[joined[joined >= 0]] = False
        vehicles, places, searched = np.flatnonzero(free), np.flatnonzero(joined < 0), within
    return joined


def _whole_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted reports in tables that never end between two reports of one time."""
    moment, held = [*_KEY, "api_timestamp"], []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(x)[-1] for x in moment]
        start = batch.num_rows - 1
        while start and all(batch.column(x)[start - 1] == y for x, y in zip(moment, last, strict=True)):
            start -= 1
        if start or (held and any(held[-1].column(x)[-1] != y for x, y in zip(moment, last, strict=True))):
            yield pa.Table.from_batches([*held, batch.slice(0, start)]).combine_chunks()
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _follow(rules: VehicleRules):
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, seen = None, np.empty(0, _SEEN)
        for table in _whole_moments(batches):
            at, lat, lon = (table[x].to_numpy() for x in ("api_timestamp", "latitude", "longitude"))
            address = table["icao24"].combine_chunks().dictionary_encode().indices.to_numpy()
            same_part = np.logical_and.reduce([x[1:] == x[:-1] for x in (address, table["region"].to_numpy(), table["part"].to_numpy())])
            starts = np.flatnonzero(np.r_[True, ~same_part | (at[1:] != at[:-1])])
            new_part = np.r_[True, ~same_part][starts]
            ends = np.r_[starts[1:], len(at)]
            # A report that is alone at its time, as is the one before, and within reach of it: it goes on
            # with the same vehicle if no other was seen lately, so whole runs of such reports need no search.
            alone, now, before = ends - starts == 1, starts[1:], starts[:-1]
            elapsed = at[now] - at[before]
            reached = _metres(lat[before], lon[before], lat[now], lon[now]) <= rules.max_speed * elapsed
            follows = np.r_[False, alone[1:] & alone[:-1] & ~new_part[1:] & (elapsed <= rules.silence_s) & reached]
            breaks = np.r_[np.flatnonzero(~follows), len(starts)]
            run_ends = breaks[np.searchsorted(breaks, np.arange(len(starts)))].tolist()

            first = np.empty(len(at), _SEEN)
            starts, ends, new_part = starts.tolist(), ends.tolist(), new_part.tolist()
            i = 0
            while i < len(starts):
                a, b = starts[i], ends[i]
                if new_part[i]:
                    group = [table[x][a].as_py() for x in _KEY]
                    if group != key:
                        key, seen = group, seen[:0]
                seen = seen[at[a] - seen["ts"] <= rules.silence_s]
                if len(seen) == 1 and run_ends[i] > i:
                    b = ends[run_ends[i] - 1]
                    first[a:b] = seen[0]
                    seen["ts"], seen["lat"], seen["lon"] = at[b - 1], lat[b - 1], lon[b - 1]
                    i = run_ends[i]
                    continue
                here = first[a:b]
                here["start_ts"], here["start_lat"], here["start_lon"] = at[a], lat[a:b], lon[a:b]
                here["ts"], here["lat"], here["lon"] = at[a], lat[a:b], lon[a:b]
                if len(seen):
                    joined = assign(seen, at[a], lat[a:b], lon[a:b], rules)
                    old = joined >= 0
                    for x in ("start_ts", "start_lat", "start_lon"):
                        here[x][old] = seen[x][joined[old]]
                    seen[joined[old]] = here[old]
                    seen = np.concatenate([seen, here[~old]])
                else:
                    seen = here.copy()
                i += 1
            columns = [table[x].combine_chunks() for x in ("icao24", "api_timestamp", "latitude", "longitude")]
            columns += [pa.array(first[x]) for x in ("start_ts", "start_lat", "start_lon")]
            yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in _FOLLOWED.split(", ")])

    return follow


def split_shared_addresses(states: DataFrame, rules: VehicleRules = VEHICLES) -> DataFrame:
    """Every distinct located report with the number of its vehicle under the address.

    Vehicles are numbered in the order of their first reports: by time, then
    latitude, then longitude.  Replayed reports change nothing.
    """
    send_package(states.sparkSession)

    def position(name: str):
        return F.when(F.col(name) == 0, F.lit(0.0)).otherwise(F.col(name)).alias(name)  # one zero, not two

    located = states.where(F.col("icao24").isNotNull() & F.col("api_timestamp").isNotNull() & is_finite_coordinate("latitude") & is_finite_coordinate("longitude"))
    reports = located.select("icao24", "api_timestamp", position("latitude"), position("longitude")).distinct()
    reach_km = rules.max_speed * rules.silence_s / 1000
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = reports.withColumns({k: F.floor(v * F.lit(AIRPORTS.earth_radius_km / (reach_km + 1))) for k, v in axes.items()})
    cubes = placed.select("icao24", "x", "y", "z").distinct()
    regions = cubes.groupBy("icao24").applyInPandas(_regions, "icao24 string, x long, y long, z long, region long")
    track = Window.partitionBy("icao24", "region").orderBy("api_timestamp")
    silent = F.col("api_timestamp") - F.lag("api_timestamp").over(track) > rules.silence_s
    cut = placed.join(regions, ["icao24", "x", "y", "z"]).withColumn("silent", F.coalesce(silent, F.lit(False)).cast("long"))
    parts = cut.withColumn("part", F.sum("silent").over(track)).select(*_KEY, "api_timestamp", "latitude", "longitude")
    ordered = parts.repartition(*_KEY).sortWithinPartitions(*_KEY, "api_timestamp", "latitude", "longitude")
    followed = ordered.mapInArrow(_follow(rules), _FOLLOWED)

    starts = ["start_ts", "start_lat", "start_lon"]
    number = F.row_number().over(Window.partitionBy("icao24").orderBy(*starts)).cast("long")
    vehicles = followed.select("icao24", *starts).distinct().withColumn("vehicle", number)
    return followed.join(vehicles, ["icao24", *starts]).select("icao24", "api_timestamp", "latitude", "longitude", "vehicle")

"""Nearest-airport lookup as a grid equi-join.

Each airport is listed under every 1-degree cell containing a point that can
lie within ``max_km`` of it.  A point then needs only the candidate list of its
own cell, and the nearest candidate is picked with one ``array_min`` over a
``transform`` - a JVM expression, no Python and no shuffle of the points.

The cell reach is exact, not heuristic.  On a sphere the distance between two
points is at least R*|dlat|, which bounds the latitude band.  Within that band
hav(d/R) >= cos(phi_max)^2 * hav(dlon), which bounds the longitude span;
near the poles the span widens until it covers all longitudes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.config import AIRPORTS, AirportMatch
from contrail.functions.geo import grid_cell, haversine_km, is_finite_coordinate


def airport_cells(airports: DataFrame, rules: AirportMatch = AIRPORTS) -> DataFrame:
    """(cell_lat, cell_lon, candidates) for every cell some airport can reach.

    ``candidates`` is an array of struct(icao, lat, lon, ordinal).
    """
    delta = rules.max_km / rules.earth_radius_km  # angular reach, radians
    dlat = math.degrees(delta) + 1e-9
    lat, lon = F.col("lat"), F.col("lon")
    phi_max = F.least(F.abs(lat) + F.lit(dlat), F.lit(90.0))
    ratio = F.lit(math.sin(delta / 2)) / F.cos(F.radians(phi_max))
    dlon = F.when(ratio >= 1.0, F.lit(180.0)).otherwise(
        F.degrees(F.lit(2.0) * F.asin(ratio)) + F.lit(1e-9)
    )
    usable = airports.where(is_finite_coordinate("lat") & is_finite_coordinate("lon"))
    lat_cells = F.sequence(
        F.greatest(F.floor(lat - F.lit(dlat)), F.lit(-90).cast("bigint")),
        F.least(F.floor(lat + F.lit(dlat)), F.lit(90).cast("bigint")),
    )
    lon_lo = F.floor(lon - dlon)
    lon_hi = F.floor(lon + dlon)
    lon_cells = F.when(dlon >= 180.0, F.sequence(F.lit(-180).cast("bigint"), F.lit(179).cast("bigint"))).otherwise(
        F.sequence(lon_lo, F.least(lon_hi, lon_lo + 359))
    )
    cand = F.struct(
        F.col("icao"), lat.alias("lat"), lon.alias("lon"), F.col("ordinal")
    ).alias("cand")
    exploded = usable.select(
        cand,
        F.explode(lat_cells).alias("cell_lat"),
        lon_cells.alias("_lons"),
    ).select(
        "cand", "cell_lat",
        F.explode(F.transform("_lons", lambda x: F.pmod(x + 180, F.lit(360)) - 180)).alias("cell_lon"),
    )
    return exploded.groupBy("cell_lat", "cell_lon").agg(
        F.array_sort(F.collect_set("cand")).alias("candidates")
    )


def _choose_candidates(cells: DataFrame, airports_count: int,
                       rules: AirportMatch) -> DataFrame:
    """Broadcast the candidate table only when the airport count is within bound."""
    if airports_count <= rules.broadcast_max_airports:
        return F.broadcast(cells)
    return cells


def nearest_airport_columns(points: DataFrame, lat: str, lon: str, prefix: str,
                            cells: DataFrame, rules: AirportMatch = AIRPORTS) -> DataFrame:
    """Add ``{prefix}_airport`` and ``{prefix}_airport_km`` for the point (lat, lon).

    The closest airport within ``max_km``, else null; equal distances go to the
    lower ordinal.  A null or NaN coordinate gives null.  ``cells`` keeps its
    own column names, so several lookups against one candidate table share a
    single broadcast.
    """
    cell_lat, cell_lon = grid_cell(F.col(lat), F.col(lon))
    keyed = points.withColumns({f"_{prefix}_clat": cell_lat, f"_{prefix}_clon": cell_lon})
    c = cells.alias(f"_{prefix}_cells")
    cond = (F.col(f"_{prefix}_clat") == F.col(f"_{prefix}_cells.cell_lat")) & (
        F.col(f"_{prefix}_clon") == F.col(f"_{prefix}_cells.cell_lon")
    )
    joined = keyed.join(c, cond, "left")
    plat, plon = F.col(lat), F.col(lon)
    best = F.array_min(
        F.transform(
            F.col(f"_{prefix}_cells.candidates"),
            lambda a: F.struct(
                haversine_km(plat, plon, a["lat"], a["lon"], rules.earth_radius_km).alias("km"),
                a["ordinal"].alias("ordinal"),
                a["icao"].alias("icao"),
            ),
        )
    )
    picked = joined.withColumn(f"_{prefix}_best", best).drop(
        f"_{prefix}_clat", f"_{prefix}_clon", F.col(f"_{prefix}_cells.cell_lat"),
        F.col(f"_{prefix}_cells.cell_lon"), F.col(f"_{prefix}_cells.candidates"),
    )
    b = F.col(f"_{prefix}_best")
    within = b["km"] <= F.lit(rules.max_km)
    return picked.withColumns(
        {
            f"{prefix}_airport": F.when(within, b["icao"]),
            f"{prefix}_airport_km": F.when(within, b["km"]),
        }
    ).drop(f"_{prefix}_best")


def prepare_airports(airports: DataFrame, rules: AirportMatch = AIRPORTS) -> DataFrame:
    """Candidate-cell table for ``nearest_airport_columns``, size-checked for broadcast.

    Counting the dimension is one small action on a table of airports; it is
    what proves the broadcast bound.
    """
    count = airports.count()
    return _choose_candidates(airport_cells(airports, rules), count, rules)


def state_nearest_airport(states: DataFrame, airports: DataFrame,
                          rules: AirportMatch = AIRPORTS) -> DataFrame:
    """Nearest airport within reach for every distinct reported position.

    Positions with a null or NaN coordinate are left out; -0.0 and 0.0 are the
    same position.  The distinct runs as a partial aggregate before the lookup.
    """
    def norm(c: str) -> Column:
        return F.when(F.col(c) == 0.0, F.lit(0.0)).otherwise(F.col(c)).alias(c)

    pairs = (
        states.where(is_finite_coordinate("latitude") & is_finite_coordinate("longitude"))
        .select(norm("latitude"), norm("longitude"))
        .distinct()
    )
    cells = prepare_airports(airports, rules)
    out = nearest_airport_columns(pairs, "latitude", "longitude", "p", cells, rules)
    return out.select(
        "latitude", "longitude",
        F.col("p_airport").alias("airport_icao"),
        F.col("p_airport_km").alias("distance_km"),
    )

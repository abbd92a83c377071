"""Great-circle geometry as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.config import AIRPORTS


def is_finite_coordinate(col: Column | str) -> Column:
    """True when a coordinate is present and not NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def haversine_km(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column,
    radius_km: float = AIRPORTS.earth_radius_km,
) -> Column:
    """Great-circle distance in km between two points on a sphere.

    Null if any input is null.  The haversine term is clamped to 1 with
    ``when`` (``least`` would turn a null into 1), so rounding can never push
    ``asin`` out of its domain.
    """
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def grid_cell(lat: Column, lon: Column) -> tuple[Column, Column]:
    """1-degree cell of a point, null for a null or NaN coordinate.

    Longitude cells wrap, so 180 degrees falls in the cell of -180.
    """
    ok = is_finite_coordinate(lat) & is_finite_coordinate(lon)
    cell_lat = F.when(ok, F.floor(lat))
    cell_lon = F.when(ok, F.pmod(F.floor(lon) + 180, F.lit(360)) - 180)
    return cell_lat, cell_lon

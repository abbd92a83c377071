"""Selecting, deduplicating and cleaning bronze position reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.clock import instant_of_text
from contrail.functions.geo import is_finite_coordinate

def is_located() -> Column:
    """Latitude and longitude both present and not NaN."""
    return is_finite_coordinate("latitude") & is_finite_coordinate("longitude")


def states_in_bbox(states: DataFrame, lamin: float | None = None,
                   lamax: float | None = None, lomin: float | None = None,
                   lomax: float | None = None) -> DataFrame:
    """Reports inside an optional box; each given bound is inclusive.

    A null or NaN coordinate fails any bound on it; an axis without bounds is
    not tested.  There is no wrap at 180 degrees.  The conjunction is a plain
    filter, so Parquet min/max statistics can skip row groups.
    """
    cond = F.lit(True)
    lat, lon = F.col("latitude"), F.col("longitude")
    if lamin is not None:
        cond = cond & (lat >= F.lit(float(lamin))) & ~F.isnan(lat)
    if lamax is not None:
        cond = cond & (lat <= F.lit(float(lamax))) & ~F.isnan(lat)
    if lomin is not None:
        cond = cond & (lon >= F.lit(float(lomin))) & ~F.isnan(lon)
    if lomax is not None:
        cond = cond & (lon <= F.lit(float(lomax))) & ~F.isnan(lon)
    return states.where(cond)


def _preference(columns: list[str]) -> list[Column]:
    """Sort order of the copies of one report: the copy to keep comes first.

    Located copies first, then the latest ingest instant (an unreadable one
    last), then every column ascending with nulls first, so the choice is
    deterministic even between copies that differ in any column.
    """
    return [
        (~is_located()).asc(),
        instant_of_text(F.col("ingested_at")).desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in columns],
    ]


def dedupe_states(states: DataFrame, piece: Sequence[str] = ()) -> DataFrame:
    """One report per (icao24, api_timestamp); null icao24 values share one key.

    The shuffle is keyed by (icao24, api_timestamp), so an address shared by
    many vehicles is spread over its snapshot times instead of landing whole in
    one task; each window partition holds only the copies of one report.

    ``piece`` names columns that follow from api_timestamp.  Reports already
    dealt out by icao24 and these stay where they are.
    """
    cols = [x for x in states.columns if x not in piece]
    copies = Window.partitionBy("icao24", *piece, "api_timestamp").orderBy(*_preference(cols))
    ranked = states.withColumn("_copy", F.row_number().over(copies))
    return ranked.where(F.col("_copy") == 1).drop("_copy")


def drop_unlocated(states: DataFrame) -> DataFrame:
    """Drop reports without icao24 or without a usable position (null or NaN)."""
    return states.where(F.col("icao24").isNotNull() & is_located())


def clean_states(states: DataFrame) -> DataFrame:
    """The report set flights are built from: deduplicated, then located only.

    Deduplication prefers a located copy, so a report survives cleaning exactly
    when one of its copies is located, and the survivor is the best located
    copy.  Dropping unlocated rows first therefore gives the same result while
    shuffling fewer rows; Catalyst cannot push this filter below the window by
    itself because it is not on the window's partition key.
    """
    return dedupe_states(drop_unlocated(states))

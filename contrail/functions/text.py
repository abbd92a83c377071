"""Text helpers shared by ingest, anomaly details and rollups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_callsign(raw: Column) -> Column:
    """Null or empty stays null; otherwise surrounding whitespace (tabs too) goes.

    A callsign made only of blanks therefore becomes the empty string.
    """
    stripped = F.regexp_replace(raw, r"^\s+|\s+$", "")
    return F.when(raw.isNull() | (raw == ""), F.lit(None).cast("string")).otherwise(stripped)


def carrier_code(callsign: Column) -> Column:
    """First three characters of a callsign (all of it if shorter)."""
    return F.substring(callsign, 1, 3)


def number_text(x: Column) -> Column:
    """A double as text in the engine's standard form (25.1, 8000.0, 1.0E7)."""
    return x.cast("double").cast("string")

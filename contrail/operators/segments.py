"""Cutting aircraft tracks into flights and summarising each flight.

Segmentation always runs over an aircraft's full cleaned history (never a
date slice), so a flight_id depends only on the bronze table.

A flight starts at a report whose predecessor is missing, on the ground while
it is airborne, or too long ago; its segment number is the running count of
starts.  Both need the whole track in order, but no task needs to hold a whole
track.  Each track is cut into time pieces (``TrackLayout.piece_s``); inside a
piece one window finds predecessors and cuts the reports into piece-local
segments, the piece's first report provisionally starting one.  One record
per piece-local segment (its first and last report, plus sums, counts and
maxima when building flights) then goes through a window per aircraft, which
decides whether each piece's first local segment continues the previous
flight and numbers the flights.  These records per aircraft are bounded by
the time span of its history and its number of flights, however densely an
address reports.

``summarize_track_pieces`` merges the records into flights directly;
``segment_clean_states`` joins each report to its record's flight number.
``flag_flight_starts`` and ``assign_flight_ids`` state the same rules as one
window over each whole track; they define the result and are tested equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import AIRPORTS, SEGMENTS, TRACKS, AirportMatch, SegmentRules, TrackLayout
from contrail.functions.clock import epoch_date
from contrail.functions.geo import haversine_km
from contrail.operators.airports import nearest_airport_columns, prepare_airports
from contrail.operators.states import clean_states
from contrail.schemas import FLIGHT_COLUMNS


def _track():
    return Window.partitionBy("icao24").orderBy("api_timestamp")


def flag_flight_starts(states: DataFrame, rules: SegmentRules = SEGMENTS) -> DataFrame:
    """``is_new_flight``: first report, take-off (ground then airborne) or a long gap.

    Never null: an unknown ``on_ground`` on either side is no take-off, and
    landing is no boundary.
    """
    flag = _start_rule(F.lag("api_timestamp").over(_track()), F.lag("on_ground").over(_track()),
                       F.col("api_timestamp"), F.col("on_ground"), rules)
    return states.withColumn("is_new_flight", flag)


def assign_flight_ids(flagged: DataFrame) -> DataFrame:
    """``segment``: running count of starts (first report is 1); ``flight_id``: icao24_segment."""
    running = _track().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seg = F.sum(F.col("is_new_flight").cast("long")).over(running)
    return flagged.withColumn("segment", seg).withColumn(
        "flight_id", F.concat(F.col("icao24"), F.lit("_"), F.col("segment").cast("string"))
    )


def _start_rule(prev_ts, prev_ground, ts, ground, rules: SegmentRules):
    take_off = F.coalesce(prev_ground & ~ground, F.lit(False))
    gap = F.coalesce(ts - prev_ts > F.lit(rules.gap_s), F.lit(False))
    return prev_ts.isNull() | take_off | gap


def _local_segments(clean: DataFrame, rules: SegmentRules, layout: TrackLayout) -> DataFrame:
    """Reports with their piece, local start flag and piece-local segment number.

    The first report of every piece provisionally starts a local segment.
    Reports that already have their ``_piece`` keep it, and with it how they are dealt out.
    """
    ts, ground = F.col("api_timestamp"), F.col("on_ground")
    # A non-nullable piece number: a nullable join key would make the optimizer
    # add a not-null filter to one side only, and the two sides could then no
    # longer share the shuffles they have in common.
    piece = F.coalesce(F.floor(ts / F.lit(layout.piece_s)), F.lit(0).cast("bigint"))
    rows = clean if "_piece" in clean.columns else clean.withColumn("_piece", piece)
    in_piece = Window.partitionBy("icao24", "_piece").orderBy("api_timestamp")
    flag = _start_rule(F.lag("api_timestamp").over(in_piece), F.lag("on_ground").over(in_piece), ts, ground, rules)
    return rows.withColumn("_flag", flag).withColumn(
        "_local_seg",
        F.sum(F.col("_flag").cast("long")).over(in_piece.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )


def number_piece_records(partial: DataFrame, rules: SegmentRules) -> DataFrame:
    """Add ``_starts`` (does this piece-local segment start a flight) and the flight ``segment``.

    ``partial`` has one row per (icao24, _piece, _local_seg) with ``_first`` and
    ``_last`` structs holding api_timestamp and on_ground.
    """
    by_aircraft = Window.partitionBy("icao24").orderBy("_piece", "_local_seg")
    prev_last = F.lag("_last").over(by_aircraft)
    starts = F.when(F.col("_local_seg") > 1, F.lit(True)).otherwise(
        _start_rule(prev_last["api_timestamp"], prev_last["on_ground"],
                    F.col("_first.api_timestamp"), F.col("_first.on_ground"), rules)
    )
    return partial.withColumn("_starts", starts).withColumn(
        "segment",
        F.sum(F.col("_starts").cast("long")).over(by_aircraft.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )


def segment_clean_states(clean: DataFrame, rules: SegmentRules = SEGMENTS,
                         layout: TrackLayout = TRACKS) -> DataFrame:
    """Cleaned reports with is_new_flight, segment and flight_id added, piece by piece.

    Each report joins the stitched number of its piece-local segment; a report
    starts a flight when it starts its local segment and that local segment
    starts a flight.
    """
    local = _local_segments(clean, rules, layout)
    keys = ["icao24", "_piece", "_local_seg"]
    partial = local.groupBy(*keys).agg(
        F.min(F.struct("api_timestamp", "on_ground")).alias("_first"),
        F.max(F.struct("api_timestamp", "on_ground")).alias("_last"),
    )
    numbered = number_piece_records(partial, rules).select(*keys, "_starts", "segment")
    joined = local.join(numbered, keys, "inner")
    return joined.withColumn("is_new_flight", F.col("_flag") & F.col("_starts")).withColumn(
        "flight_id", F.concat(F.col("icao24"), F.lit("_"), F.col("segment").cast("string"))
    ).drop("_piece", "_flag", "_local_seg", "_starts")


def segment_states(states: DataFrame, rules: SegmentRules = SEGMENTS,
                   layout: TrackLayout = TRACKS) -> DataFrame:
    """Flight membership of every cleaned report of raw bronze ``states``."""
    seg = segment_clean_states(clean_states(states), rules, layout)
    return seg.select("icao24", "api_timestamp", "on_ground", "is_new_flight", "segment", "flight_id")


def summarize_flights(segmented: DataFrame) -> DataFrame:
    """One record per segment: times, altitude and speed figures, end positions.

    callsign and origin_country come from the earliest report even when null.
    """
    first = F.min(F.struct("api_timestamp", "callsign", "origin_country", "latitude", "longitude"))
    last = F.max(F.struct("api_timestamp", "latitude", "longitude"))
    agg = segmented.groupBy("icao24", "segment").agg(
        first.alias("_first"),
        last.alias("_last"),
        F.avg("baro_altitude").alias("avg_altitude"),
        F.max("baro_altitude").alias("max_altitude"),
        F.avg("velocity").alias("avg_speed"),
        F.max("velocity").alias("max_speed"),
        F.count(F.lit(1)).alias("state_count"),
    )
    return agg.select(
        F.concat(F.col("icao24"), F.lit("_"), F.col("segment").cast("string")).alias("flight_id"),
        "icao24",
        F.col("_first.callsign").alias("callsign"),
        F.col("_first.api_timestamp").alias("departure_ts"),
        F.col("_last.api_timestamp").alias("arrival_ts"),
        "avg_altitude", "max_altitude", "avg_speed", "max_speed",
        F.col("_first.origin_country").alias("origin_country"),
        F.col("_first.latitude").alias("origin_lat"),
        F.col("_first.longitude").alias("origin_lon"),
        F.col("_last.latitude").alias("dest_lat"),
        F.col("_last.longitude").alias("dest_lon"),
        "state_count",
    )


def add_flight_times(flights: DataFrame) -> DataFrame:
    """duration_min (fractional minutes) and flight_date (UTC date of departure)."""
    return flights.withColumns(
        {
            "duration_min": (F.col("arrival_ts") - F.col("departure_ts")) / F.lit(60.0),
            "flight_date": epoch_date(F.col("departure_ts")),
        }
    )


def add_flight_distance(flights: DataFrame, rules: AirportMatch = AIRPORTS) -> DataFrame:
    """traveled_distance: great-circle km from origin to destination (not path length)."""
    return flights.withColumn(
        "traveled_distance",
        haversine_km(F.col("origin_lat"), F.col("origin_lon"), F.col("dest_lat"),
                     F.col("dest_lon"), rules.earth_radius_km),
    )


def add_flight_airports(flights: DataFrame, airport_cells: DataFrame,
                        rules: AirportMatch = AIRPORTS) -> DataFrame:
    """origin_airport and dest_airport: nearest airport within reach of each end."""
    with_origin = nearest_airport_columns(flights, "origin_lat", "origin_lon", "origin", airport_cells, rules)
    with_dest = nearest_airport_columns(with_origin, "dest_lat", "dest_lon", "dest", airport_cells, rules)
    return with_dest.drop("origin_airport_km", "dest_airport_km")


def piece_records(clean: DataFrame, rules: SegmentRules = SEGMENTS, layout: TrackLayout = TRACKS) -> DataFrame:
    """One record per (icao24, _piece, _local_seg): first and last report, sums, counts and maxima.

    Inside each (aircraft, piece) the reports are cut into piece-local segments,
    each piece's first report provisionally starting one.
    """
    return _local_segments(clean, rules, layout).groupBy("icao24", "_piece", "_local_seg").agg(
        F.min(F.struct("api_timestamp", "on_ground", "callsign", "origin_country", "latitude", "longitude")).alias("_first"),
        F.max(F.struct("api_timestamp", "on_ground", "latitude", "longitude")).alias("_last"),
        F.sum("baro_altitude").alias("_alt_sum"), F.count("baro_altitude").alias("_alt_n"),
        F.max("baro_altitude").alias("max_altitude"),
        F.sum("velocity").alias("_spd_sum"), F.count("velocity").alias("_spd_n"),
        F.max("velocity").alias("max_speed"),
        F.count(F.lit(1)).alias("_n"),
    )


def flights_of_records(merged: DataFrame) -> DataFrame:
    """Flight records from one merged piece record per (icao24, segment)."""
    return merged.select(
        F.concat(F.col("icao24"), F.lit("_"), F.col("segment").cast("string")).alias("flight_id"),
        "icao24",
        F.col("_first.callsign").alias("callsign"),
        F.col("_first.api_timestamp").alias("departure_ts"),
        F.col("_last.api_timestamp").alias("arrival_ts"),
        F.try_divide("_alt_sum", "_alt_n").alias("avg_altitude"), "max_altitude",
        F.try_divide("_spd_sum", "_spd_n").alias("avg_speed"), "max_speed",
        F.col("_first.origin_country").alias("origin_country"),
        F.col("_first.latitude").alias("origin_lat"),
        F.col("_first.longitude").alias("origin_lon"),
        F.col("_last.latitude").alias("dest_lat"),
        F.col("_last.longitude").alias("dest_lon"),
        F.col("_n").alias("state_count"),
    )


def summarize_track_pieces(clean: DataFrame, rules: SegmentRules = SEGMENTS,
                           layout: TrackLayout = TRACKS) -> DataFrame:
    """Flight records built piece by piece, with no per-row join back.

    A window over the piece records, per aircraft, decides whether a piece's
    first local segment really starts a flight (from the previous record's last
    report) and numbers the flights; the records of each flight are then
    merged.  Only these records cross the second exchange.
    Equal to ``summarize_flights(segment_clean_states(clean))``.
    """
    numbered = number_piece_records(piece_records(clean, rules, layout), rules)
    return flights_of_records(numbered.groupBy("icao24", "segment").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        *[F.sum(x).alias(x) for x in ("_alt_sum", "_alt_n", "_spd_sum", "_spd_n", "_n")],
        *[F.max(x).alias(x) for x in ("max_altitude", "max_speed")],
    ))


def finish_flights(summary: DataFrame, airports: DataFrame, airport_rules: AirportMatch = AIRPORTS) -> DataFrame:
    """Add times, airports and distance to flight records, in the columns of the flights table."""
    located = add_flight_airports(add_flight_times(summary), prepare_airports(airports, airport_rules), airport_rules)
    return add_flight_distance(located, airport_rules).select(*FLIGHT_COLUMNS)


def flight_segments(states: DataFrame, airports: DataFrame,
                    rules: SegmentRules = SEGMENTS,
                    airport_rules: AirportMatch = AIRPORTS,
                    layout: TrackLayout = TRACKS) -> DataFrame:
    """Every segment as a flight record, before the validity filter."""
    return finish_flights(summarize_track_pieces(clean_states(states), rules, layout), airports, airport_rules)


def filter_valid_flights(flights: DataFrame, rules: SegmentRules = SEGMENTS) -> DataFrame:
    """Keep flights lasting at least ``min_minutes`` with at least ``min_states`` reports."""
    return flights.where(
        (F.col("duration_min") >= F.lit(rules.min_minutes))
        & (F.col("state_count") >= F.lit(rules.min_states))
    )


def reconstruct_flights(states: DataFrame, airports: DataFrame,
                        rules: SegmentRules = SEGMENTS,
                        airport_rules: AirportMatch = AIRPORTS,
                        layout: TrackLayout = TRACKS) -> DataFrame:
    """The silver flights of a bronze history: every valid flight."""
    return filter_valid_flights(flight_segments(states, airports, rules, airport_rules, layout), rules)

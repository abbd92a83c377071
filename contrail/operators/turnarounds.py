"""Time that aircraft spend on the ground between a landing and the next take-off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import AIRPORTS, TRACKS, TURNAROUNDS, AirportMatch, TrackLayout, TurnaroundRules
from contrail.operators.airports import nearest_airport_columns, prepare_airports
from contrail.operators.states import clean_states


def _changed(value: Column, order) -> Column:
    """1 where ``value`` differs from the row before, else 0."""
    return F.coalesce((value != F.lag(value).over(order)).cast("int"), F.lit(0))


def ground_and_air(clean: DataFrame, layout: TrackLayout = TRACKS) -> DataFrame:
    """Longest stretches of successive reports on the ground or in the air: icao24, first and last report.

    Each track is cut in time pieces first, so that the window over a whole
    track sees one record per stretch and piece.  Reports that don't say
    whether the aircraft is on the ground are passed over.
    """
    report = F.struct("api_timestamp", "on_ground", "latitude", "longitude")
    rows = clean.where("on_ground IS NOT NULL").withColumn("piece", F.floor(F.col("api_timestamp") / layout.piece_s))
    in_piece = Window.partitionBy("icao24", "piece").orderBy("api_timestamp")
    runs = (
        rows.withColumn("changed", _changed(F.col("on_ground"), in_piece))
        .withColumn("run", F.sum("changed").over(in_piece))
        .groupBy("icao24", "piece", "run").agg(F.min(report).alias("first"), F.max(report).alias("last"))
    )
    track = Window.partitionBy("icao24").orderBy("first.api_timestamp")
    return (
        runs.withColumn("changed", _changed(F.col("first.on_ground"), track))
        .withColumn("stretch", F.sum("changed").over(track))
        .groupBy("icao24", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


def turnarounds(states: DataFrame, airports: DataFrame, rules: TurnaroundRules = TURNAROUNDS,
                airport_rules: AirportMatch = AIRPORTS, layout: TrackLayout = TRACKS) -> DataFrame:
    """Ground stays whose landing and take-off were both seen, at one airport.

    An airborne report must come within ``rules.seen_s`` before the stay's first
    report and after its last one.  The stay ends with the report of the take-off.
    """
    track = Window.partitionBy("icao24").orderBy("stretch")
    stays = (
        ground_and_air(clean_states(states), layout)
        .withColumn("airborne_until", F.lag("last.api_timestamp").over(track))
        .withColumn("takeoff_ts", F.lead("first.api_timestamp").over(track))
        .where(F.col("first.on_ground"))
        .where((F.col("first.api_timestamp") - F.col("airborne_until") <= rules.seen_s)
               & (F.col("takeoff_ts") - F.col("last.api_timestamp") <= rules.seen_s))
        .select("icao24", F.col("first.api_timestamp").alias("landing_ts"), "takeoff_ts",
                F.col("first.latitude").alias("first_lat"), F.col("first.longitude").alias("first_lon"),
                F.col("last.latitude").alias("last_lat"), F.col("last.longitude").alias("last_lon"))
    )
    cells = prepare_airports(airports, airport_rules)
    for end in ("first", "last"):
        stays = nearest_airport_columns(stays, f"{end}_lat", f"{end}_lon", end, cells, airport_rules)
    return stays.where("first_airport = last_airport").select(
        "icao24", F.col("first_airport").alias("airport_icao"), "landing_ts", "takeoff_ts",
        ((F.col("takeoff_ts") - F.col("landing_ts")) / F.lit(60.0)).alias("ground_minutes"),
    )

"""Aircraft that circle near an airport, as in a holding pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import HOLDING, HoldingRules
from contrail.functions.geo import haversine_km
from contrail.operators.airports import nearest_airport_columns, prepare_airports
from contrail.operators.states import clean_states


def holding_loops(states: DataFrame, airports: DataFrame, rules: HoldingRules = HOLDING) -> DataFrame:
    """Runs of turns to one side that add up to a full circle or more, within reach of an airport.

    Straight legs of up to ``rules.leg_s`` belong to a run, which turning to the
    other side ends.  So do a silence longer than ``rules.silence_s`` and a jump
    that no aircraft can fly, as on addresses that several vehicles share.  The
    feed must report often enough to follow a turn, at least every 30 seconds.
    A window sees one report per address and snapshot time.
    """
    track = Window.partitionBy("icao24").orderBy("api_timestamp")
    flying = clean_states(states).where("NOT on_ground AND true_track IS NOT NULL AND NOT isnan(true_track)")
    seconds = F.col("api_timestamp") - F.lag("api_timestamp").over(track)
    km = haversine_km(F.lag("latitude").over(track), F.lag("longitude").over(track), F.col("latitude"), F.col("longitude"))
    lost = (seconds > rules.silence_s) | (km * 1000 > rules.max_speed * seconds)
    turn = F.pmod(F.col("true_track") - F.lag("true_track").over(track) + 180, F.lit(360.0)) - 180
    moves = flying.select("icao24", "api_timestamp", "latitude", "longitude", turn.alias("turn"), F.coalesce(lost, F.lit(True)).alias("lost"))
    moves = moves.withColumn("contact", F.sum(F.col("lost").cast("int")).over(track))
    # Between the reports that turn, an aircraft flies straight.
    turns = moves.where(~F.col("lost") & (F.abs("turn") >= rules.least_turn))
    ends = (
        (F.col("contact") != F.lag("contact").over(track)) | (F.signum("turn") != F.lag(F.signum("turn")).over(track))
        | (F.col("api_timestamp") - F.lag("api_timestamp").over(track) > rules.leg_s)
    )
    runs = turns.withColumn("ends", F.coalesce(ends.cast("int"), F.lit(0))).withColumn("run", F.sum("ends").over(track))
    circles = runs.groupBy("icao24", "run").agg(
        F.min("api_timestamp").alias("start_ts"), F.max("api_timestamp").alias("end_ts"), F.sum("turn").alias("turned"),
        F.min_by("latitude", "api_timestamp").alias("latitude"), F.min_by("longitude", "api_timestamp").alias("longitude"),
    ).where(F.abs("turned") >= 360)
    near = nearest_airport_columns(circles, "latitude", "longitude", "near", prepare_airports(airports)).where("near_airport IS NOT NULL")
    return near.select(
        "icao24", F.col("near_airport").alias("airport_icao"), "start_ts", "end_ts", F.when(F.col("turned") > 0, "right").otherwise("left").alias("direction"),
        F.floor(F.abs("turned") / 360).alias("loops"), ((F.col("end_ts") - F.col("start_ts")) / F.lit(60.0)).alias("minutes"),
    )

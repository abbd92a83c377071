"""Encounters of aircraft that came too close to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import AIRPORTS, SEPARATION, SeparationMinima
from contrail.functions.geo import haversine_km
from contrail.operators.states import clean_states

_CELL = ["cell_x", "cell_y", "cell_z", "cell_level"]


def conflicts(states: DataFrame, minima: SeparationMinima = SEPARATION) -> DataFrame:
    """Pairs of airborne reports of one snapshot time below both minima: aircraft_a, aircraft_b, api_timestamp, km.

    Space is cut in cells, four times as wide as the minima, by earth-centred
    coordinates and altitude, which have no seam and no poles.  One report of a
    pair stays in its own cell and the other goes to every cell that it can
    reach, so each pair meets once and only near reports are compared.
    """
    lat, lon, radius = F.radians("latitude"), F.radians("longitude"), AIRPORTS.earth_radius_km
    axes = [radius * F.cos(lat) * F.cos(lon), radius * F.cos(lat) * F.sin(lon), radius * F.sin(lat), F.col("baro_altitude")]
    reaches = [minima.max_km, minima.max_km, minima.max_km, minima.max_m]
    flying = clean_states(states).where("NOT on_ground AND baro_altitude IS NOT NULL AND NOT isnan(baro_altitude)")
    report = ["latitude", "longitude", "baro_altitude"]
    left = flying.select(F.col("icao24").alias("aircraft_a"), "api_timestamp", *[F.col(c).alias(f"{c}_a") for c in report],
                         *[F.floor(x / (4 * reach)).alias(c) for c, x, reach in zip(_CELL, axes, reaches)])
    right = flying.select(F.col("icao24").alias("aircraft_b"), "api_timestamp", *[F.col(c).alias(f"{c}_b") for c in report],
                          *[x.alias(f"at_{c}") for c, x in zip(_CELL, axes)])
    for c, reach in zip(_CELL, reaches):
        # A little further than the minimum, so that rounding loses no pair.
        near, far = [F.floor((F.col(f"at_{c}") + side * 1.001 * reach) / (4 * reach)) for side in (-1, 1)]
        right = right.withColumn(c, F.explode(F.sequence(near, far))).drop(f"at_{c}")
    km = haversine_km(F.col("latitude_a"), F.col("longitude_a"), F.col("latitude_b"), F.col("longitude_b"))
    return (
        left.join(right, ["api_timestamp", *_CELL])
        .where((F.col("aircraft_a") < F.col("aircraft_b")) & (F.abs(F.col("baro_altitude_a") - F.col("baro_altitude_b")) < minima.max_m))
        .select("aircraft_a", "aircraft_b", "api_timestamp", km.alias("km")).where(F.col("km") < minima.max_km)
    )


def separation_losses(states: DataFrame, minima: SeparationMinima = SEPARATION) -> DataFrame:
    """Encounters: the successive conflicts of two aircraft, with their span, number and least distance."""
    order = Window.partitionBy("aircraft_a", "aircraft_b").orderBy("api_timestamp")
    breaks = (F.col("api_timestamp") - F.lag("api_timestamp").over(order) > minima.encounter_gap_s).cast("int")
    return (
        conflicts(states, minima).withColumn("breaks", F.coalesce(breaks, F.lit(0)))
        .withColumn("encounter", F.sum("breaks").over(order))
        .groupBy("aircraft_a", "aircraft_b", "encounter")
        .agg(F.min("api_timestamp").alias("start_ts"), F.max("api_timestamp").alias("end_ts"),
             F.count("*").alias("conflict_count"), F.min("km").alias("closest_km"))
        .drop("encounter")
    )

"""Gold rollups over flights, reports and stored anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.config import CARRIERS, CONGESTION, TRACKS, CarrierRules, CongestionLevels, TrackLayout
from contrail.functions.clock import epoch_date
from contrail.functions.text import carrier_code
from contrail.schemas import AIRPORT_STATS_COLUMNS, CARRIER_COLUMNS, CONGESTION_COLUMNS


def airport_roles(flights: DataFrame) -> DataFrame:
    """Each flight twice: once under its origin ('O'), once under its destination ('D').

    A round trip therefore counts twice at its airport.  Roles without an
    airport are dropped.  ``flight_date`` is recomputed from departure_ts and
    also dates the arrival.
    """
    roles = F.array(
        F.struct(F.lit("O").alias("role"), F.col("origin_airport").alias("airport_icao")),
        F.struct(F.lit("D").alias("role"), F.col("dest_airport").alias("airport_icao")),
    )
    return (
        flights.select(
            epoch_date(F.col("departure_ts")).alias("flight_date"),
            "icao24", "duration_min", "traveled_distance", "avg_altitude", "avg_speed",
            F.inline(roles),
        )
        .where(F.col("airport_icao").isNotNull())
    )


def daily_airport_stats(flights: DataFrame) -> DataFrame:
    """Departures, arrivals, movements, aircraft counts and flight averages per airport-day.

    Two aggregation levels replace the three distinct counts: first per
    (date, airport, aircraft) - which also pre-aggregates a busy aircraft's
    roles map-side - then per (date, airport).  Averages run over roles, and
    one-sided aircraft counts are null rather than 0.
    """
    roles = airport_roles(flights)
    is_dep = F.col("role") == "O"
    is_arr = F.col("role") == "D"
    measures = {
        "duration": "duration_min", "distance": "traveled_distance",
        "altitude": "avg_altitude", "speed": "avg_speed",
    }
    per_aircraft = roles.groupBy("flight_date", "airport_icao", "icao24").agg(
        F.count_if(is_dep).alias("deps"),
        F.count_if(is_arr).alias("arrs"),
        *[F.sum(c).alias(f"s_{k}") for k, c in measures.items()],
        *[F.count(c).alias(f"n_{k}") for k, c in measures.items()],
    )
    has_icao = F.col("icao24").isNotNull()
    stats = per_aircraft.groupBy("flight_date", "airport_icao").agg(
        F.sum("deps").alias("num_departures"),
        F.sum("arrs").alias("num_arrivals"),
        *[(F.sum(f"s_{k}") / F.sum(f"n_{k}")).alias(f"_avg_{k}") for k in measures],
        F.count_if(has_icao & (F.col("arrs") > 0)).alias("_arr_aircraft"),
        F.count_if(has_icao & (F.col("deps") > 0)).alias("_dep_aircraft"),
        F.count_if(has_icao).alias("unique_aircraft"),
    )
    return stats.select(
        "flight_date", "airport_icao", "num_departures", "num_arrivals",
        (F.col("num_departures") + F.col("num_arrivals")).alias("total_movements"),
        F.col("_avg_duration").alias("avg_duration"),
        F.col("_avg_distance").alias("avg_distance"),
        F.col("_avg_altitude").alias("avg_cruise_altitude"),
        F.col("_avg_speed").alias("avg_cruise_speed"),
        F.when(F.col("num_arrivals") > 0, F.col("_arr_aircraft")).alias("arriving_aircraft"),
        F.when(F.col("num_departures") > 0, F.col("_dep_aircraft")).alias("departing_aircraft"),
        "unique_aircraft",
    ).select(*AIRPORT_STATS_COLUMNS)


def airport_departures(flights: DataFrame) -> DataFrame:
    """Per date and non-null origin: departures and distinct departing aircraft."""
    dated = flights.withColumn("flight_date", epoch_date(F.col("departure_ts")))
    return dated.where(F.col("origin_airport").isNotNull()).groupBy(
        "flight_date", F.col("origin_airport").alias("airport_icao")
    ).agg(F.count(F.lit(1)).alias("num_departures"), F.count_distinct("icao24").alias("departing_aircraft"))


def airport_arrivals(flights: DataFrame) -> DataFrame:
    """Per departure date and non-null destination: arrivals and distinct arriving aircraft."""
    dated = flights.withColumn("flight_date", epoch_date(F.col("departure_ts")))
    return dated.where(F.col("dest_airport").isNotNull()).groupBy(
        "flight_date", F.col("dest_airport").alias("airport_icao")
    ).agg(F.count(F.lit(1)).alias("num_arrivals"), F.count_distinct("icao24").alias("arriving_aircraft"))


def airport_movements(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Full outer join of departures and arrivals on (date, airport).

    Missing flight counts become 0 and total_movements is their sum; the
    aircraft count of a missing side stays null.
    """
    joined = departures.join(arrivals, ["flight_date", "airport_icao"], "full")
    return joined.select(
        "flight_date", "airport_icao",
        F.coalesce("num_departures", F.lit(0)).alias("num_departures"),
        F.coalesce("num_arrivals", F.lit(0)).alias("num_arrivals"),
        (F.coalesce("num_departures", F.lit(0)) + F.coalesce("num_arrivals", F.lit(0))).alias("total_movements"),
        "arriving_aircraft", "departing_aircraft",
    )


def airport_flight_averages(roles: DataFrame) -> DataFrame:
    """Per date and airport, means over flight roles (a round trip counts twice)."""
    return roles.groupBy("flight_date", "airport_icao").agg(
        F.avg("duration_min").alias("avg_duration"),
        F.avg("traveled_distance").alias("avg_distance"),
        F.avg("avg_altitude").alias("avg_cruise_altitude"),
        F.avg("avg_speed").alias("avg_cruise_speed"),
    )


def airport_unique_aircraft(roles: DataFrame) -> DataFrame:
    """Distinct aircraft per date and airport across both roles."""
    return roles.groupBy("flight_date", "airport_icao").agg(F.count_distinct("icao24").alias("unique_aircraft"))


def daily_airport_stats_composed(flights: DataFrame) -> DataFrame:
    """The airport table as separate aggregates and joins.

    Same result as ``daily_airport_stats``, which computes it in one two-level
    aggregation instead of four aggregates and three joins; kept as the
    readable statement of the table and to test the fused form against.
    """
    roles = airport_roles(flights)
    moves = airport_movements(airport_departures(flights), airport_arrivals(flights))
    out = moves.join(airport_flight_averages(roles), ["flight_date", "airport_icao"], "left").join(
        airport_unique_aircraft(roles), ["flight_date", "airport_icao"], "left")
    return out.select(*AIRPORT_STATS_COLUMNS)


def carrier_performance(flights: DataFrame, rules: CarrierRules = CARRIERS) -> DataFrame:
    """Flights and means per (date, carrier, registration country), with an efficiency score.

    efficiency_score = (avg_speed * avg_distance) / (avg_duration * avg_altitude),
    null when the divisor is zero or any input is null.
    """
    named = flights.where(F.col("callsign").isNotNull()).select(
        epoch_date(F.col("departure_ts")).alias("flight_date"),
        carrier_code(F.col("callsign")).alias("carrier_code"),
        "origin_country", "duration_min", "traveled_distance", "avg_altitude", "avg_speed",
    )
    agg = named.groupBy("flight_date", "carrier_code", "origin_country").agg(
        F.count(F.lit(1)).alias("num_flights"),
        F.avg("duration_min").alias("avg_duration"),
        F.avg("traveled_distance").alias("avg_distance"),
        F.avg("avg_altitude").alias("avg_altitude"),
        F.avg("avg_speed").alias("avg_speed"),
    ).where(F.col("num_flights") >= F.lit(rules.min_flights))
    score = F.try_divide(F.col("avg_speed") * F.col("avg_distance"),
                         F.col("avg_duration") * F.col("avg_altitude"))
    return agg.withColumn("efficiency_score", score).select(*CARRIER_COLUMNS)


def congestion_level(count: Column, levels: CongestionLevels = CONGESTION) -> Column:
    return (
        F.when(count > F.lit(levels.high), "HIGH")
        .when(count > F.lit(levels.medium), "MEDIUM")
        .otherwise("LOW")
    )


def airborne_cells(states: DataFrame) -> DataFrame:
    """Airborne reports keyed by congestion cell.

    The cell mixes event time (hour_date) with the ingest clock (ingest_hour).
    A null or NaN coordinate gives a null grid value; such rows form their own
    cells.
    """
    lat_ok = F.col("latitude").isNotNull() & ~F.isnan("latitude")
    lon_ok = F.col("longitude").isNotNull() & ~F.isnan("longitude")
    return states.where(F.col("on_ground") == F.lit(False)).select(
        epoch_date(F.col("api_timestamp")).alias("hour_date"),
        "ingest_hour",
        F.when(lat_ok, F.floor("latitude")).alias("grid_lat"),
        F.when(lon_ok, F.floor("longitude")).alias("grid_lon"),
        "icao24", "baro_altitude", "velocity",
    )


def airspace_congestion(states: DataFrame, levels: CongestionLevels = CONGESTION) -> DataFrame:
    """Distinct airborne aircraft, mean altitude and speed per cell, date and hour.

    The exact distinct count is planned as a two-level aggregate on
    (cell, icao24), so a crowded cell is pre-aggregated map-side.
    """
    agg = airborne_cells(states).groupBy("hour_date", "ingest_hour", "grid_lat", "grid_lon").agg(
        F.count_distinct("icao24").alias("aircraft_count"),
        F.avg("baro_altitude").alias("avg_altitude"),
        F.avg("velocity").alias("avg_speed"),
    )
    return agg.withColumn("congestion_level", congestion_level(F.col("aircraft_count"), levels)).select(
        *CONGESTION_COLUMNS
    )


def approx_airspace_congestion(states: DataFrame, levels: CongestionLevels = CONGESTION,
                               lg_config_k: int = 14) -> DataFrame:
    """Congestion with an estimated distinct aircraft count per cell.

    One aggregation pass with an HLL sketch per cell instead of a shuffle of
    (cell, aircraft) pairs.  Small cells stay in the sketch's exact list mode;
    with lgConfigK=14 large cells have a relative standard error near 0.8%.
    """
    agg = airborne_cells(states).groupBy("hour_date", "ingest_hour", "grid_lat", "grid_lon").agg(
        F.hll_sketch_agg("icao24", lg_config_k).alias("_sketch"),
        F.avg("baro_altitude").alias("avg_altitude"),
        F.avg("velocity").alias("avg_speed"),
    )
    est = F.round(F.hll_sketch_estimate("_sketch")).cast("long")
    return agg.withColumn("aircraft_count", est).withColumn(
        "congestion_level", congestion_level(F.col("aircraft_count"), levels)
    ).select(*CONGESTION_COLUMNS)


def route_stats(flights: DataFrame) -> DataFrame:
    """Flights, aircraft, mean duration and distance and date span per directed route."""
    routed = flights.where(F.col("origin_airport").isNotNull() & F.col("dest_airport").isNotNull())
    return routed.groupBy("origin_airport", "dest_airport").agg(
        F.count(F.lit(1)).alias("num_flights"),
        F.count_distinct("icao24").alias("unique_aircraft"),
        F.avg("duration_min").alias("avg_duration_min"),
        F.avg("traveled_distance").alias("avg_distance_km"),
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
    )


def aircraft_daily_utilization(flights: DataFrame) -> DataFrame:
    """Flights, minutes flown and distance per aircraft and flight date."""
    return flights.groupBy("flight_date", "icao24").agg(
        F.count(F.lit(1)).alias("num_flights"),
        F.sum("duration_min").alias("flight_minutes"),
        F.sum("traveled_distance").alias("distance_km"),
        F.min("departure_ts").alias("first_departure_ts"),
        F.max("arrival_ts").alias("last_arrival_ts"),
    )


def match_anomalies_to_flights(anomalies: DataFrame, flights: DataFrame,
                               layout: TrackLayout = TRACKS) -> DataFrame:
    """Pairs (anomaly row, flight) where the anomaly's aircraft flew that flight at that time.

    icao24 equal (both non-null) and departure_ts <= api_timestamp <= arrival_ts.
    The range condition runs as an equi-join on (icao24, time bucket): each
    flight is listed under every bucket it spans, each anomaly under its own, so
    a join task only pairs rows of one aircraft and one bucket - never every
    anomaly of a busy address with every one of its flights.
    """
    b = layout.range_bucket_s
    spans = flights.where(F.col("icao24").isNotNull()).select(
        "flight_id", F.col("icao24").alias("_f_icao24"), "departure_ts", "arrival_ts",
        "origin_airport", "dest_airport",
        F.explode(F.sequence(F.floor(F.col("departure_ts") / b), F.floor(F.col("arrival_ts") / b))).alias("_bucket"),
    )
    points = anomalies.where(F.col("icao24").isNotNull()).withColumn(
        "_bucket", F.floor(F.col("api_timestamp") / b)
    )
    cond = (
        (points["icao24"] == spans["_f_icao24"]) & (points["_bucket"] == spans["_bucket"])
        & (spans["departure_ts"] <= points["api_timestamp"]) & (points["api_timestamp"] <= spans["arrival_ts"])
    )
    return points.join(spans, cond, "inner").drop(spans["_bucket"]).drop(points["_bucket"]).drop("_f_icao24")


def anomalies_by_flight(anomalies: DataFrame, flights: DataFrame,
                        layout: TrackLayout = TRACKS) -> DataFrame:
    """Stored anomalies per flight, type and severity, with first and last time."""
    matched = match_anomalies_to_flights(anomalies, flights, layout)
    return matched.groupBy("flight_id", "anomaly_type", "anomaly_severity").agg(
        F.count(F.lit(1)).alias("occurrence_count"),
        F.min("api_timestamp").alias("first_ts"),
        F.max("api_timestamp").alias("last_ts"),
    )


def anomalies_by_route(anomalies: DataFrame, flights: DataFrame,
                       layout: TrackLayout = TRACKS) -> DataFrame:
    """Anomalies per directed route and type, with the share of the route's flights."""
    routed = F.col("origin_airport").isNotNull() & F.col("dest_airport").isNotNull()
    matched = match_anomalies_to_flights(anomalies, flights.where(routed), layout)
    per_route = matched.groupBy("origin_airport", "dest_airport", "anomaly_type").agg(
        F.count(F.lit(1)).alias("occurrence_count"),
        F.count_distinct("flight_id").alias("flights_affected"),
    )
    route_size = flights.where(routed).groupBy("origin_airport", "dest_airport").agg(
        F.count(F.lit(1)).alias("route_flights")
    )
    out = per_route.join(route_size, ["origin_airport", "dest_airport"], "inner")
    return out.select(
        "origin_airport", "dest_airport", "anomaly_type", "occurrence_count", "flights_affected",
        "route_flights", (F.col("occurrence_count") / F.col("route_flights")).alias("anomalies_per_flight"),
    )


def anomalies_by_carrier(anomalies: DataFrame) -> DataFrame:
    """Anomalies per carrier, run date, type and severity, with aircraft involved."""
    named = anomalies.where(F.col("callsign").isNotNull()).withColumn(
        "carrier_code", carrier_code(F.col("callsign"))
    )
    return named.groupBy("detection_date", "carrier_code", "anomaly_type", "anomaly_severity").agg(
        F.count(F.lit(1)).alias("occurrence_count"),
        F.count_distinct("icao24").alias("aircraft_count"),
    )

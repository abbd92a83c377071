"""Schemas and column lists of the pipeline's tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The bronze table of position reports: 22 fields, in this order.
BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("icao24", T.StringType()),
        T.StructField("callsign", T.StringType()),
        T.StructField("origin_country", T.StringType()),
        T.StructField("time_position", T.LongType()),
        T.StructField("last_contact", T.LongType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("baro_altitude", T.DoubleType()),
        T.StructField("on_ground", T.BooleanType()),
        T.StructField("velocity", T.DoubleType()),
        T.StructField("true_track", T.DoubleType()),
        T.StructField("vertical_rate", T.DoubleType()),
        T.StructField("sensors", T.ArrayType(T.IntegerType())),
        T.StructField("geo_altitude", T.DoubleType()),
        T.StructField("squawk", T.StringType()),
        T.StructField("spi", T.BooleanType()),
        T.StructField("position_source", T.IntegerType()),
        T.StructField("category", T.IntegerType()),
        T.StructField("api_timestamp", T.LongType()),
        T.StructField("ingested_at", T.StringType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("ingest_hour", T.IntegerType()),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

# The 18 fields a feed state array carries, by slot position.
STATE_SLOTS = BRONZE_COLUMNS[:18]

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

FLIGHT_COLUMNS = [
    "flight_id", "icao24", "callsign", "departure_ts", "arrival_ts",
    "avg_altitude", "max_altitude", "avg_speed", "max_speed", "origin_country",
    "origin_lat", "origin_lon", "dest_lat", "dest_lon", "state_count",
    "duration_min", "flight_date", "origin_airport", "dest_airport",
    "traveled_distance",
]

ANOMALY_COLUMNS = [
    "icao24", "callsign", "latitude", "longitude", "baro_altitude",
    "api_timestamp", "anomaly_type", "anomaly_severity", "detail",
]
STORED_ANOMALY_COLUMNS = ANOMALY_COLUMNS + ["detected_at", "detection_date"]

CONGESTION_KEYS = ["hour_date", "ingest_hour", "grid_lat", "grid_lon"]
CONGESTION_COLUMNS = CONGESTION_KEYS + [
    "aircraft_count", "avg_altitude", "avg_speed", "congestion_level",
]

AIRPORT_STATS_COLUMNS = [
    "flight_date", "airport_icao", "num_departures", "num_arrivals",
    "total_movements", "avg_duration", "avg_distance", "avg_cruise_altitude",
    "avg_cruise_speed", "arriving_aircraft", "departing_aircraft",
    "unique_aircraft",
]

CARRIER_COLUMNS = [
    "flight_date", "carrier_code", "origin_country", "num_flights",
    "avg_duration", "avg_distance", "avg_altitude", "avg_speed",
    "efficiency_score",
]

"""Reports on how airports run: daily operations, and punctuality against the timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import PUNCTUALITY, PunctualityRules
from contrail.functions.clock import epoch_date
from contrail.operators.airports import nearest_airport_columns, prepare_airports


def airport_ops_report(airport_stats: DataFrame, turnarounds: DataFrame, anomalies: DataFrame, airports: DataFrame) -> DataFrame:
    """Movements, turnarounds and nearby anomalies per airport and UTC day.

    Each part is counted by itself, and the counts are then added up, so no
    part's rows are multiplied by another's.  Turnarounds are dated by take-off,
    anomalies by their report; those far from any airport are left out.
    """
    key = ["report_date", "airport_icao"]
    moved = airport_stats.select(F.col("flight_date").alias("report_date"), "airport_icao", "num_departures", "num_arrivals")
    turned = turnarounds.groupBy(epoch_date(F.col("takeoff_ts")).alias("report_date"), "airport_icao").agg(
        F.count("*").alias("turnarounds"), F.avg("ground_minutes").alias("avg_ground_minutes"))
    near = nearest_airport_columns(anomalies, "latitude", "longitude", "near", prepare_airports(airports)).where("near_airport IS NOT NULL")
    odd = near.groupBy(epoch_date(F.col("api_timestamp")).alias("report_date"), F.col("near_airport").alias("airport_icao")).agg(
        F.count("*").alias("anomalies"), F.count_if(F.col("anomaly_severity") == "CRITICAL").alias("critical_anomalies"))
    parts = moved.unionByName(turned, allowMissingColumns=True).unionByName(odd, allowMissingColumns=True)

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    return parts.groupBy(*key).agg(
        total("num_departures"), total("num_arrivals"), total("turnarounds"), F.max("avg_ground_minutes").alias("avg_ground_minutes"),
        total("anomalies"), total("critical_anomalies"),
    )


def match_timetable(flights: DataFrame, timetable: DataFrame, rules: PunctualityRules = PUNCTUALITY) -> DataFrame:
    """Flights with the plan they flew: same callsign and route start, nearest planned departure.

    A plan is flown once, by the flight nearest to it.  Candidates meet by
    callsign and time bucket, so a callsign's whole history is never paired.
    """
    flown = flights.where("callsign <> '' AND origin_airport IS NOT NULL").select(
        "flight_id", "callsign", "origin_airport", "dest_airport", "departure_ts", "arrival_ts",
        F.floor(F.col("departure_ts") / rules.match_s).alias("bucket"))
    bucket = F.floor(F.col("sched_departure_ts") / rules.match_s)
    planned = timetable.where("callsign <> ''").select(
        "schedule_id", "callsign", "origin_airport", F.col("dest_airport").alias("planned_dest"), "sched_departure_ts", "sched_arrival_ts",
        F.explode(F.sequence(bucket - 1, bucket + 1)).alias("bucket"))
    off = F.abs(F.col("departure_ts") - F.col("sched_departure_ts"))
    pairs = flown.join(planned, ["callsign", "origin_airport", "bucket"]).withColumn("off", off).where(F.col("off") <= rules.match_s)
    for one, other in (("flight_id", "schedule_id"), ("schedule_id", "flight_id")):
        nearest = F.row_number().over(Window.partitionBy(one).orderBy("off", other))
        pairs = pairs.withColumn("nearest", nearest).where("nearest = 1").drop("nearest")
    return pairs.drop("bucket", "off")


def on_time_performance(flights: DataFrame, timetable: DataFrame, rules: PunctualityRules = PUNCTUALITY) -> DataFrame:
    """Delays and on-time rates per airport, carrier and direction (departure or arrival).

    Delays are in minutes and negative for early flights.  A flight that landed
    elsewhere than planned counts as diverted at the planned airport and has no
    arrival delay.  Flights without a plan and plans that weren't flown are left out.
    """
    matched = match_timetable(flights, timetable, rules)
    landed = F.coalesce(F.col("dest_airport") == F.col("planned_dest"), F.lit(False))
    ends = F.array(
        F.struct(F.lit("departure").alias("direction"), F.col("origin_airport").alias("airport_icao"),
                 ((F.col("departure_ts") - F.col("sched_departure_ts")) / 60).alias("delay_min")),
        F.struct(F.lit("arrival").alias("direction"), F.col("planned_dest").alias("airport_icao"),
                 F.when(landed, (F.col("arrival_ts") - F.col("sched_arrival_ts")) / 60).alias("delay_min")),
    )
    delays = matched.select(F.substring("callsign", 1, 3).alias("carrier"), F.inline(ends)).where("airport_icao IS NOT NULL")
    on_time = F.count_if(F.col("delay_min") <= rules.on_time_min)
    return delays.groupBy("airport_icao", "carrier", "direction").agg(
        F.count("*").alias("flights"), F.count_if(F.col("delay_min").isNull()).alias("diverted"),
        F.avg("delay_min").alias("avg_delay_min"), F.max("delay_min").alias("max_delay_min"), (on_time / F.count("*")).alias("on_time_rate"),
    )

"""How delays travel from one flight of an aircraft to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import DELAYS, DelayRules


def nearest_plans(flights: DataFrame, timetable: DataFrame, rules: DelayRules = DELAYS) -> DataFrame:
    """Pairs of flight_id and schedule_id that are each other's nearest in time under one callsign.

    Ties go to the lower id.  Flights meet the plans of their own time bucket
    and the two beside it, so a callsign's whole history is never paired.
    """
    def bucket(ts: str) -> Column:
        return F.floor(F.col(ts) / F.lit(rules.match_s))

    flown = flights.where("callsign <> ''").select("flight_id", "callsign", "departure_ts", bucket("departure_ts").alias("bucket"))
    near = F.array(*[bucket("sched_departure_ts") + i for i in (-1, 0, 1)])
    planned = timetable.where("callsign <> ''").select("schedule_id", "callsign", "sched_departure_ts", F.explode(near).alias("bucket"))
    apart = F.abs(F.col("departure_ts") - F.col("sched_departure_ts"))
    pairs = flown.join(planned, ["callsign", "bucket"]).withColumn("apart", apart).where(F.col("apart") <= rules.match_s)
    by_flight = pairs.groupBy("flight_id").agg(F.min(F.struct("apart", "schedule_id")).alias("best")).select("flight_id", "best.schedule_id")
    by_plan = pairs.groupBy("schedule_id").agg(F.min(F.struct("apart", "flight_id")).alias("best")).select("best.flight_id", "schedule_id")
    return by_flight.join(by_plan, ["flight_id", "schedule_id"])


def delay_propagation(flights: DataFrame, timetable: DataFrame, rules: DelayRules = DELAYS) -> DataFrame:
    """Delays of every flight that matches a plan, what it inherited, and the flight where that began.

    A flight inherits no more than its own delay, no more than the flight before
    was late, and no more than the aircraft was ready too late.  Delay that is
    handed on began with the aircraft's last flight that inherited nothing.
    """
    plans = timetable.select("schedule_id", "sched_departure_ts", "sched_arrival_ts")
    matched = nearest_plans(flights, timetable, rules).join(plans, "schedule_id")
    days = flights.select("flight_id", "icao24", "departure_ts", "arrival_ts").join(matched, "flight_id", "left")
    aircraft = Window.partitionBy("icao24").orderBy("departure_ts", "flight_id")

    def minutes(seconds: Column) -> Column:
        return seconds / F.lit(60.0)

    late = days.withColumns({
        "departure_delay_min": minutes(F.col("departure_ts") - F.col("sched_departure_ts")),
        "arrival_delay_min": minutes(F.col("arrival_ts") - F.col("sched_arrival_ts")),
    })
    before, ready = F.lag("arrival_delay_min").over(aircraft), F.lag("arrival_ts").over(aircraft) + F.lit(rules.turnaround_s)
    handed_on = F.least("departure_delay_min", before, minutes(ready - F.col("sched_departure_ts")))
    inherited = F.when(before.isNotNull() & (handed_on > 0), handed_on).otherwise(F.lit(0.0))
    told = late.withColumn("inherited_min", inherited)
    source = F.last(F.when(F.col("inherited_min") == 0, F.col("flight_id")), ignorenulls=True).over(aircraft)
    return told.withColumn("source_flight_id", source).where("schedule_id IS NOT NULL").select(
        "flight_id", "schedule_id", "departure_delay_min", "arrival_delay_min", "inherited_min", "source_flight_id")

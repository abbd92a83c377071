"""The best connections between airports, changes included."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import CONNECTIONS, ConnectionRules
from contrail.functions.clock import epoch_date
from contrail.sources.tables import checkpoint_root

_PAIR = ["flight_date", "origin_airport", "dest_airport"]
_TRIP = [*_PAIR, "departure_ts", "arrival_ts", "num_flights"]


def _unbeaten() -> Column:
    """Whether no connection of the pair leaves as late and arrives as early; of equal ones, that of fewest flights."""
    later = Window.partitionBy(*_PAIR).orderBy(F.desc("departure_ts"), "arrival_ts", "num_flights").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.col("arrival_ts") < F.min("arrival_ts").over(later), F.lit(True))


def _onward(flights: DataFrame, rules: ConnectionRules) -> DataFrame:
    """Where one gets from each airport after each arrival: the earliest next arrival at every other airport."""
    landed = flights.select("flight_date", F.col("dest_airport").alias("change"), F.col("arrival_ts").alias("landed_ts")).distinct()
    following = flights.select("flight_date", F.col("origin_airport").alias("change"), F.col("dest_airport").alias("next_airport"),
                               F.col("departure_ts").alias("next_departure"), F.col("arrival_ts").alias("next_arrival"))
    in_time = landed.join(following, ["flight_date", "change"]).where(F.col("next_departure") >= F.col("landed_ts") + rules.change_s)
    return in_time.groupBy("flight_date", "change", "landed_ts", "next_airport").agg(F.min("next_arrival").alias("next_arrival"))


def best_connections(timetable: DataFrame, rules: ConnectionRules = CONNECTIONS) -> DataFrame:
    """Connections of each day that no other beats: none leaves as late and arrives as early.

    Round n extends the connections of n - 1 flights that round found by one
    flight, and keeps those that no connection of as few flights beats.  It ends
    when a round finds nothing new; a day has room for few changes.
    """
    checkpoint_root(timetable.sparkSession)
    planned = timetable.where("origin_airport <> dest_airport AND sched_arrival_ts > sched_departure_ts").select(
        epoch_date(F.col("sched_departure_ts")).alias("flight_date"), "origin_airport", "dest_airport",
        F.col("sched_departure_ts").alias("departure_ts"), F.col("sched_arrival_ts").alias("arrival_ts"), F.lit(1).cast("long").alias("num_flights"),
    )
    newest = planned.distinct().withColumn("unbeaten", _unbeaten()).where("unbeaten").select(*_TRIP).checkpoint()
    onward = _onward(newest, rules).checkpoint()
    rounds = [newest]
    while not newest.isEmpty():
        reached = newest.withColumnsRenamed({"dest_airport": "change", "arrival_ts": "landed_ts"})
        longer = reached.join(onward, ["flight_date", "change", "landed_ts"]).where("next_airport <> origin_airport")
        longer = longer.groupBy("flight_date", "origin_airport", F.col("next_airport").alias("dest_airport"), "departure_ts").agg(
            F.min("next_arrival").alias("arrival_ts"), (F.first("num_flights") + 1).alias("num_flights"))
        known = reduce(DataFrame.unionByName, rounds)
        judged = known.unionByName(longer).withColumn("unbeaten", _unbeaten())
        newest = judged.where(F.col("unbeaten") & (F.col("num_flights") == len(rounds) + 1)).select(*_TRIP).checkpoint()
        rounds.append(newest)
    return reduce(DataFrame.unionByName, rounds).withColumn("unbeaten", _unbeaten()).where("unbeaten").select(*_TRIP)

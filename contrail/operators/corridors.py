"""Corridors of the airspace: the longest series of cells that many flights follow one after the other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import CORRIDORS, CorridorRules
from contrail.operators.segments import segment_clean_states
from contrail.operators.states import clean_states
from contrail.sources.tables import checkpoint_root


def flight_paths(states: DataFrame) -> DataFrame:
    """The one-degree cells that each flight crosses in the air, in order: flight_id and ``path``."""
    airborne = segment_clean_states(clean_states(states)).where("NOT on_ground")
    cell = F.concat_ws(",", F.floor("latitude").cast("string"), F.floor("longitude").cast("string"))
    before = F.lag("cell").over(Window.partitionBy("flight_id").orderBy("api_timestamp"))
    entered = airborne.select("flight_id", "api_timestamp", cell.alias("cell")).withColumn("before", before)
    cells = F.array_sort(F.collect_list(F.struct("api_timestamp", "cell")))
    return entered.where("before IS NULL OR before <> cell").groupBy("flight_id").agg(cells["cell"].alias("path"))


def _series(length: Column) -> Column:
    return F.array_join(F.slice("path", F.col("at") + 1, length), " ")


def common_corridors(states: DataFrame, rules: CorridorRules = CORRIDORS) -> DataFrame:
    """Series of cells that stand unbroken in enough flight paths, and in no longer series of that kind.

    A series is common only if its beginning is.  So each round counts series of
    up to twice the length of the round before, and only where a common one of
    that length begins.  Common series of one length are few: at most the mean
    path length times 100 / ``min_percent``, whatever the number of flights.
    """
    checkpoint_root(states.sparkSession)
    paths = flight_paths(states).where(F.size("path") >= rules.min_cells).checkpoint()
    least = -(-paths.count() * rules.min_percent // 100)
    starts = paths.select("flight_id", "path", F.explode(F.sequence(F.lit(0), F.size("path") - rules.min_cells)).alias("at"))
    shortest = longest = rules.min_cells
    rounds = []
    while True:
        lengths = F.explode(F.sequence(F.lit(shortest), F.least(F.lit(longest), F.size("path") - F.col("at")))).alias("num_cells")
        held = starts.where(F.size("path") - F.col("at") >= shortest).select("flight_id", "path", "at", lengths)
        held = held.select("flight_id", "num_cells", _series(F.col("num_cells")).alias("corridor")).distinct()
        common = held.groupBy("corridor", "num_cells").agg(F.count("*").alias("num_flights")).where(F.col("num_flights") >= least).checkpoint()
        rounds.append(common)
        begins = common.where(F.col("num_cells") == longest).select(F.col("corridor").alias("begin"))
        if begins.isEmpty():
            break
        starts = starts.join(F.broadcast(begins), _series(F.lit(longest)) == F.col("begin"), "left_semi")
        shortest, longest = longest + 1, 2 * longest
    every = reduce(DataFrame.unionByName, rounds)
    # What a longer series holds is also held by one that is a single cell longer.
    parts = F.array(F.regexp_replace("corridor", "^[^ ]+ ", ""), F.regexp_replace("corridor", " [^ ]+$", ""))
    held = every.select(F.explode(parts).alias("part")).distinct()
    found = every.join(held, F.col("corridor") == F.col("part"), "left_anti")
    return found.select("corridor", F.col("num_cells").cast("long").alias("num_cells"), "num_flights")

"""What altitudes and speeds are usual in a piece of airspace, and the reports that stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.config import BASELINES, BaselineRules
from contrail.functions.clock import epoch_date
from contrail.operators.states import clean_states

_CELL = ["cell_lat", "cell_lon", "measure"]


def airspace_measures(states: DataFrame) -> DataFrame:
    """Altitude and speed of every cleaned airborne report, one row each, with its one-degree cell and UTC date."""
    flying = clean_states(states).where("NOT on_ground")
    measures = F.array(*[F.struct(F.lit(x).alias("measure"), F.col(x).alias("value")) for x in ("baro_altitude", "velocity")])
    rows = flying.select(
        "icao24", "api_timestamp", epoch_date(F.col("api_timestamp")).alias("date"),
        F.floor("latitude").alias("cell_lat"), F.floor("longitude").alias("cell_lon"), F.inline(measures))
    return rows.where("value IS NOT NULL AND NOT isnan(value)")


def usual_ranges(measures: DataFrame, rules: BaselineRules = BASELINES) -> DataFrame:
    """The usual range (low, high) of each cell, measure and date, learned from the days before it.

    Each day is summed up in one quantile sketch a cell, which a crowded cell
    builds in many tasks.  A date's baseline merges the sketches of its last
    days, so no report is read once for each day that it counts for.
    """
    daily = measures.groupBy(*_CELL, "date").agg(F.kll_sketch_agg_double("value", F.lit(rules.sketch_size)).alias("sketch"))
    later = F.sequence(F.lit(1), F.lit(rules.days))
    ahead = daily.select(*_CELL, "sketch", F.explode(F.transform(later, lambda i: F.date_add("date", i))).alias("date"))
    week = ahead.groupBy(*_CELL, "date").agg(F.kll_merge_agg_double("sketch", F.lit(rules.sketch_size)).alias("sketch"))
    enough = week.where(F.kll_sketch_get_n_double("sketch") >= rules.min_values)
    quartiles = enough.withColumn("q", F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.25), F.lit(0.75))))
    reach = F.lit(rules.spread) * (F.col("q")[1] - F.col("q")[0])
    return quartiles.select(*_CELL, "date", (F.col("q")[0] - reach).alias("low"), (F.col("q")[1] + reach).alias("high"))


def altitude_speed_outliers(states: DataFrame, rules: BaselineRules = BASELINES) -> DataFrame:
    """Reports whose altitude or speed lies outside the usual range of their cell; without a baseline none is judged."""
    measures = airspace_measures(states)
    judged = measures.join(usual_ranges(measures, rules), [*_CELL, "date"])
    return judged.where("value < low OR value > high").select("icao24", "api_timestamp", "measure", "value", "low", "high")

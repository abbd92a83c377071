"""Live silence alerts: raised while an airborne aircraft is silent, closed when it returns.

An alert is a report that nothing follows for a while.  Only a report within the
next hour can close it, so the alerts of an hour follow from the reports of that
hour and the next.  Each micro-batch stores its reports by hour and works out
the alerts again for the hours it touches, the hours before them, and the hour
in which silences have become long enough since the last batch.  So a late
report corrects its neighbours however late it is, and the work of a batch
doesn't grow with the history.

Reports and alerts are tables of a run log (see ``contrail.sources.run_log``).
A batch that stopped halfway doesn't count, and one that is processed twice
changes nothing, as repeated reports are the same report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.config import ANOMALIES, AnomalyRules
from contrail.operators.states import dedupe_states
from contrail.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from contrail.sources.run_log import RunLog
from contrail.streaming.sources import apply_trigger

_REPORTS = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in BRONZE_SCHEMA.fields) + ", hour long, run int"
_ALERT = "icao24 string, last_seen_ts long, callsign string, latitude double, longitude double, baro_altitude double, returned_ts long"
_ALERTS = f"{_ALERT}, hour long, run int"


def silences(reports: DataFrame, clock: int, rules: AnomalyRules = ANOMALIES) -> DataFrame:
    """Airborne reports after which the aircraft stayed, or by ``clock`` still is, silent for too long."""
    track = Window.partitionBy("icao24").orderBy("api_timestamp")
    followed = dedupe_states(reports.select(*BRONZE_COLUMNS)).withColumn("next_ts", F.lead("api_timestamp").over(track))
    silent_s = F.coalesce("next_ts", F.lit(clock)) - F.col("api_timestamp")
    returned = F.when(F.col("next_ts") - F.col("api_timestamp") < rules.gap_max_s, F.col("next_ts"))
    return followed.where(~F.col("on_ground") & (silent_s > rules.gap_min_s)).select(
        "icao24", F.col("api_timestamp").alias("last_seen_ts"), "callsign", "latitude", "longitude", "baro_altitude", returned.alias("returned_ts"))


def silence_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts after the last complete batch; those without ``returned_ts`` have not been closed."""
    names = [x.split()[0] for x in _ALERT.split(", ")]
    return RunLog(spark, root).newest("alerts", _ALERTS, "hour").where("icao24 IS NOT NULL").select(*names)


def _update(root: str, rules: AnomalyRules):
    def update(batch: DataFrame, batch_id: int) -> None:
        log, width = RunLog(batch.sparkSession, root), rules.gap_max_s
        hour = F.floor(F.col("api_timestamp") / F.lit(width))
        # All times count for the clock, those of reports without an address too.
        latest, clock = batch.agg(F.max("api_timestamp")).first()[0], log.last().get("clock")
        if latest is None:
            return
        run = log.begin()
        log.add(batch.where("icao24 IS NOT NULL").withColumn("hour", hour), "reports", "hour", run)
        new = log.rows("reports", _REPORTS, run).where(F.col("run") == run).select("hour").distinct().collect()
        hours = {x.hour - i for x in new for i in (0, 1)}
        if clock is not None:
            hours |= {clock // width, (clock - rules.gap_min_s) // width}
        clock = max(latest, clock or latest)
        reports = log.rows("reports", _REPORTS, run, "hour", sorted(hours | {x + 1 for x in hours}))
        alerts = silences(reports, clock, rules).withColumn("hour", F.floor(F.col("last_seen_ts") / F.lit(width)))
        # A row without an aircraft stands for each hour, so that one whose last alert is gone is known to be empty.
        marks = batch.sparkSession.createDataFrame([(x,) for x in sorted(hours)], "hour long")
        log.add(alerts.where(F.col("hour").isin(sorted(hours))).unionByName(marks, allowMissingColumns=True), "alerts", "hour", run)
        log.complete(run, clock=clock)

    return update


def silence_stream(states: DataFrame, root: str, checkpoint: str, every: str = "60 seconds",
                   available_now: bool = False, rules: AnomalyRules = ANOMALIES) -> StreamingQuery:
    """Keep the alerts under ``root`` current while bronze reports stream in."""
    writer = states.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_update(root, rules))
    return apply_trigger(writer, every, available_now).start()

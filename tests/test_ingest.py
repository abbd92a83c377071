"""Parsing feed bodies, and the live ingest, alert and congestion streams."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import functions as F

from contrail.operators import anomalies as A
from contrail.operators import rollups as R
from contrail.schemas import BRONZE_SCHEMA, SNAPSHOT_SCHEMA
from contrail.sources.tables import read_input
from contrail.streaming import alerts, congestion, ingest
from contrail.streaming.sources import stream_files


def _state(**kw):
    base = ["4ca1b2", "BAW101  ", "United Kingdom", 1700000000, 1700000001, -0.46, 51.47, 3000.0, False,
            200.0, 90.0, 0.0, None, 2900.0, "1234", False, 0, 3]
    for k, v in kw.items():
        base[int(k[1:])] = v
    return base


def _bodies(spark, payloads):
    t = dt.datetime(2026, 3, 1, 6, 10, 9, 804218, tzinfo=dt.timezone.utc)
    rows = [(i + 1, t, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def _split_into_files(spark, df, folder, parts):
    df.repartition(parts).write.mode("overwrite").parquet(folder)


def test_alert_stream_equals_batch_rules(spark, tmp_path, sf001):
    states = read_input(spark, sf001, "live_states")
    landing = str(tmp_path / "landing")
    _split_into_files(spark, states, landing, 3)
    src = stream_files(spark, landing, BRONZE_SCHEMA, max_files_per_trigger=1)
    q = alerts.alert_stream(src, str(tmp_path / "alerts"), str(tmp_path / "ck"), available_now=True)
    q.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "alerts")).select(*A.ANOMALY_COLUMNS)
    want = A.single_report_anomalies(states)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_live_congestion_over_batches_equals_batch(spark, tmp_path, sf001):
    states = read_input(spark, sf001, "live_states")
    landing = str(tmp_path / f"landing-{uuid.uuid4().hex[:6]}")
    _split_into_files(spark, states, landing, 4)
    ck = str(tmp_path / "ck")

    def run(limit):
        src = stream_files(spark, landing, BRONZE_SCHEMA, max_files_per_trigger=limit)
        q = congestion.live_congestion_stream(src, str(tmp_path / "pairs"), str(tmp_path / "cells"), ck,
                                              available_now=True)
        q.awaitTermination()
        return q

    run(1)
    run(1)  # a restart with nothing new changes nothing
    got = spark.read.parquet(str(tmp_path / "cells"))
    want = R.airspace_congestion(states)
    keys = ["hour_date", "ingest_hour", "grid_lat", "grid_lon", "aircraft_count", "congestion_level"]
    assert got.count() == want.count()
    assert got.select(*keys).exceptAll(want.select(*keys)).count() == 0
    joined = got.alias("g").join(want.alias("w"), [F.col(f"g.{k}").eqNullSafe(F.col(f"w.{k}")) for k in keys[:4]])
    off = joined.where(F.abs(F.col("g.avg_altitude") - F.col("w.avg_altitude")) > 1e-6).count()
    assert off == 0


def test_alert_stream_restart_between_landings_is_exactly_once(spark, tmp_path, sf001):
    states = read_input(spark, sf001, "live_states")
    cutoff = dt.date(2026, 3, 10)
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "alerts"), str(tmp_path / "ck")
    states.where(F.col("ingest_date") < F.lit(cutoff)).write.mode("append").parquet(landing)

    def run():
        src = stream_files(spark, landing, BRONZE_SCHEMA, max_files_per_trigger=1)
        alerts.alert_stream(src, out, ckpt, available_now=True).awaitTermination()

    run()
    states.where(F.col("ingest_date") >= F.lit(cutoff)).write.mode("append").parquet(landing)
    run()
    run()
    got = spark.read.parquet(out).select(*A.ANOMALY_COLUMNS)
    want = A.single_report_anomalies(states)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_live_congestion_reads_only_the_hours_it_touches(spark, tmp_path):
    """A batch after a long outage touches thousands of hours, of which the table has few."""
    path, day = str(tmp_path / "pairs"), dt.date(2026, 3, 1)
    rows = spark.createDataFrame([(day, 7, "a"), (day, 9, "b"), (None, 3, "c")], "hour_date date, ingest_hour int, icao24 string")
    rows.write.partitionBy("hour_date", "ingest_hour").parquet(path)
    hours = [(day + dt.timedelta(days=i // 24), i % 24) for i in range(2000) if i != 9] + [(None, 3)]
    folders = congestion._stored_hours(spark, path, hours)
    assert len(folders) == 2
    got = spark.read.schema(rows.schema).option("basePath", path).parquet(*folders)
    assert sorted(r.icao24 for r in got.collect()) == ["a", "c"]

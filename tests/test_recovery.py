"""Tables of many files, empty results, and streams that stop halfway."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from contrail.operators.rollups import airspace_congestion
from contrail.operators.states import states_in_bbox
from contrail.plans import jobs, nightly
from contrail.schemas import BRONZE_SCHEMA
from contrail.sources.tables import commit_table, read_table
from contrail.streaming import congestion
from contrail.streaming.sources import stream_files


@pytest.fixture(scope="module")
def in_parts(spark, data_root, tmp_path_factory):
    """The smallest tables with every table a folder of part files."""
    root = tmp_path_factory.mktemp("parts")
    for name, parts in (("live_states", 3), ("snapshots", 6)):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(parts).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("job", [jobs.stream_ingest_snapshots, jobs.stream_anomaly_alerts, jobs.stream_live_congestion])
def test_streams_read_tables_of_many_files(spark, data_root, in_parts, job):
    def rows(tables):
        found = job(spark, tables).drop("ingested_at", "ingest_date", "ingest_hour", "detected_at", "detection_date", "avg_altitude", "avg_speed")
        return sorted(map(str, found.collect()))

    assert rows(in_parts) == rows(f"{data_root}/sf0.001") != []


def test_congestion_survives_a_stop_while_hours_are_replaced(spark, tmp_path, data_root, monkeypatch):
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(f"{data_root}/sf0.001/live_states.parquet")
    landing, pairs, cells = (str(tmp_path / x) for x in ("landing", "pairs", "cells"))
    even = F.pmod(F.xxhash64("icao24"), F.lit(2)) == 0

    def run():
        stream = stream_files(spark, landing, BRONZE_SCHEMA)
        congestion.live_congestion_stream(stream, pairs, cells, str(tmp_path / "ck"), available_now=True).awaitTermination()

    bronze.where(even).coalesce(1).write.mode("append").parquet(landing)
    run()
    bronze.where(~even | F.col("icao24").isNull()).coalesce(1).write.mode("append").parquet(landing)
    publish = congestion._overwrite_partitions

    def stop(rows, path):
        # As if the job ended between deleting the old hours and moving in the new ones.
        for day, hour in rows.select("hour_date", "ingest_hour").distinct().collect():
            shutil.rmtree(f"{path}/hour_date={day}/ingest_hour={hour}", ignore_errors=True)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(congestion, "_overwrite_partitions", stop)
    with pytest.raises(Exception, match="stopped for the test"):
        run()
    monkeypatch.setattr(congestion, "_overwrite_partitions", publish)
    run()
    keys = ["hour_date", "ingest_hour", "grid_lat", "grid_lon", "aircraft_count"]
    touched = bronze.where(~even | F.col("icao24").isNull())
    hours = airspace_congestion(touched).select("hour_date", "ingest_hour").distinct()
    want = airspace_congestion(bronze).join(hours, ["hour_date", "ingest_hour"]).select(keys)
    got = spark.read.parquet(cells).join(hours, ["hour_date", "ingest_hour"]).select(keys)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []


def test_tables_may_be_empty(spark, tmp_path, data_root):
    quiet = spark.read.schema(BRONZE_SCHEMA).parquet(f"{data_root}/sf0.001/live_states.parquet").where("false")
    airports = spark.read.parquet(f"{data_root}/sf0.001/airports.parquet")
    flights = nightly.run_silver(quiet, airports, str(tmp_path / "flights"))
    assert flights.count() == 0
    assert nightly.run_silver(quiet, airports, str(tmp_path / "flights")).count() == 0
    assert nightly.run_carriers(flights, str(tmp_path / "carriers")).count() == 0
    assert nightly.run_airport_stats(flights, str(tmp_path / "stats")).count() == 0
    assert nightly.merge_congestion(airspace_congestion(quiet), str(tmp_path / "cells")).count() == 0


def test_a_partition_gets_few_files(spark, tmp_path):
    rows = spark.range(4000, numPartitions=8).withColumn("day", F.col("id") % 20)
    path = commit_table(rows, str(tmp_path / "table"), ["day"])
    assert read_table(spark, str(tmp_path / "table")).count() == 4000
    files = [f for f in spark.read.parquet(path).inputFiles()]
    assert len(files) <= 2 * 20


def test_box_filter_keeps_its_edges(spark):
    places = [(1.0, 1.0), (2.0, 2.0), (2.1, 1.5), (1.5, 0.9), (None, 1.5), (1.5, None), (float("nan"), 1.5)]
    table = spark.createDataFrame([(i, lat, lon) for i, (lat, lon) in enumerate(places)], "id int, latitude double, longitude double")
    def kept(**box):
        return sorted(r.id for r in states_in_bbox(table, **box).collect())

    assert kept(lamin=1.0, lamax=2.0, lomin=1.0, lomax=2.0) == [0, 1]
    assert kept(lamin=1.0, lamax=2.0, lomin=2.0, lomax=1.0) == []
    assert kept() == list(range(len(places)))

"""The whole nightly run, and the command-line runner."""

from __future__ import annotations

import datetime as dt

import pytest

from contrail.__main__ import main
from contrail.operators.quality import QualityCheckFailed
from contrail.plans import jobs, nightly
from contrail.sources.tables import read_input


def test_nightly_run_end_to_end(spark, sf001):
    report = {r.name: r for r in jobs.nightly_batch_run(spark, sf001, as_of=dt.date(2026, 3, 11), min_rows=500).collect()}
    assert [report[s].status for s in ("volume_gate", "silver_flights", "anomalies", "gold_tables", "marts",
                                       "mart_tests")] == ["passed", "done", "done", "done", "done", "passed"]
    assert spark.table("fct_airport_daily").count() > 0
    assert spark.table("fct_anomaly_summary").where("high_alert_day").count() > 0


def test_nightly_run_stops_at_a_failed_gate(spark, sf001):
    report = jobs.nightly_batch_run(spark, sf001).collect()
    assert report[0].status == "failed" and {r.status for r in report[1:]} == {"skipped"}


def test_nightly_run_fails_on_bad_mart_rows(spark, sf001, tmp_path, monkeypatch):
    from pyspark.sql import functions as F

    states = read_input(spark, sf001, "live_states")
    real = nightly.run_anomalies

    def with_bad_severity(st, root, when):
        out = real(st, root, when)
        return out.withColumn("anomaly_severity", F.lit("LOW"))

    monkeypatch.setattr(nightly, "run_anomalies", with_bad_severity)
    with pytest.raises(QualityCheckFailed, match="accepted_values_anomaly_severity"):
        nightly.run_nightly_batch(spark, states, read_input(spark, sf001, "airports"),
                                  read_input(spark, sf001, "flight_log"), nightly.Warehouse(str(tmp_path / "wh")),
                                  dt.date(2026, 3, 10), dt.datetime(2026, 3, 10, 2, tzinfo=dt.timezone.utc),
                                  min_rows=1)


def test_command_line_runner_writes_the_result(spark, sf001, tmp_path):
    out = str(tmp_path / "routes")
    main(["route_stats", sf001, "--output", out])
    assert spark.read.parquet(out).count() == jobs.route_stats(spark, sf001).count()

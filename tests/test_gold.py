"""Gold rollups, marts, data-quality checks, merges and versioned tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rows import state, states_df

from contrail.operators import marts, quality, rollups as R
from contrail.operators.merge import DuplicateSourceKeys, assert_unique_keys, merge_by_key
from contrail.plans import nightly
from contrail.schemas import FLIGHT_COLUMNS
from contrail.sources.tables import commit_table, read_table

DAY = 1775001600  # 2026-04-01 00:00 UTC


def _flights(spark, rows):
    base = dict(flight_id=None, icao24="a1", callsign="DLH1", departure_ts=DAY + 3600, arrival_ts=DAY + 7200,
                avg_altitude=8000.0, max_altitude=9000.0, avg_speed=200.0, max_speed=250.0, origin_country="Germany",
                origin_lat=50.0, origin_lon=8.5, dest_lat=48.3, dest_lon=11.8, state_count=60, duration_min=60.0,
                flight_date=dt.date(2026, 4, 1), origin_airport="EDDF", dest_airport="EDDM", traveled_distance=300.0)
    out = []
    for i, r in enumerate(rows):
        row = dict(base, flight_id=f"f{i}")
        row.update(r)
        out.append(tuple(row[c] for c in FLIGHT_COLUMNS))
    schema = ("flight_id string, icao24 string, callsign string, departure_ts bigint, arrival_ts bigint, "
              "avg_altitude double, max_altitude double, avg_speed double, max_speed double, origin_country string, "
              "origin_lat double, origin_lon double, dest_lat double, dest_lon double, state_count bigint, "
              "duration_min double, flight_date date, origin_airport string, dest_airport string, traveled_distance double")
    return spark.createDataFrame(out, schema)


def test_airport_stats_round_trip_and_one_sided_counts(spark):
    fl = _flights(spark, [
        {"origin_airport": "EDDF", "dest_airport": "EDDF", "icao24": "a1"},  # round trip counts twice
        {"origin_airport": "EDDF", "dest_airport": "EDDM", "icao24": "a2", "departure_ts": DAY - 600},  # previous day
        {"origin_airport": None, "dest_airport": "LFBO", "icao24": "a3"},  # arrivals-only airport
    ])
    out = {(r.flight_date, r.airport_icao): r for r in R.daily_airport_stats(fl).collect()}
    eddf = out[(dt.date(2026, 4, 1), "EDDF")]
    assert (eddf.num_departures, eddf.num_arrivals, eddf.total_movements) == (1, 1, 2)
    assert (eddf.departing_aircraft, eddf.arriving_aircraft, eddf.unique_aircraft) == (1, 1, 1)
    lfbo = out[(dt.date(2026, 4, 1), "LFBO")]
    assert lfbo.num_departures == 0 and lfbo.departing_aircraft is None and lfbo.arriving_aircraft == 1
    assert out[(dt.date(2026, 3, 31), "EDDM")].num_arrivals == 1  # arrivals dated by departure


def test_carrier_groups_threshold_and_zero_divisor(spark):
    fl = _flights(spark, [{"callsign": "DLH1"}, {"callsign": "DLH2"}, {"callsign": "DLH3"},
                          {"callsign": "AFR1"}, {"callsign": "AFR2"}, {"callsign": "AFR3", "origin_country": "France"},
                          {"callsign": "ZZ", "avg_altitude": 0.0}, {"callsign": "ZZ", "avg_altitude": 0.0},
                          {"callsign": "ZZ", "avg_altitude": 0.0}, {"callsign": None}])
    out = {r.carrier_code: r for r in R.carrier_performance(fl).collect()}
    assert set(out) == {"DLH", "ZZ"}
    assert out["DLH"].num_flights == 3 and out["ZZ"].efficiency_score is None
    assert out["DLH"].efficiency_score == pytest.approx((200.0 * 300.0) / (60.0 * 8000.0))


def test_congestion_levels(spark):
    rows = []
    for cell, n in [(10.5, 20), (20.5, 21), (30.5, 50), (40.5, 51)]:
        rows += [state(icao24=f"x{i}", latitude=cell, longitude=cell) for i in range(n)]
    rows.append(state(icao24="y", latitude=None))
    out = {r.grid_lat: r.congestion_level for r in R.airspace_congestion(states_df(spark, rows)).collect()}
    assert out == {10: "LOW", 20: "MEDIUM", 30: "MEDIUM", 40: "HIGH", None: "LOW"}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approximate_congestion_stays_within_bound(spark, data_root, folder):
    from contrail.sources.tables import read_input

    states = read_input(spark, f"{data_root}/{folder}", "live_states")
    keys = ["hour_date", "ingest_hour", "grid_lat", "grid_lon"]
    exact = R.airspace_congestion(states).alias("e")
    approx = R.approx_airspace_congestion(states).alias("a")
    joined = exact.join(approx, [F.col(f"e.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys], "full")
    bad = joined.where(
        F.col("e.hour_date").isNull() & F.col("e.ingest_hour").isNull()
        | (F.abs(F.col("a.aircraft_count") - F.col("e.aircraft_count"))
           > F.greatest(F.lit(1.0), F.col("e.aircraft_count") * 0.05))
    ).count()
    assert bad == 0 and exact.count() == approx.count()


def test_range_join_matches_brute_force(spark, data_root):
    from contrail.sources.tables import read_input

    tables = f"{data_root}/odd"
    an, fl = read_input(spark, tables, "anomaly_log"), read_input(spark, tables, "flight_log")
    got = R.match_anomalies_to_flights(an, fl).select("flight_id", "api_timestamp", "icao24")
    want = an.alias("a").crossJoin(fl.alias("f")).where(
        (F.col("a.icao24") == F.col("f.icao24"))
        & F.col("a.api_timestamp").between(F.col("f.departure_ts"), F.col("f.arrival_ts"))
    ).select("f.flight_id", "a.api_timestamp", "a.icao24")
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_airport_mart_windows(spark):
    stats = spark.createDataFrame(
        [(dt.date(2026, 4, d), "EDDF", m) for d, m in [(1, 10), (2, 20), (5, 30), (6, 40), (7, 50), (8, 60),
                                                         (9, 70), (10, 80)]],
        "flight_date date, airport_icao string, total_movements bigint")
    out = {r.flight_date.day: r for r in marts.fct_airport_daily(stats).collect()}
    assert out[1].day_over_day_change is None and out[5].day_over_day_change == 10
    assert out[2].rolling_avg == 15.0
    assert out[10].rolling_avg == sum([20, 30, 40, 50, 60, 70, 80]) / 7


def test_anomaly_summary_high_alert_days(spark):
    rows = [(dt.date(2026, 4, 1), "A", "CRITICAL"), (dt.date(2026, 4, 1), "B", "HIGH"),
            (dt.date(2026, 4, 2), "B", "critical"), (None, "B", "HIGH"), (None, None, "CRITICAL")]
    df = spark.createDataFrame(rows, "detection_date date, anomaly_type string, anomaly_severity string")
    out = {(r.detection_date, r.anomaly_type): r.high_alert_day for r in marts.fct_anomaly_summary(df).collect()}
    assert out == {(dt.date(2026, 4, 1), "A"): True, (dt.date(2026, 4, 1), "B"): True,
                   (dt.date(2026, 4, 2), "B"): False, (None, "B"): True, (None, None): True}


def test_volume_gate_and_freshness(spark):
    rows = [state(ingest_date=dt.date(2026, 4, 1), api_timestamp=i) for i in range(3)]
    df = states_df(spark, rows)
    gate = quality.check_daily_volume(df, dt.date(2026, 4, 2), min_rows=3).first()
    assert gate.row_count == 3 and gate.passed
    assert not quality.check_daily_volume(df, dt.date(2026, 4, 2), min_rows=4).first().passed
    assert quality.check_daily_volume(df, dt.date(2026, 4, 5)).first().row_count == 0
    newest = dt.datetime(2026, 4, 1, 15, 55, 50, tzinfo=dt.timezone.utc)
    for age, healthy in [(299, True), (300, False), (-5, True)]:
        r = quality.check_freshness(df, newest + dt.timedelta(seconds=age, microseconds=900_000)).first()
        assert (r.age_seconds, r.healthy) == (age if age >= 0 else age + 1, healthy)
    empty = quality.check_freshness(df.where("false"), newest).first()
    assert (empty.newest_ingested_at, empty.age_seconds, empty.healthy) == (None, -1, False)


def test_schema_check_reports_and_raises(spark):
    good = states_df(spark, [state()])
    assert all(r.passed for r in quality.check_schema(good).collect())
    bad = good.drop("spi").withColumn("extra", F.lit(1))
    report = quality.check_schema(bad).collect()
    assert len(report) == 22 and not report[0].passed
    with pytest.raises(quality.QualityCheckFailed, match="position 16"):
        quality.enforce_schema(bad)


def test_mart_tests_flag_bad_severities(spark):
    stats = spark.createDataFrame([(dt.date(2026, 4, 1), "EDDF", 1)], "flight_date date, airport_icao string, total_movements bigint")
    anomalies = spark.createDataFrame([(dt.date(2026, 4, 1), "X", "LOW"), (dt.date(2026, 4, 1), "X", None)],
                                      "detection_date date, anomaly_type string, anomaly_severity string")
    out = {r.test_name: r for r in quality.mart_tests(marts.fct_airport_daily(stats), marts.fct_anomaly_summary(anomalies)).collect()}
    assert len(out) == 6 and out["accepted_values_anomaly_severity"].failures == 1
    assert all(r.passed for n, r in out.items() if n != "accepted_values_anomaly_severity")


def test_merge_is_null_safe_and_idempotent(spark, tmp_path):
    schema = "hour_date date, grid_lat bigint, v string"
    target = spark.createDataFrame([(dt.date(2026, 4, 1), None, "old"), (dt.date(2026, 4, 1), 5, "keep")], schema)
    source = spark.createDataFrame([(dt.date(2026, 4, 1), None, "new")], schema)
    once = merge_by_key(target, source, ["hour_date", "grid_lat"])
    twice = merge_by_key(once, source, ["hour_date", "grid_lat"])
    assert sorted(r.v for r in once.collect()) == ["keep", "new"]
    assert sorted(r.v for r in twice.collect()) == ["keep", "new"]
    with pytest.raises(DuplicateSourceKeys):
        assert_unique_keys(source.unionAll(source), ["hour_date", "grid_lat"])


def test_versioned_table_commits(spark, tmp_path):
    root = str(tmp_path / "t")
    df = spark.range(3).withColumn("d", F.lit(dt.date(2026, 4, 1)))
    commit_table(df, root, ["d"])
    commit_table(df.where("id > 0"), root, ["d"])
    assert read_table(spark, root).count() == 2
    # an uncommitted newer version (no _SUCCESS marker) is invisible to readers
    (tmp_path / "t" / "v000009").mkdir()
    assert read_table(spark, root).count() == 2


def test_silver_merge_rerun_changes_nothing(spark, tmp_path, sf001):
    from contrail.sources.tables import read_input

    states, airports = read_input(spark, sf001, "live_states"), read_input(spark, sf001, "airports")
    existing = read_input(spark, sf001, "flight_log")
    root = str(tmp_path / "silver")
    first = nightly.run_silver(states, airports, root, existing)
    again = nightly.run_silver(states, airports, root)
    assert first.count() == again.count() == first.select("flight_id").distinct().count()
    assert again.exceptAll(first).count() == 0


def test_fused_airport_stats_equal_composed(spark, data_root):
    from contrail.sources.tables import read_input

    for folder in ("sf0.01", "odd"):
        fl = read_input(spark, f"{data_root}/{folder}", "flight_log")
        fused, composed = R.daily_airport_stats(fl), R.daily_airport_stats_composed(fl)
        exact = ["flight_date", "airport_icao", "num_departures", "num_arrivals", "total_movements",
                 "arriving_aircraft", "departing_aircraft", "unique_aircraft"]
        assert fused.count() == composed.count()
        assert fused.select(*exact).exceptAll(composed.select(*exact)).count() == 0
        j = fused.alias("a").join(composed.alias("b"), ["flight_date", "airport_icao"])
        for c in ("avg_duration", "avg_distance", "avg_cruise_altitude", "avg_cruise_speed"):
            assert j.where(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
                           & (F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) > 1e-6 * F.abs(F.col(f"b.{c}")))).count() == 0


def test_bronze_append_and_catalog_reads(spark, tmp_path):
    from rows import state, states_df

    from contrail.sources.tables import append_partitioned, register_table, scan_states, scan_table

    bronze = str(tmp_path / "bronze")
    batch = states_df(spark, [state(api_timestamp=1), state(api_timestamp=2)])
    append_partitioned(batch, bronze)
    append_partitioned(batch, bronze)
    assert scan_states(spark, bronze).count() == 4
    root = str(tmp_path / "stats")
    commit_table(batch, root, ["ingest_date"])
    register_table(spark, "bronze_copy", root)
    assert scan_table(spark, "bronze_copy").count() == 2
    assert spark.sql("select count(*) from bronze_copy").first()[0] == 2

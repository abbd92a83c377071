"""Incremental flights against a full rebuild: late reports, repeated and failed runs, dates that empty."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from rows import state, states_df

from contrail.config import TRACKS
from contrail.operators.segments import piece_records, reconstruct_flights
from contrail.operators.states import dedupe_states
from contrail.plans import jobs

AIRPORTS = "icao string, lat double, lon double, ordinal int"


def _rows(df):
    return sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def airports(spark):
    return spark.createDataFrame([("EGLL", 51.47, -0.46, 1)], AIRPORTS)


def _tracks(rng: random.Random) -> list[dict]:
    """Made-up tracks of three aircraft over three days, with silences, ground stays and a flight past midnight."""
    rows, start = [], int(dt.datetime(2026, 3, 1, 20, tzinfo=dt.timezone.utc).timestamp())
    for icao in ("aaa111", "bbb222", "000000"):
        at = start
        for i in range(500):
            at += 1300 if rng.random() < 0.03 else 240
            rows.append(state(icao24=icao, api_timestamp=at, on_ground=i % 70 < 8, latitude=50 + i / 400, longitude=rng.random(), baro_altitude=rng.choice([None, 900.0 + i])))
    return rows


def test_pieces_are_cut_where_their_reports_lie(spark):
    """Reports dealt out by track piece are deduplicated and cut without being shuffled again."""
    rows = _tracks(random.Random(4))
    states = states_df(spark, rows + [row | {"callsign": "COPY1"} for row in rows[::3]])
    dealt = states.withColumn("_piece", F.floor(F.col("api_timestamp") / TRACKS.piece_s)).repartition("icao24", "_piece")
    records = piece_records(dedupe_states(dealt, ["_piece"]))
    assert records._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(map(str, records.collect())) == sorted(map(str, piece_records(dedupe_states(states)).collect()))


def test_stored_table(spark, data_root):
    tables = f"{data_root}/odd"
    assert _rows(jobs.incremental_flights(spark, tables)) == _rows(jobs.reconstruct_flights(spark, tables))

"""Live silence alerts over several batches: raised, corrected by late reports, closed, and kept over a restart."""

from __future__ import annotations

import pytest
from rows import state, states_df
from contrail.schemas import BRONZE_SCHEMA
from contrail.streaming.silences import silence_alerts, silence_stream
from contrail.streaming.sources import stream_files

START = 1_775_001_600  # a full hour


@pytest.fixture
def feed(spark, tmp_path):
    """Land reports and take them in as one batch; returns the alerts as {(aircraft, last seen): returned}."""
    landing, root, checkpoint = (str(tmp_path / x) for x in ("landing", "alerts", "checkpoint"))

    def take_in(rows: list[dict]) -> dict:
        states_df(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        silence_stream(stream_files(spark, landing, BRONZE_SCHEMA), root, checkpoint, available_now=True).awaitTermination()
        return {(r.icao24, r.last_seen_ts - START): r.returned_ts and r.returned_ts - START for r in silence_alerts(spark, root).collect()}

    return take_in


def _at(icao: str, *times: int, **more) -> list[dict]:
    return [state(icao24=icao, api_timestamp=START + x, **more) for x in times]


def test_alerts_follow_the_aircraft(feed):
    assert feed(_at("a", 0, 60) + _at("b", 60, 300)) == {}
    assert feed(_at("b", 400)) == {("a", 60): None}  # a is silent for longer than 300 s now
    assert feed(_at("a", 3700) + _at("b", 450, on_ground=True)) == {("a", 60): None}  # too late to count as a return
    assert feed(_at("a", 500)) == {("a", 60): 500, ("a", 500): 3700}  # a late report splits the silence
    assert feed(_at("a", 350, 500)) == {("a", 500): 3700}  # and another withdraws the first alert

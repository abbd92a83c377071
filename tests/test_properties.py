"""Laws of deduplication and segmentation on generated tracks."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rows import state, states_df

from contrail.operators import segments as S
from contrail.operators import states as ST

report = st.fixed_dictionaries({
    "icao24": st.sampled_from(["000000", "a1", "b2", None]),
    "api_timestamp": st.integers(0, 40).map(lambda i: 1_700_000_000 + 60 * i + (i % 3) * 500),
    "latitude": st.sampled_from([None, float("nan"), 50.0, 50.5]),
    "on_ground": st.sampled_from([True, False, None]),
    "ingested_at": st.sampled_from(["2026-03-01T00:00:00Z", "2026-03-01T00:00:00.5Z", "2026-03-02T01:00:00Z"]),
    "callsign": st.sampled_from(["A1", "B2", None, ""]),
})

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(draws):
    return [state(**d) for d in draws]


def _bag(df):
    return sorted(map(str, df.collect()))


@SETTINGS
@given(st.lists(report, min_size=1, max_size=40))
def test_dedupe_laws(spark, draws):
    df = states_df(spark, _rows(draws))
    once = ST.dedupe_states(df)
    assert _bag(ST.dedupe_states(once)) == _bag(once)
    assert once.select("icao24", "api_timestamp").distinct().count() == once.count()
    assert once.exceptAll(df).count() == 0
    assert _bag(ST.dedupe_states(df.repartition(5).orderBy("callsign"))) == _bag(once)


@SETTINGS
@given(st.lists(report, min_size=1, max_size=40))
def test_segments_partition_the_cleaned_reports(spark, draws):
    df = states_df(spark, _rows(draws))
    clean = ST.clean_states(df)
    assert _bag(ST.clean_states(clean)) == _bag(clean)
    seg = S.segment_states(df)
    assert seg.count() == clean.count()
    assert seg.where("segment < 1 or is_new_flight is null").count() == 0
    firsts = seg.where("is_new_flight").groupBy("icao24").count().collect()
    maxes = {r[0]: r[1] for r in seg.groupBy("icao24").agg({"segment": "max"}).collect()}
    assert {r[0]: r[1] for r in firsts} == maxes
    assert _bag(S.segment_states(df.repartition(3))) == _bag(seg)

"""Data-quality checks: each returns a report DataFrame; ``enforce`` turns a failure into an error."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.config import QUALITY
from contrail.functions.clock import instant_of_text
from contrail.schemas import BRONZE_SCHEMA


class QualityCheckFailed(RuntimeError):
    """A data-quality check failed; the message lists what was wrong."""


def _type_name(t: T.DataType) -> str:
    return t.simpleString()


def check_schema(df: DataFrame, expected: T.StructType = BRONZE_SCHEMA) -> DataFrame:
    """Field-by-field comparison of ``df``'s schema with the expected one.

    One row per position up to the longer of the two; nullability is ignored.
    The comparison itself is driver-side metadata work, not data work.
    """
    spark = df.sparkSession
    exp = [(f.name, _type_name(f.dataType)) for f in expected.fields]
    act = [(f.name, _type_name(f.dataType)) for f in df.schema.fields]
    n = max(len(exp), len(act))
    rows = []
    for i in range(n):
        en, et = exp[i] if i < len(exp) else (None, None)
        an, at = act[i] if i < len(act) else (None, None)
        rows.append((i + 1, en, et, an, at, en is not None and en == an and et == at))
    passed = all(r[5] for r in rows)
    schema = (
        "position int, expected_name string, expected_type string, actual_name string, "
        "actual_type string, matches boolean, passed boolean"
    )
    return spark.createDataFrame([(*r, passed) for r in rows], schema)


def enforce_schema(df: DataFrame, expected: T.StructType = BRONZE_SCHEMA) -> None:
    """Raise ``QualityCheckFailed`` listing every mismatching position."""
    exp, act = expected.fields, df.schema.fields
    problems = []
    for i in range(max(len(exp), len(act))):
        e = f"{exp[i].name} {_type_name(exp[i].dataType)}" if i < len(exp) else None
        a = f"{act[i].name} {_type_name(act[i].dataType)}" if i < len(act) else None
        if e != a:
            problems.append(f"position {i + 1}: expected {e}, found {a}")
    if problems:
        raise QualityCheckFailed("bronze schema mismatch: " + "; ".join(problems))


def check_daily_volume(states: DataFrame, as_of: dt.date,
                       min_rows: int = QUALITY.min_daily_rows) -> DataFrame:
    """Rows ingested the day before ``as_of`` against a minimum.

    The filter is on the ingest partition column, so a partitioned bronze
    table reads only that day's files.
    """
    check_date = as_of - dt.timedelta(days=1)
    counted = states.where(F.col("ingest_date") == F.lit(check_date)).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    return counted.select(
        F.lit(check_date).alias("check_date"),
        F.col("row_count"),
        F.lit(int(min_rows)).cast("long").alias("min_rows"),
        (F.col("row_count") >= F.lit(int(min_rows))).alias("passed"),
    )


def check_freshness(states: DataFrame, now: dt.datetime,
                    max_age_s: int = QUALITY.max_age_s) -> DataFrame:
    """Age of the newest ingested report at ``now`` and whether it is recent enough.

    Ages are whole seconds, truncated toward zero.  With no readable
    ``ingested_at``, the age is -1 and the feed is unhealthy.
    """
    newest = states.agg(F.max(instant_of_text(F.col("ingested_at"))).alias("newest_ingested_at"))
    now_us = F.unix_micros(F.lit(now).cast("timestamp"))
    age = ((now_us - F.unix_micros(F.col("newest_ingested_at"))) / F.lit(1_000_000)).cast("long")
    return newest.select(
        "newest_ingested_at",
        F.coalesce(age, F.lit(-1).cast("long")).alias("age_seconds"),
        F.coalesce(age < F.lit(max_age_s), F.lit(False)).alias("healthy"),
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with each column null, all counted in one aggregate pass."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def count_duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Number of distinct key values occurring on more than one row."""
    dup = df.groupBy(*columns).count().where(F.col("count") > 1)
    return dup.agg(F.count(F.lit(1)).alias("failures"))


def count_unaccepted(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose value is non-null and not exactly one of ``values`` (null passes)."""
    return df.agg(F.count_if(F.col(column).isNotNull() & ~F.col(column).isin(*values)).alias("failures"))


ACCEPTED_SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM")


def mart_tests(airport_mart: DataFrame, anomaly_mart: DataFrame) -> DataFrame:
    """The six nightly data tests on the two marts, one row per test.

    Each mart is scanned once for its null counts; results are combined with
    unions of one-row aggregates.
    """
    a_nulls = count_nulls(airport_mart, ["flight_date", "airport_icao"])
    s_nulls = count_nulls(anomaly_mart, ["detection_date", "anomaly_type"])
    parts = [
        a_nulls.select(F.lit("not_null_flight_date").alias("test_name"), F.lit("fct_airport_daily").alias("model"),
                       F.col("flight_date").alias("failures")),
        a_nulls.select(F.lit("not_null_airport_icao"), F.lit("fct_airport_daily"), F.col("airport_icao")),
        count_duplicate_keys(airport_mart, ["airport_icao", "flight_date"]).select(
            F.lit("unique_airport_icao_flight_date"), F.lit("fct_airport_daily"), "failures"),
        s_nulls.select(F.lit("not_null_detection_date"), F.lit("fct_anomaly_summary"), F.col("detection_date")),
        s_nulls.select(F.lit("not_null_anomaly_type"), F.lit("fct_anomaly_summary"), F.col("anomaly_type")),
        count_unaccepted(anomaly_mart, "anomaly_severity", ACCEPTED_SEVERITIES).select(
            F.lit("accepted_values_anomaly_severity"), F.lit("fct_anomaly_summary"), "failures"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out.select("test_name", "model", F.col("failures").cast("long").alias("failures"),
                      (F.col("failures") == 0).alias("passed"))


def enforce_report(report: DataFrame, what: str, name_col: str | None = None) -> None:
    """Raise ``QualityCheckFailed`` when any row of a small report has passed = false."""
    failed = report.where(~F.col("passed")).collect()
    if failed:
        details = ", ".join(str(r[name_col]) if name_col else str(r.asDict()) for r in failed)
        raise QualityCheckFailed(f"{what} failed: {details}")



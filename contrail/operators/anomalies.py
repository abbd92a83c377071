"""The five anomaly rules over raw bronze reports, separately and fused.

Rules see bronze as stored: duplicate reports repeat anomalies and all null
icao24 rows form one track.  Three rules look at one report only; two compare a
report with the one before it on the aircraft's track, ordered by event time,
ingest instant and then every other column.

Previous-report context without one task per aircraft
-----------------------------------------------------
A transponder address shared by many vehicles can hold a large share of all
reports, several per snapshot.  A window partitioned by icao24 alone would put
that whole track in one task.  Instead the track is cut into time pieces:

1. a window over (icao24, piece) orders the reports of one piece and gives
   predecessors inside it;
2. one summary row per piece carries its last time and last usable altitude; a
   window over these summaries, partitioned by icao24, gives what came before
   the piece.  An aircraft has as many summaries as pieces, however many
   reports share the address;
3. summaries join back on the piece, an equi-join.

The result equals a single window over the whole track.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import ANOMALIES, TRACKS, AnomalyRules, TrackLayout
from contrail.functions.clock import instant_of_text, utc_date_of
from contrail.functions.text import number_text
from contrail.schemas import ANOMALY_COLUMNS, STORED_ANOMALY_COLUMNS

# Emergency transponder codes and the text each anomaly carries.
EMERGENCY_SQUAWKS = {
    "7500": "Hijack in progress",
    "7600": "Radio communication failure",
    "7700": "General emergency declared",
}
DASH = "—"  # em dash used in every detail message

_KEY = ["_k", "_knull"]  # icao24 with null as its own value, usable as join key


def _hit(kind: str, severity: Column | str, detail: Column) -> Column:
    sev = F.lit(severity) if isinstance(severity, str) else severity
    return F.struct(
        F.lit(kind).alias("anomaly_type"), sev.alias("anomaly_severity"), detail.alias("detail")
    )


def _airborne() -> Column:
    return F.col("on_ground") == F.lit(False)


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def emergency_squawk_hit(rules: AnomalyRules = ANOMALIES) -> Column:
    """EMERGENCY_SQUAWK, CRITICAL: squawk is exactly an emergency code, on the ground too."""
    detail = F.lit(None).cast("string")
    for code, meaning in EMERGENCY_SQUAWKS.items():
        detail = F.when(F.col("squawk") == F.lit(code),
                        F.lit(f"Squawk {code} detected {DASH} {meaning}")).otherwise(detail)
    return F.when(F.col("squawk").isin(*EMERGENCY_SQUAWKS), _hit("EMERGENCY_SQUAWK", "CRITICAL", detail))


def vertical_rate_hit(rules: AnomalyRules = ANOMALIES) -> Column:
    """EXTREME_VERTICAL_RATE: airborne and |vertical_rate| above the HIGH bound."""
    rate = F.abs(F.col("vertical_rate"))
    fires = _airborne() & _finite("vertical_rate") & (rate > F.lit(rules.vertical_rate_high))
    severity = F.when(rate > F.lit(rules.vertical_rate_critical), "CRITICAL").otherwise("HIGH")
    detail = F.concat(F.lit(f"Extreme vertical rate detected {DASH} "), number_text(rate), F.lit("m/s"))
    return F.when(fires, _hit("EXTREME_VERTICAL_RATE", severity, detail))


def unusual_speed_hit(rules: AnomalyRules = ANOMALIES) -> Column:
    """UNUSUAL_SPEED, MEDIUM: airborne and too fast, or too slow at altitude."""
    v, alt = F.col("velocity"), F.col("baro_altitude")
    fast = v > F.lit(rules.max_speed)
    slow = (alt > F.lit(rules.high_altitude)) & (v < F.lit(rules.min_speed))
    fires = _airborne() & _finite("velocity") & _finite("baro_altitude") & (fast | slow)
    prefix = f"Unusual speed detected {DASH} velocity "
    detail = F.when(fast, F.concat(F.lit(prefix), number_text(v), F.lit(" m/s exceeds maximum threshold"))).otherwise(
        F.concat(F.lit(prefix), number_text(v), F.lit(" m/s too low at "), number_text(alt), F.lit("m altitude"))
    )
    return F.when(fires, _hit("UNUSUAL_SPEED", "MEDIUM", detail))


def altitude_drop_hit(prev_alt: Column, rules: AnomalyRules = ANOMALIES) -> Column:
    """RAPID_ALTITUDE_DROP, HIGH: more than drop_m below the previous usable altitude."""
    alt = F.col("baro_altitude")
    fires = (
        _finite("baro_altitude") & prev_alt.isNotNull()
        & (alt - prev_alt < F.lit(-rules.drop_m))
        & _airborne() & (alt > F.lit(rules.drop_floor_m))
    )
    detail = F.concat(F.lit(f"Rapid altitude drop detected {DASH} from "), number_text(prev_alt),
                      F.lit("m to "), number_text(alt), F.lit("m"))
    return F.when(fires, _hit("RAPID_ALTITUDE_DROP", "HIGH", detail))


def signal_gap_hit(gap: Column, rules: AnomalyRules = ANOMALIES) -> Column:
    """SIGNAL_GAP, MEDIUM: airborne after a silence strictly between the two bounds."""
    fires = (gap > F.lit(rules.gap_min_s)) & (gap < F.lit(rules.gap_max_s)) & _airborne()
    detail = F.concat(F.lit(f"Signal gap detected {DASH} "), gap.cast("string"), F.lit(" since last contact"))
    return F.when(fires, _hit("SIGNAL_GAP", "MEDIUM", detail))


def with_track_context(states: DataFrame, layout: TrackLayout = TRACKS) -> DataFrame:
    """Add ``_prev_alt`` and ``_gap`` from each report's predecessor on its track.

    ``_prev_alt``: altitude of the closest earlier report with a usable
    (non-null, non-NaN) altitude; ``_gap``: seconds since the preceding report,
    0 for a repeat of the same snapshot time, null on a track's first report.
    """
    usable_alt = F.when(_finite("baro_altitude"), F.col("baro_altitude"))
    # Non-nullable keys, so that both sides of the join can share one shuffle.
    piece = F.coalesce(F.floor(F.col("api_timestamp") / F.lit(layout.piece_s)), F.lit(0).cast("bigint"))
    keyed = states.withColumns(
        {"_k": F.coalesce(F.col("icao24"), F.lit("")), "_knull": F.col("icao24").isNull(), "_piece": piece, "_alt": usable_alt}
    )
    rest = [F.col(c).asc_nulls_first() for c in states.columns if c not in ("api_timestamp", "ingested_at")]
    in_piece = Window.partitionBy(*_KEY, "_piece").orderBy("api_timestamp", instant_of_text(F.col("ingested_at")).asc_nulls_first(), *rest)
    before = in_piece.rowsBetween(Window.unboundedPreceding, -1)
    whole = in_piece.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = keyed.withColumns(
        {
            "_rn": F.row_number().over(in_piece),
            "_prev_ts_local": F.lag("api_timestamp").over(in_piece),
            "_prev_alt_local": F.last("_alt", ignorenulls=True).over(before),
            "_last_ts": F.last("api_timestamp").over(whole),
            "_last_alt": F.last("_alt", ignorenulls=True).over(whole),
        }
    )
    track = Window.partitionBy(*_KEY).orderBy("_piece")
    pieces = local.where(F.col("_rn") == 1).select(
        *_KEY, "_piece",
        F.lag("_last_ts").over(track).alias("_prev_ts_piece"),
        F.last("_last_alt", ignorenulls=True).over(track.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_alt_piece"),
    )
    return local.join(pieces, [*_KEY, "_piece"], "left").withColumns(
        {
            "_prev_alt": F.coalesce("_prev_alt_local", "_prev_alt_piece"),
            "_gap": F.col("api_timestamp") - F.coalesce("_prev_ts_local", "_prev_ts_piece"),
        }
    )


def _emit(df: DataFrame, hit: Column) -> DataFrame:
    return df.withColumn("_hit", hit).where(F.col("_hit").isNotNull()).select(
        *[c for c in ANOMALY_COLUMNS if c in df.columns],
        "_hit.anomaly_type", "_hit.anomaly_severity", "_hit.detail",
    )


def emergency_squawks(states: DataFrame, rules: AnomalyRules = ANOMALIES) -> DataFrame:
    return _emit(states, emergency_squawk_hit(rules))


def extreme_vertical_rates(states: DataFrame, rules: AnomalyRules = ANOMALIES) -> DataFrame:
    return _emit(states, vertical_rate_hit(rules))


def unusual_speeds(states: DataFrame, rules: AnomalyRules = ANOMALIES) -> DataFrame:
    return _emit(states, unusual_speed_hit(rules))


def rapid_altitude_drops(states: DataFrame, rules: AnomalyRules = ANOMALIES) -> DataFrame:
    ctx = with_track_context(states)
    return _emit(ctx, altitude_drop_hit(F.col("_prev_alt"), rules))


def signal_gaps(states: DataFrame, rules: AnomalyRules = ANOMALIES) -> DataFrame:
    return _emit(with_track_context(states), signal_gap_hit(F.col("_gap"), rules))


def single_report_anomalies(states: DataFrame, rules: AnomalyRules = ANOMALIES) -> DataFrame:
    """Anomalies that need no other report: squawks, vertical rates, speeds.

    One pass over the input with no shuffle; usable on a stream.
    """
    hits = F.array(emergency_squawk_hit(rules), vertical_rate_hit(rules), unusual_speed_hit(rules))
    return _explode_hits(states, hits)


def _explode_hits(df: DataFrame, hits: Column) -> DataFrame:
    base = [c for c in ANOMALY_COLUMNS if c in df.columns]
    return df.select(*base, F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("_hit")).select(
        *base, "_hit.anomaly_type", "_hit.anomaly_severity", "_hit.detail"
    )


def find_anomalies(states: DataFrame, rules: AnomalyRules = ANOMALIES) -> DataFrame:
    """All five rules in one pass: one scan, one track context, one explode.

    Equal to the union (duplicates kept) of the five rule functions.
    """
    ctx = with_track_context(states)
    hits = F.array(
        emergency_squawk_hit(rules),
        altitude_drop_hit(F.col("_prev_alt"), rules),
        vertical_rate_hit(rules),
        unusual_speed_hit(rules),
        signal_gap_hit(F.col("_gap"), rules),
    )
    return _explode_hits(ctx, hits)


def stamp_detection(anomalies: DataFrame, detected_at: Column) -> DataFrame:
    """Add the run time ``detected_at`` and its UTC date ``detection_date``."""
    return anomalies.withColumns(
        {"detected_at": detected_at, "detection_date": utc_date_of(detected_at)}
    ).select(*STORED_ANOMALY_COLUMNS)


def detect_anomalies(states: DataFrame, detected_at: Column | None = None,
                     rules: AnomalyRules = ANOMALIES) -> DataFrame:
    """The anomalies table of a run: every rule hit, stamped with the run time."""
    stamp = detected_at if detected_at is not None else F.current_timestamp()
    return stamp_detection(find_anomalies(states, rules), stamp)

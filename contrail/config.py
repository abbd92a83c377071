"""Thresholds and limits of the pipeline, as frozen dataclasses.

Defaults are the production values; callers pass their own instance to tune a
run.  Keeping them in one place makes every boundary testable.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SegmentRules:
    """How a track of reports is cut into flights and which flights count."""

    gap_s: int = 600  # a silence longer than this starts a new flight
    min_minutes: float = 5.0  # a valid flight lasts at least this long
    min_states: int = 10  # ... and has at least this many reports


@dataclass(frozen=True)
class AirportMatch:
    """Nearest-airport lookup."""

    max_km: float = 50.0
    earth_radius_km: float = 6371.0
    # Largest airport dimension that is broadcast to every task.  Beyond it the
    # candidate table is joined with a shuffle instead.
    broadcast_max_airports: int = 200_000


@dataclass(frozen=True)
class AnomalyRules:
    """Thresholds of the five anomaly rules."""

    vertical_rate_high: float = 25.0  # m/s, |rate| above this is HIGH
    vertical_rate_critical: float = 40.0  # m/s, |rate| above this is CRITICAL
    max_speed: float = 350.0  # m/s
    min_speed: float = 50.0  # m/s, too slow when above high_altitude
    high_altitude: float = 6000.0  # m
    drop_m: float = 500.0  # altitude loss between reports
    drop_floor_m: float = 1000.0  # only above this altitude
    gap_min_s: int = 300  # signal gap bounds, both exclusive
    gap_max_s: int = 3600


@dataclass(frozen=True)
class IncidentRules:
    quiet_s: int = 600  # a repeat later than this is a new incident


@dataclass(frozen=True)
class TurnaroundRules:
    seen_s: int = 600  # how close to a ground stay the aircraft must be seen in the air


@dataclass(frozen=True)
class SeparationMinima:
    """Two aircraft conflict below both distances."""

    max_km: float = 9.26  # 5 nautical miles
    max_m: float = 300.0
    encounter_gap_s: int = 60  # conflicts further apart are separate encounters


@dataclass(frozen=True)
class HoldingRules:
    leg_s: int = 240  # longest straight leg inside a holding pattern
    silence_s: int = 60  # a longer silence hides turns
    least_turn: float = 3.0  # degrees between reports; less is flying straight
    max_speed: float = 400.0  # m/s; a faster move is another vehicle


@dataclass(frozen=True)
class PunctualityRules:
    on_time_min: float = 15.0  # a flight is on time up to this delay
    match_s: int = 12 * 3600  # how far from its plan a flight may depart


@dataclass(frozen=True)
class DelayRules:
    match_s: int = 6 * 3600  # how far from its plan a flight may depart
    turnaround_s: int = 30 * 60  # the least time on the ground between two flights


@dataclass(frozen=True)
class BaselineRules:
    """What is usual in a piece of airspace, from the days before."""

    days: int = 7
    min_values: int = 50
    spread: float = 3.0  # quartile distances outside the quartiles that are still usual
    sketch_size: int = 1000  # keeps the quartiles' ranks within about 0.3%


@dataclass(frozen=True)
class VehicleRules:
    """When a report can continue a vehicle's track."""

    silence_s: int = 600
    max_speed: float = 350.0  # m/s


@dataclass(frozen=True)
class OutlineRules:
    max_km: float = 2.0  # how far a report may lie from the outline


@dataclass(frozen=True)
class CorridorRules:
    min_cells: int = 3
    min_percent: int = 1  # of all flight paths


@dataclass(frozen=True)
class ConnectionRules:
    change_s: int = 30 * 60  # the least time between an arrival and the next departure


@dataclass(frozen=True)
class CongestionLevels:
    high: int = 50  # aircraft_count above this is HIGH
    medium: int = 20  # aircraft_count above this is MEDIUM


@dataclass(frozen=True)
class CarrierRules:
    min_flights: int = 3


@dataclass(frozen=True)
class MartRules:
    rolling_rows: int = 7  # the rolling average spans this row and 6 before it


@dataclass(frozen=True)
class QualityRules:
    min_daily_rows: int = 10_000
    max_age_s: int = 300


@dataclass(frozen=True)
class TrackLayout:
    """Bucket widths used to split large groups across tasks.

    ``range_bucket_s`` slices time for the anomaly-to-flight range join, so a
    join task only pairs rows of the same aircraft and the same hour.
    ``piece_s`` cuts each aircraft's track into pieces for segmentation; the
    pieces are processed in parallel and stitched by one summary row each.
    """

    range_bucket_s: int = 3600
    piece_s: int = 3600


SEGMENTS = SegmentRules()
AIRPORTS = AirportMatch()
ANOMALIES = AnomalyRules()
INCIDENTS = IncidentRules()
TURNAROUNDS = TurnaroundRules()
SEPARATION = SeparationMinima()
HOLDING = HoldingRules()
PUNCTUALITY = PunctualityRules()
DELAYS = DelayRules()
BASELINES = BaselineRules()
VEHICLES = VehicleRules()
OUTLINES = OutlineRules()
CORRIDORS = CorridorRules()
CONNECTIONS = ConnectionRules()
CONGESTION = CongestionLevels()
CARRIERS = CarrierRules()
MARTS = MartRules()
QUALITY = QualityRules()
TRACKS = TrackLayout()

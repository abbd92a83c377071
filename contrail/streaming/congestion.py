"""Live airspace congestion, kept current while bronze reports stream in.

Exact distinct counts cannot be a streaming aggregate, so the stream keeps
state per (cell, aircraft): running sums and counts of altitude and speed.  In
update mode each micro-batch emits the changed (cell, aircraft) totals.  The
batch sink then rewrites only the hours the batch touched: it merges the
changed totals into those partitions of the pair table and recomputes the same
partitions of the cell table.  The work per batch follows the size of these
hours, not that of the tables.

State is keyed by aircraft as well as cell, so a crowded cell is spread over
many keys.  With no late-data cut-off defined, a late report updates its cell
whatever its lateness, and state is kept for every pair.  The merge carries
full running totals, and a batch that stopped while it was published is
published again from its staged copy: a restart neither loses nor
double-counts a report.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.config import CONGESTION, CongestionLevels
from contrail.operators.merge import merge_by_key
from contrail.operators.rollups import airborne_cells, congestion_level
from contrail.schemas import CONGESTION_COLUMNS, CONGESTION_KEYS
from contrail.sources.tables import path_exists, remove_own_folder, stage, staged_before, write_partitioned
from contrail.streaming.sources import apply_trigger

PAIR_KEYS = CONGESTION_KEYS + ["icao24"]
PARTITIONS = ["hour_date", "ingest_hour"]


def cell_aircraft_totals(states: DataFrame) -> DataFrame:
    """Running totals per (cell, aircraft) of airborne reports."""
    return airborne_cells(states).groupBy(*PAIR_KEYS).agg(
        F.sum("baro_altitude").alias("s_alt"), F.count("baro_altitude").alias("n_alt"),
        F.sum("velocity").alias("s_spd"), F.count("velocity").alias("n_spd"),
    )


def cells_from_pairs(pairs: DataFrame, levels: CongestionLevels = CONGESTION) -> DataFrame:
    """Congestion cells from (cell, aircraft) totals; null icao24 adds to means, not counts."""
    cells = pairs.groupBy(*CONGESTION_KEYS).agg(
        F.count("icao24").alias("aircraft_count"),
        F.try_divide(F.sum("s_alt"), F.sum("n_alt")).alias("avg_altitude"),
        F.try_divide(F.sum("s_spd"), F.sum("n_spd")).alias("avg_speed"),
    )
    return cells.withColumn("congestion_level", congestion_level(F.col("aircraft_count"), levels)).select(
        *CONGESTION_COLUMNS
    )


def _overwrite_partitions(df: DataFrame, path: str) -> None:
    """Replace only the (hour_date, ingest_hour) partitions present in ``df``."""
    write_partitioned(df, path, PARTITIONS, partitionOverwriteMode="dynamic")


def _stored_hours(spark: SparkSession, path: str, hours: list[tuple[date | None, int | None]]) -> list[str]:
    """Folders of those hours that the table at ``path`` has; no others are listed."""
    def folder(name: str, value) -> str:
        return f"{name}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"

    wanted = [f"{path}/{folder('hour_date', day)}/{folder('ingest_hour', hour)}" for day, hour in hours]
    return [x for x in wanted if path_exists(spark, x)]


def _upsert_batch(pairs_path: str, cells_path: str, levels: CongestionLevels):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"batch-{int(batch_id)}"
        # The hours one micro-batch touches: a handful, or one an hour of its time span after an outage.
        # This also evaluates a replayed batch, without which its state isn't kept.
        hours = [tuple(r) for r in batch.select(*PARTITIONS).distinct().collect()]
        if not hours:
            return
        # The merged hours are staged before any is replaced.  If an earlier try
        # stopped while it replaced them, hours may be missing from the tables,
        # but its staged copy is whole and only has to be published again.
        staged = staged_before(spark, pairs_path, name)
        if staged is None:
            merged = batch
            folders = _stored_hours(spark, pairs_path, hours)
            if folders:
                previous = spark.read.schema(batch.schema).option("basePath", pairs_path).parquet(*folders)
                merged = merge_by_key(previous.select(*batch.columns), batch, PAIR_KEYS)
            staged = stage(merged, pairs_path, name)
        rows, folder = staged
        _overwrite_partitions(rows, pairs_path)
        _overwrite_partitions(cells_from_pairs(rows, levels), cells_path)
        remove_own_folder(spark, folder)

    return upsert


def live_congestion_stream(states: DataFrame, pairs_path: str, cells_path: str, checkpoint: str,
                           every: str = "60 seconds", available_now: bool = False,
                           levels: CongestionLevels = CONGESTION) -> StreamingQuery:
    writer = (
        cell_aircraft_totals(states).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_batch(pairs_path, cells_path, levels))
    )
    return apply_trigger(writer, every, available_now).start()

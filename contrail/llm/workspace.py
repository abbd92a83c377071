"""What the corpus jobs ask of a session: shared room for intermediate tables, and this package on the executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from contrail.session import send_package
from contrail.sources.tables import checkpoint_root, remove_own_folder

__all__ = ["Workspace", "block_pairs", "bound_batches", "send_package"]


class Workspace:
    """A fresh folder under ``spark.checkpoint.dir`` for one run's intermediate tables.

    Writing a table and reading it back cuts the lineage: later steps read the
    files, so a lost executor never sends them back to the corpus.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/contrail-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and return the written rows."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, name: str) -> None:
        """Delete a table that this workspace wrote and nothing will read again."""
        remove_own_folder(self.spark, self.path(name))


#: The most bytes of rows that a Python worker gets at once, beside one row that is larger.
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python workers in small batches, unless the session asks for even smaller ones."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(key).removesuffix("b")) > BATCH_BYTES:
        spark.conf.set(key, str(BATCH_BYTES))


def block_pairs(candidates: DataFrame, asking: DataFrame) -> DataFrame:
    """Every block of candidates beside every block that asks, if their vectors have the same length.

    Each task reads its files of both tables.  Few rows hold many vectors here,
    in files far smaller than what they hold, so a join that trusts the files'
    sizes would send all of a table through the driver.
    """
    return candidates.hint("shuffle_replicate_nl").join(asking, "size")

"""Per-micro-batch versions of small tables kept under a job folder.

A ``foreachBatch`` step writes what it produced for batch ``k`` to
``<path>/batch_id=k`` (replacing it when Spark replays the batch after a
failure) and reads earlier state from the newest completed version before
``k``.  A version counts as completed once Spark's writer has left its
``_SUCCESS`` marker, so a half-written version is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchVersions:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    @staticmethod
    def _fs(spark: SparkSession, path: str):
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, spark: SparkSession, batch_id: int, sub: str = "") -> bool:
        """Whether version ``batch_id`` (or a sub-folder of it, such as a partition) exists."""
        hpath, fs = self._fs(spark, f"{self.folder(batch_id)}/{sub}".rstrip("/"))
        return bool(fs.exists(hpath))

    def done(self, spark: SparkSession) -> list[int]:
        """Completed batch ids, ascending (listing only this table's folder)."""
        jvm = spark.sparkContext._jvm
        root, fs = self._fs(spark, self.path)
        if not fs.exists(root):
            return []
        ids = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name.split("=", 1)[1]))
        return sorted(ids)

    EMPTY_MARKER = "_EMPTY"

    def mark_empty(self, spark: SparkSession, batch_id: int) -> None:
        """Record that version ``batch_id`` holds no rows, so readers can skip it."""
        hpath, fs = self._fs(spark, f"{self.folder(batch_id)}/{self.EMPTY_MARKER}")
        fs.create(hpath, True).close()

    def with_rows(self, spark: SparkSession) -> list[int]:
        """Completed batch ids whose version holds at least one row."""
        return [b for b in self.done(spark) if not self.exists(spark, b, self.EMPTY_MARKER)]

    def before(self, spark: SparkSession, batch_id: int) -> list[int]:
        return [b for b in self.done(spark) if b < batch_id]

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def latest_before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The newest completed version older than ``batch_id`` (None if there is none)."""
        earlier = self.before(spark, batch_id)
        return spark.read.parquet(self.folder(earlier[-1])) if earlier else None

    def write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> None:
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.folder(batch_id))

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Every completed version, with its ``batch_id`` column."""
        return spark.read.parquet(self.path).where(F.col("batch_id").isin(self.done(spark)))


class LatestVersion:
    """The newest version of a small table that a ``foreachBatch`` step carries from each batch to the next.

    Batch ``k`` reads what batch ``k - 1`` wrote and takes the place of what batch ``k - 2`` wrote, so two versions
    exist however long the stream runs, and no batch lists the folders of earlier ones. A replayed batch finds what it
    read the first time. Spark numbers a stream's batches from 0 without gaps.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/version={batch_id % 2}"

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """What the batch before ``batch_id`` wrote (None for the first batch)."""
        return spark.read.parquet(self.folder(batch_id - 1)) if batch_id else None

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.folder(batch_id))

"""A user-written stream source over a table ordered by a feed position, read in ranges on the workers.

The driver only plans: it reads the feed positions and row counts of row groups
from the Parquet footers (no data pages) and cuts ``[start, end)`` into ranges of
about ``range_rows`` rows, so that gaps between positions make no ranges.  Each range is one input partition that a worker reads with Arrow,
pushing the range predicate into the Parquet scan.  Offsets are feed positions,
so Spark's checkpoint of the last committed offset makes a restart resume right
after the last committed range, and replaying a range returns the same rows.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

FORMAT = "rillflow_feed"


def _files(path: str):
    """The Parquet files at ``path`` (a file or a folder, any file system Arrow knows) and that file system."""
    from pyarrow import fs as pafs

    filesystem, root = pafs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{os.path.abspath(path)}")
    info = filesystem.get_file_info(root)
    if info.type == pafs.FileType.Directory:
        listed = filesystem.get_file_info(pafs.FileSelector(root, recursive=True))
        return sorted(i.path for i in listed if i.path.endswith(".parquet") and "/_" not in i.path), filesystem
    return [root], filesystem


def _row_groups(path: str, column: str) -> list[tuple[int, int, int]]:
    """The smallest and largest feed position of each row group and its number of rows, from the files' footers."""
    import pyarrow.parquet as pq

    found = []
    files, filesystem = _files(path)
    for f in files:
        meta = pq.ParquetFile(f, filesystem=filesystem).metadata
        idx = meta.schema.names.index(column)
        for g in range(meta.num_row_groups):
            stats = meta.row_group(g).column(idx).statistics
            if stats is None or not stats.has_min_max:
                raise ValueError(f"{f} has no statistics for {column}; cannot plan ranges from footers")
            found.append((int(stats.min), int(stats.max), meta.row_group(g).num_rows))
    return found


def _positions(path: str, column: str) -> tuple[int, int] | None:
    """The smallest and largest feed position."""
    found = _row_groups(path, column)
    return (min(g[0] for g in found), max(g[1] for g in found)) if found else None


def feed_ranges(groups: list[tuple[int, int, int]], start: int, end: int, rows: int) -> list[tuple[int, int]]:
    """Ranges of positions in ``[start, end)`` that hold all rows of ``groups`` there, about ``rows`` in each.

    Rows count as evenly spread between the smallest and the largest position of their group.
    """
    changes = []
    for low, high, n in groups:
        a, b = max(low, start), min(high + 1, end)
        if a < b:
            changes += [(a, 1, n / (high + 1 - low)), (b, -1, -n / (high + 1 - low))]
    changes.sort()
    ranges, held, active, density = [], 0.0, 0, 0.0
    for (a, step, change), (b, _, _) in zip(changes, changes[1:]):
        active, density = active + step, density + change
        if a == b or not active:
            continue
        more = density * (b - a)
        if ranges and ranges[-1][1] == a and held + more <= rows:
            ranges[-1], held = (ranges[-1][0], b), held + more
            continue
        width = max(1, -(-(b - a) // max(1, round(more / rows))))
        ranges += [(x, min(x + width, b)) for x in range(a, b, width)]
        held = density * (ranges[-1][1] - ranges[-1][0])
    return ranges


class FeedRange(InputPartition):
    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


class FeedStreamReader(DataSourceStreamReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.path = options["path"]
        self.column = options.get("order_column", "seq")
        self.range_rows = int(options.get("range_rows", 65536))

    def initialOffset(self) -> dict:
        found = _positions(self.path, self.column)
        return {"position": int(found[0]) if found else 0}

    def latestOffset(self) -> dict:
        found = _positions(self.path, self.column)
        return {"position": int(found[1]) + 1 if found else 0}

    def partitions(self, start: dict, end: dict):
        groups = _row_groups(self.path, self.column)
        found = feed_ranges(groups, int(start["position"]), int(end["position"]), self.range_rows)
        return [FeedRange(a, b) for a, b in found] or [FeedRange(int(start["position"]), int(end["position"]))]

    def read(self, partition: FeedRange):
        import pyarrow.dataset as ds

        files, filesystem = _files(self.path)
        data = ds.dataset(files, format="parquet", filesystem=filesystem)
        pos = ds.field(self.column)
        wanted = (pos >= partition.start) & (pos < partition.end)
        yield from data.to_batches(columns=list(self.schema.fieldNames()), filter=wanted)

    def commit(self, end: dict) -> None:
        """Nothing to release: ranges are re-read from the files on replay."""


class FeedSource(DataSource):
    """``spark.readStream.format('rillflow_feed').schema(s).option('path', p)``: a table served in feed order."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        raise ValueError("declare the schema with .schema(...) when reading a feed")

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return FeedStreamReader(schema, dict(self.options))


def read_feed(spark: SparkSession, path: str, schema: str, order_column: str = "seq", range_rows: int = 65536) -> DataFrame:
    """A stream of the table at ``path`` served in ranges of its feed position column."""
    from pyspark import cloudpickle

    # The planner process that instantiates the source does not see files added with
    # addPyFile, so the source's code travels by value with the registration.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FeedSource)
    return (
        spark.readStream.format(FORMAT).schema(schema).option("path", path)
        .option("order_column", order_column).option("range_rows", str(range_rows)).load()
    )

"""Helpers to feed a table to a file stream in several files, so micro-batches and restarts can be tested."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from rillflow.tables import SCHEMAS

_ARROW = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64(), "int": pa.int32(),
          "timestamp": pa.timestamp("us", tz="UTC"), "binary": pa.binary()}


def write_part(folder: str, table: str, rows: list[tuple], part: int) -> None:
    """Append one file of ``rows`` to ``folder/<table>.parquet/`` (a directory a stream can watch)."""
    schema = pa.schema([(c, _ARROW[t]) for c, t in SCHEMAS[table].items()])
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    data = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, cols)}, schema=schema)
    path = os.path.join(folder, f"{table}.parquet")
    os.makedirs(path, exist_ok=True)
    pq.write_table(data, os.path.join(path, f"part-{part:04d}.parquet"))

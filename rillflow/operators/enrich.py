"""Enrichment through a slow external call with bounded concurrency, per-call timeouts and any order.

Each partition runs a small thread pool; at most ``capacity`` calls are in
flight, results are yielded as they complete (or in input order when
``ordered``), and a call slower than ``timeout_s`` fails the task, as a
service outage should fail the job rather than silently drop rows.  Rows move
through Arrow batches, never one Python call per task.
"""

from __future__ import annotations

import concurrent.futures as cf
import time
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def async_enrich(
    df: DataFrame,
    call: Callable[[dict], dict],
    out_schema: str,
    capacity: int = 20,
    threads: int = 4,
    timeout_s: float = 60.0,
    ordered: bool = False,
    open_client: Callable[[], object] | None = None,
) -> DataFrame:
    """Apply ``call(row_dict) -> row_dict`` to every row with at most ``capacity`` calls in flight.

    ``open_client`` (optional) builds a per-partition client passed as ``row["_client"]``.
    ``out_schema`` names the output columns, which ``call`` must return.
    """
    columns = to_arrow_schema(StructType.fromDDL(out_schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = open_client() if open_client else None
        pool = cf.ThreadPoolExecutor(max_workers=threads)
        try:
            for batch in batches:
                results: list[dict] = []
                in_flight: deque = deque()
                for row in batch.to_pylist():
                    if client is not None:
                        row["_client"] = client
                    if len(in_flight) >= capacity:
                        _drain(in_flight, results, timeout_s, ordered, one=True)
                    in_flight.append((pool.submit(call, row), time.monotonic() + timeout_s))
                _drain(in_flight, results, timeout_s, ordered, one=False)
                yield pa.RecordBatch.from_pylist(results, columns)
        finally:
            pool.shutdown(wait=False, cancel_futures=True)
            if client is not None and hasattr(client, "close"):
                client.close()

    return df.mapInArrow(run, out_schema)


def _drain(in_flight: deque, results: list, timeout_s: float, ordered: bool, one: bool) -> None:
    """Take finished calls; the oldest call's deadline, counted from when it was handed in, ends the wait."""
    while in_flight:
        oldest, deadline = in_flight[0]
        waited = [oldest] if ordered else [call for call, _ in in_flight]
        done, _ = cf.wait(waited, timeout=max(0.0, deadline - time.monotonic()), return_when=cf.FIRST_COMPLETED)
        if not oldest.done() and time.monotonic() >= deadline:
            raise TimeoutError(f"an enrichment call took longer than {timeout_s} s")
        results.extend(call.result() for call in done)
        left = [entry for entry in in_flight if entry[0] not in done]
        in_flight.clear()
        in_flight.extend(left)
        if one:
            return

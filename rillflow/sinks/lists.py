"""Pushing values onto key-value store lists, one connection per task.

Every partition opens one client, pushes all its rows through it (pipelined
where the client supports it) and closes it, also when the partition fails.
Pushing is not idempotent: a retried task or micro-batch pushes its values
again, so delivery is at least once.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class RedisLists:
    """A Redis client pushing with LPUSH through one pipeline per task (needs the ``redis`` package)."""

    def __init__(self, host: str = "localhost", port: int = 6379, batch: int = 1000):
        try:
            import redis
        except ImportError as err:
            raise RuntimeError("the redis package is not installed; use another list store") from err
        self._client = redis.Redis(host=host, port=port)
        self._pipe = self._client.pipeline(transaction=False)
        self._batch, self._pending = batch, 0

    def push(self, key: str, value: str) -> None:
        self._pipe.lpush(key, value)
        self._pending += 1
        if self._pending >= self._batch:
            self._pipe.execute()
            self._pending = 0

    def close(self) -> None:
        if self._pending:
            self._pipe.execute()
        self._client.close()


class FolderLists:
    """A list store kept as JSON-lines files in a folder, one file per task attempt.

    Useful where no store is reachable.  Each line records one push (list key and
    value); a list's contents are all pushes of its key.  The folder must be a
    local path or a ``file:`` URI visible to every worker (a shared mount).
    """

    def __init__(self, folder: str):
        if folder.startswith("file:"):
            folder = folder[len("file:"):]
        if "://" in folder:
            raise ValueError(f"FolderLists needs a mounted folder, not {folder!r}")
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        os.makedirs(folder, exist_ok=True)
        self._file = open(os.path.join(folder, f"push-{part:05d}-{attempt}-{uuid.uuid4().hex[:8]}.jsonl"), "w")

    def push(self, key: str, value: str) -> None:
        self._file.write(json.dumps({"list_key": key, "value": value}) + "\n")

    def close(self) -> None:
        self._file.close()


def push_partitions(df: DataFrame, list_key: Column, value: Column, open_store: Callable[[], object]) -> None:
    """LPUSH every row's value onto the list its mapper names, one store connection per task."""

    def push_all(rows: Iterable) -> None:
        store = open_store()
        try:
            for row in rows:
                store.push(row["list_key"], row["value"])
        finally:
            store.close()

    df.select(list_key.alias("list_key"), value.alias("value")).foreachPartition(push_all)


def list_pusher(list_key: Column, value: Column, open_store: Callable[[], object]):
    """A ``foreachBatch`` function pushing each micro-batch with :func:`push_partitions`."""

    def run(batch: DataFrame, batch_id: int) -> None:
        push_partitions(batch, list_key, value, open_store)

    return run


def folder_list_contents(spark, folder: str) -> DataFrame:
    """Contents of a :class:`FolderLists` store as counts: list_key, value, copies."""
    pushes = spark.read.schema("list_key string, value string").json(folder)
    return pushes.groupBy("list_key", "value").agg(F.count(F.lit(1)).alias("copies"))

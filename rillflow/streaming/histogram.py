"""How many keys have each count, kept current by withdrawing a key's old count and adding its new one."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rillflow.streaming.runner import append_to_folder, run_until_idle

MOVES = "cnt bigint, is_add boolean"


class CountMoves(StatefulProcessor):
    """State of one key: its rows so far."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "cnt bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        before = self.count.get()[0] if self.count.exists() else 0
        after = before + sum(int(part["n"].sum()) for part in rows)
        self.count.update((after,))
        moves = [(before, False), (after, True)] if before else [(after, True)]
        yield pd.DataFrame(moves, columns=["cnt", "is_add"])

    def close(self) -> None:
        pass


def count_moves(keys: DataFrame) -> DataFrame:
    """For a stream of one string column, the count that each key leaves and the one that it reaches in each batch.

    Tasks count the keys of their own rows first, so a frequent key doesn't burden one task.
    """
    (name,) = keys.columns

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.groupby(name, dropna=False).size().rename("n").reset_index()

    return keys.mapInPandas(tally, f"`{name}` string, n bigint").groupBy(name).transformWithStateInPandas(
        CountMoves(), outputStructType=MOVES, outputMode="Append", timeMode="None")


def run_histogram(keys: DataFrame, job: str) -> DataFrame:
    """Run (or resume) the histogram of the stream ``keys`` with its changes and checkpoint in ``job``."""
    run_until_idle(append_to_folder(count_moves(keys), f"{job}/changes"), f"{job}/checkpoint")
    return current_histogram(keys.sparkSession, job)


def current_histogram(spark: SparkSession, job: str) -> DataFrame:
    """The sum of all changes: for each count ``cnt`` that any key has, the number of ``keys`` with it."""
    changes = spark.read.schema(MOVES).parquet(f"{job}/changes")
    return changes.groupBy("cnt").agg(F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("keys")).where("keys > 0")

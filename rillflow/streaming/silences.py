"""Alerts on keys that fall silent, raised by event-time timers and corrected by late readings.

Every task first joins the readings of a key that lie close together into runs, so that a busy key sends a few rows.
Spark's state store then holds, for each key, the runs seen so far as the silences between them. A timer at the end of
the last run raises the alert while the key is still silent. Readings may arrive in any order and however late: one
that falls into a silence splits or ends it, and the change is published as a withdrawn and an added row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rillflow.streaming.runner import append_to_folder, run_until_idle

RUNS = "id string, is_clock boolean, since bigint, until bigint, clock timestamp"
CHANGES = "id string, is_clock boolean, silent_from bigint, silent_until bigint, is_add boolean"


def joined_runs(readings: pd.DataFrame, limit: int) -> pd.DataFrame:
    """Runs (id, since, until) with neighbours at most ``limit`` apart joined into one."""
    rows = readings.sort_values(["id", "since"], kind="stable")
    reach = rows.groupby("id")["until"].cummax()
    apart = (rows["id"] != rows["id"].shift()) | (rows["since"] - reach.shift() > limit)
    return rows.groupby(apart.cumsum()).agg(id=("id", "first"), since=("since", "min"), until=("until", "max"))


class Silences(StatefulProcessor):
    """State of one key: when it was first and last heard, and the silences between."""

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.heard = handle.getValueState("heard", "first bigint, last bigint, alerted boolean")
        self.silences = handle.getListState("silences", "silent_from bigint, silent_until bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        name, is_clock = key
        new = pd.concat(rows)
        if is_clock:
            yield self._changes(None, True, [(int(new["until"].max()), None, True)])
            return
        before, last, alerted = set(), None, False
        runs = new[["id", "since", "until"]]
        if self.heard.exists():
            first, last, alerted = self.heard.get()
            silences = sorted(self.silences.get())
            before = {tuple(s) for s in silences}
            known = pd.DataFrame({"since": [first, *[s[1] for s in silences]], "until": [*[s[0] for s in silences], last]})
            runs = pd.concat([runs, known.assign(id=name)])
        runs = joined_runs(runs, self.limit)
        since, until = runs["since"].tolist(), runs["until"].tolist()
        after = set(zip(until[:-1], since[1:]))
        changes = [(*s, False) for s in sorted(before - after)] + [(*s, True) for s in sorted(after - before)]
        if until[-1] != last:
            if alerted:
                changes.insert(0, (last, None, False))
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            self.handle.registerTimer((until[-1] + self.limit) * 1000 + 500)
            alerted = False
        self.heard.update((since[0], until[-1], alerted))
        if after != before:
            self.silences.put([tuple(s) for s in sorted(after)]) if after else self.silences.clear()
        if changes:
            yield self._changes(name, False, changes)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        first, last, _ = self.heard.get()
        self.heard.update((first, last, True))
        yield self._changes(key[0], False, [(last, None, True)])

    @staticmethod
    def _changes(name, is_clock: bool, changes: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(changes, columns=["silent_from", "silent_until", "is_add"]).astype(
            {"silent_from": "Int64", "silent_until": "Int64"})
        out.insert(0, "id", name)
        out.insert(1, "is_clock", is_clock)
        return out

    def close(self) -> None:
        pass


def silence_changes(readings: DataFrame, limit: int = 1800) -> DataFrame:
    """A stream of withdrawn and added silences from a stream of ``readings`` (id, ts in epoch seconds).

    A silence without an end is an alert: the key was last heard more than ``limit`` seconds before the newest reading
    of any key. Rows with ``is_clock`` say when that newest reading was.
    """
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = joined_runs(batch.rename(columns={"ts": "since"}).assign(until=batch["ts"]), limit)
                # Only the clock's own row carries an event time: rows with one may come too late, the others never do.
                newest = int(batch["ts"].max())
                yield found.assign(is_clock=False, clock=pd.NaT)[["id", "is_clock", "since", "until", "clock"]]
                yield pd.DataFrame({"id": [None], "is_clock": [True], "since": [newest], "until": [newest],
                                    "clock": [pd.Timestamp(newest, unit="s")]})

    timed = readings.select("id", "ts").mapInPandas(runs, RUNS).withWatermark("clock", "0 seconds")
    return timed.groupBy("id", "is_clock").transformWithStateInPandas(
        Silences(limit), outputStructType=CHANGES, outputMode="Append", timeMode="EventTime")


def run_silences(readings: DataFrame, job: str, limit: int = 1800) -> DataFrame:
    """Run (or resume) the alerts over the stream ``readings`` with outputs and checkpoint in ``job``."""
    run_until_idle(append_to_folder(silence_changes(readings, limit), f"{job}/changes"), f"{job}/checkpoint")
    return current_silences(readings.sparkSession, job)


def current_silences(spark: SparkSession, job: str) -> DataFrame:
    """All silences as of the newest reading: id, silent_from, silent_until (null while it lasts), silent_seconds."""
    changes = spark.read.schema(CHANGES).parquet(f"{job}/changes")
    now = changes.where("is_clock").agg(F.max("silent_from").alias("now"))
    left = changes.where("NOT is_clock").groupBy("id", "silent_from", "silent_until").agg(
        F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("copies")).where("copies > 0")
    return left.join(F.broadcast(now)).select(
        "id", F.timestamp_seconds("silent_from").alias("silent_from"), F.timestamp_seconds("silent_until").alias("silent_until"),
        (F.coalesce("silent_until", "now") - F.col("silent_from")).alias("silent_seconds"))

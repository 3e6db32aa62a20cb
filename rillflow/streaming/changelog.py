"""Retract changelogs on a stream: a key's last aggregate is carried on, withdrawn and replaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.operators.sequence import previous_value, running_totals
from rillflow.streaming.carried import FeedStateStep, carried_first


class ChangelogStep(FeedStateStep):
    """For every row, its key's aggregate before the row (withdrawn) and after it (added); state = the key's totals.

    ``sums`` names the running totals of a key's rows, which skip nulls. ``values`` are the columns of the aggregate,
    made of these totals and of ``step``, the row's number within its key. With ``changes_only``, rows that leave the
    aggregate as it was give no output.
    """

    def __init__(self, path: str, key: str, order_col: str, sums: dict[str, Column], values: list[Column],
                 changes_only: bool = False):
        super().__init__(path, order_col)
        self.key, self.sums, self.values, self.changes_only = key, sums, values, changes_only

    def advance(self, batch: DataFrame, batch_id: int) -> None:
        key, order = self.key, self.order_col
        rows = batch.select(key, order, F.lit(1).cast("bigint").alias("step"), F.lit(False).alias("_carried"),
                            *[total.alias(name) for name, total in self.sums.items()])
        earlier = self.state.before(batch.sparkSession, batch_id)
        if earlier is not None:
            rows = rows.unionByName(earlier.withColumn("_carried", F.lit(True)))
        rows = rows.persist()
        try:
            totals = ["step", *self.sums]
            counted = running_totals(rows, [key], order, sums={name: F.col(name) for name in totals},
                                     tiebreak=carried_first())
            states = counted.select(key, "step", "_carried", F.struct(*self.values).alias("now"))
            steps = previous_value(states, [key], "step", "now", "before").where(~F.col("_carried"))
            if self.changes_only:
                steps = steps.where(~F.col("now").eqNullSafe(F.col("before")))
            changes = F.array(F.struct(F.lit(False).alias("is_add"), F.col("before").alias("row")),
                              F.struct(F.lit(True).alias("is_add"), F.col("now").alias("row")))
            changelog = steps.select(key, "step", F.inline(F.filter(changes, lambda change: change["row"].isNotNull())))
            self.output.write(changelog.select(key, "step", "is_add", "row.*"), batch_id)
            self.state.write(rows.groupBy(key).agg(F.max(order).alias(order), *[F.sum(t).alias(t) for t in totals]), batch_id)
        finally:
            rows.unpersist()

"""Mixing sources to target weights by weighted random order.

Each source has a budget of words. Whole epochs of the source come first; the rest
of the budget is drawn without replacement by exponential keys, which documents of
higher quality tend to draw smaller. The order is cut where the running sum of
words meets the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.common import WORD, stored, table, unit_hash, whole_row, with_results

#: ASCII signs that are rare in prose and frequent in debris of markup and tables.
SIGNS = r"[#$%&*+/<=>@\\^_`{|}~]"
#: Steps into which a source's order is divided to sum it without sorting all of it in one task.
STEPS = 8192


def quality_weight(text: Column, n_words: Column) -> Column:
    """1 for plain prose, falling towards 0 with the number of signs a word."""
    return 1 / (1 + F.coalesce(F.regexp_count(text, F.lit(SIGNS)), F.lit(0)) / F.greatest(n_words, F.lit(1)))


def source_targets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """``sources`` (source, source_size) with each one's ``target``: its share of all words by weight.

    Weights go to the sources in code point order, null last, and repeat. No target passes ``most``
    times its source; what is over is shared again by weight. That ends at one level for all other
    sources, which is found from running sums over the sources in the order in which they fill up.
    """
    ranked = sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    full = ranked.withColumn("weight", weight.cast("double")).withColumn("most", most * F.col("source_size"))
    order = Window.orderBy(F.col("most") / F.col("weight"), "place")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.sum("most").over(order) + F.col("most")
    weight_left = F.sum("weight").over(everything) - F.sum("weight").over(order) + F.col("weight")
    level = full.withColumn("level", left / weight_left)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    level = level.withColumn("level", F.first(fits, ignorenulls=True).over(everything))
    return level.select("source", "source_size", F.least(
        F.col("most").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (``size * copies``).

    All columns of ``docs`` stay; ``copies`` is 0 for rows that the mix leaves out. A source's taken
    words differ from its target by at most half of the document at the cut. The same rows and
    ``seed`` give the same mix. Null texts have no words; null is a source of its own; rows that
    repeat an id are taken or left together; an empty table gives no rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    drawn = docs.select(whole_row(docs), F.col("source").alias("of"), size.alias("size"), F.col("text").alias("body"),
                        unit_hash(F.col("doc_id"), seed=seed).alias("luck"))
    drawn = drawn.withColumn("draw", -F.log("luck") / quality_weight(F.col("body"), F.col("size"))).drop("body", "luck")

    draws = stored(drawn.select(F.col("of").alias("source"), "size", "draw"), "mix_draws").withColumn(
        "step", F.floor(STEPS * F.col("draw") / (1 + F.col("draw"))))
    steps = stored(draws.groupBy("source", "step").agg(F.sum("size").alias("size")), "mix_steps")
    targets = source_targets(steps.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = stored(targets.withColumn("epochs", epochs).withColumn(
        "budget", F.col("target") - F.col("epochs") * F.col("source_size")), "mix_budgets")

    def same(a: DataFrame, b: DataFrame, *more: str) -> Column:
        on = a["source"].eqNullSafe(b["source"])
        for name in more:
            on &= a[name] == b[name]
        return on

    running = steps.withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("step")))
    cut_step = running.join(budgets, same(running, budgets)).where(F.col("upto") > F.col("budget")).groupBy(
        running["source"]).agg(F.min(F.struct("step", F.col("upto") - F.col("size"), "budget")).alias("cut"))
    cut_step = stored(cut_step.select("source", "cut.step", F.col("cut.col2").alias("before"), "cut.budget"), "mix_steps_cut")
    in_step = draws.join(cut_step, same(draws, cut_step, "step")).select(draws["source"], "draw", "size", "before", "budget")
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    last = in_step.withColumn("upto", upto).where(F.col("upto") - F.col("size") / 2 <= F.col("budget")).groupBy(
        "source").agg(F.max("draw").alias("last_draw"))
    # Without a row of the cut step in the budget, the rows of the steps before it are taken.
    cuts = cut_step.join(last, same(cut_step, last), "left").select(cut_step["source"], "step", "last_draw")
    plan = stored(budgets.join(cuts, same(budgets, cuts), "left").select(
        budgets["source"], "source_size", "target", "epochs", "step", "last_draw"), "mix_plan")

    step = F.floor(STEPS * F.col("draw") / (1 + F.col("draw")))
    chosen = (step < F.col("step")) | (F.col("draw") <= F.col("last_draw"))
    copies = F.col("epochs") + F.coalesce(chosen, F.lit(False)).cast("long")
    mixed = drawn.join(plan, drawn["of"].eqNullSafe(plan["source"])).select(
        "row", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
    return with_results(mixed, "size", "source_size", "target", "copies", "taken")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix that weighs sources 5, 2, 1, repeating."""
    return mix_sources(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")

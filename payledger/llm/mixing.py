"""Mixing document sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.llm.shared import table, written

WORD = r"[^\x20\x09-\x0D]+"
SHARE, REPEATS = 1.5, 2
CYCLE = (3, 1, 2)


def sized(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id, source, size``: the number of words, 0 for a null text; and ``more``."""
    return docs.select(*more, "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def cycled_weights(sources: DataFrame) -> DataFrame:
    """``sources`` with weights 3, 1, 2, repeating in code point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, CYCLE)), (F.pmod(rank - 1, F.lit(len(CYCLE))) + 1).cast("int")).cast("double"))


def source_targets(sources: DataFrame, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """Words to take from each source.

    ``sources`` has ``source, source_size, weight``, one row per source.  The
    targets share ``share`` of all words by weight, but no target exceeds
    ``repeats`` times its source: what a full source leaves goes to the others
    by weight.  Sources fill up in the order of limit over weight, so running
    sums in that order tell which are full, without passes.
    """
    everything, upto = Window.partitionBy(), Window.orderBy("fills_at").rangeBetween(Window.unboundedPreceding, 0)
    limits = sources.withColumn("most", F.col("source_size") * F.lit(float(repeats))).withColumn("fills_at", F.col("most") / F.col("weight"))
    full = (
        limits.withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.sum("weight").over(upto))
        .withColumn("is_full", F.sum("most").over(upto) + F.col("fills_at") * F.col("weight_left") <= F.col("budget"))
    )
    taken = F.sum(F.when(F.col("is_full"), F.col("most")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("is_full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return full.withColumn(
        "target", F.when(F.col("is_full"), F.col("most")).otherwise((F.col("budget") - taken) * F.col("weight") / F.nullif(open_weight, F.lit(0.0)))
    ).select("source", "source_size", "target", "budget")


def mix_sources(sizes: DataFrame, weigh=cycled_weights, share: float = SHARE, repeats: int = REPEATS, seed: int = 7, slots: int = 1024) -> DataFrame:
    """``sizes`` with ``source_size``, ``target`` and ``finish_times``: when each
    copy of a document that enters the mix is through.

    ``sizes`` has ``doc_id, source, size`` and may have more columns.  Within its
    source a document stands at a place drawn from its id; after its last
    document a source starts again, up to ``repeats`` times.  A copy's virtual
    finish time is the sum of its source's words up to its end, divided by the
    source's target and counted in words of the whole mix.  Taken in that order
    all sources advance together, and the mix is cut where the clock reaches
    the budget: the last copy of a source is in if at least half of it is, so a
    source misses its target by half a document at most.

    Running sums are taken within ``slots`` parts of each source's order and
    then over the parts' totals, so no task holds a whole source.  A null source is a
    source of its own; empty documents take no words.  Every row counts, also
    one that repeats another or has no id.  Without words all targets are 0.
    """
    key = F.when(F.col("source").isNotNull(), F.concat(F.lit("="), F.col("source"))).otherwise(F.lit("")).alias("source_key")
    placed = sizes.select("*", key, F.xxhash64("doc_id", F.lit(seed)).alias("place")).withColumn("slot", F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * slots))
    parts = written(placed.groupBy("source_key", "slot").agg(F.first("source").alias("source"), F.sum("size").alias("part_size")), "mix-parts")
    sources = parts.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("part_size").alias("source_size")).drop("source_key")
    targets = source_targets(weigh(sources), share, repeats).select(key, "source_size", "target", "budget")
    before = Window.partitionBy("source_key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("start", F.coalesce(F.sum("part_size").over(before), F.lit(0))).drop("part_size", "source")
    within = Window.partitionBy("source_key", "slot").orderBy("place", *sizes.columns).rowsBetween(Window.unboundedPreceding, 0)
    turns = placed.withColumn("run", F.sum("size").over(within)).join(starts, ["source_key", "slot"]).join(targets, "source_key")
    pace = F.col("budget") / F.nullif(F.col("target"), F.lit(0.0))
    finish = F.array(*[(F.col("start") + F.col("run") + F.col("source_size") * r) * pace for r in range(repeats)])
    return turns.select(
        *sizes.columns, "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
        F.filter(finish, lambda time: time - F.col("size") / 2 * pace <= F.col("budget")).alias("finish_times"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The copies that enter the mix, in the order of their finish times.

    Rows that are equal in every column share a key, and one of them stands for
    all their copies, so neither repeated nor missing ids confuse documents.
    """
    keys = [F.xxhash64(F.lit(seed), *docs.columns).alias(name) for seed, name in enumerate(("key_a", "key_b"))]
    mix = mix_sources(written(sized(docs, *keys), "mix-sizes")).where(F.size("finish_times") > 0)
    times = mix.groupBy("key_a", "key_b").agg(F.flatten(F.collect_list("finish_times")).alias("times"))
    rows = docs.select(*keys, F.struct("*").alias("document")).groupBy("key_a", "key_b").agg(F.first("document").alias("document"))
    copies = rows.join(times, ["key_a", "key_b"]).select("document", F.explode("times").alias("time"))
    return copies.orderBy("time").select("document.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    mix = mix_sources(written(sized(table(spark, folder, "documents")), "mix-sizes"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("finish_times")).alias("taken"), "source", "finish_times")

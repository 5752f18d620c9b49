"""Mixing sources to target weights.

Every document gets a fixed pseudo-random key from its id.  A source that may
contribute a given number of words takes all documents whose key lies below a
threshold, so a smaller budget always takes a subset of what a larger one
takes, and reruns agree.  The threshold comes from histograms: sum the words by
source and key bucket, find the bucket in which the budget runs out, and split
only that bucket again.  No document is sorted or collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestream.llm.staging import staged

KEY_BITS = 60
LEVEL_BITS = 12


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, source: str, weights: Sequence[float]) -> DataFrame:
    """Give the sources, in code point order with null last, the ``weights`` in turn.

    ``sources`` has one row per source; only that small table is ordered.
    """
    position = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(cycle, position % len(weights)))


def capped_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Share ``share`` times the total size by weight, no source above ``max_repeats`` times its size.

    What capped sources cannot take goes to the others by weight, until none is
    above its cap.  Takes ``source_size`` and ``weight`` and adds ``target``.
    Only sums come back to the caller, one pair per pass.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        taken, weight = sources.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))
        ).first()
        if weight <= 0:
            return sources.withColumn("target", cap)
        higher = (share * total - taken) / weight
        if higher <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))
        level = higher


def _thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source the key below which documents add up to its ``budget`` as nearly as one document allows."""
    state = budgets.select("source", "budget", F.lit(0.0).alias("below"), F.lit(0).cast("long").alias("prefix"))
    shift = KEY_BITS
    while shift > 0:
        shift -= LEVEL_BITS
        inside = sized.join(state, sized["source"].eqNullSafe(state["source"])).drop(state["source"])
        inside = inside.where(F.shiftright("key", shift + LEVEL_BITS) == F.col("prefix"))
        buckets = inside.groupBy("source", "budget", "below", F.shiftright("key", shift).alias("bucket")).agg(
            F.sum("size").alias("words"), F.min("key").alias("first"), F.max("key").alias("last")
        )
        # At most 2 ** LEVEL_BITS buckets a source.
        order = Window.partitionBy("source").orderBy("bucket")
        running = F.sum("words").over(order)
        cut = buckets.withColumn("end", F.col("below") + running)
        last_one = F.row_number().over(Window.partitionBy("source").orderBy(F.desc("bucket"))) == 1
        cut = cut.withColumn("last_one", last_one).where((F.col("end") >= F.col("budget")) | F.col("last_one"))
        boundary = cut.groupBy("source").agg(F.min(F.struct("bucket", "budget", "end", "words", "first", "last")).alias("b"))
        state = staged(
            boundary.select(
                "source",
                "b.budget",
                (F.col("b.end") - F.col("b.words")).alias("below"),
                F.col("b.bucket").alias("prefix"),
                "b.words",
                "b.first",
                "b.last",
            ),
            "mix_thresholds",
        )
        if not state.where("first < last").limit(1).count():
            break
    # One key is left at the boundary: take it if that comes nearer to the budget.
    nearer = F.abs(F.col("below") + F.col("words") - F.col("budget")) < F.abs(F.col("below") - F.col("budget"))
    return state.select("source", F.when(nearer, F.col("last") + 1).otherwise(F.col("first")).alias("threshold"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document: ``id, source, size, source_size, target, copies``.

    ``size`` counts words.  A source takes every document as often as its
    target allows in full, and the documents with the lowest keys once more.

    Null ids and sources are values like any other, null and empty texts have
    size 0, rows with one id share a key and are taken together, and an empty
    table gives an empty result.  Other columns are not read.
    """
    sized = staged(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 64 - KEY_BITS).alias("key"),
        ),
        "mix_sizes",
    )
    sources = staged(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix_sources")
    targets = capped_targets(cycled_weights(sources, "source", weights), share, max_repeats)
    # The slack keeps a target that equals a whole multiple from rounding down to one less.
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size") + F.lit(1e-9)), F.lit(0)).cast("long")
    plan = staged(
        targets.withColumn("whole", whole).withColumn(
            "budget", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))
        ),
        "mix_targets",
    )
    cuts = staged(_thresholds(sized, plan), "mix_cuts").withColumnRenamed("source", "cut_source")
    plan = plan.join(cuts, plan["source"].eqNullSafe(cuts["cut_source"]), "left").select(
        F.col("source").alias("plan_source"), "source_size", "target", "whole", "threshold"
    )
    once_more = (F.col("key") < F.col("threshold")).cast("long")
    return sized.join(plan, sized["source"].eqNullSafe(plan["plan_source"]), "left").select(
        "id", "source", "size", "source_size", "target", (F.col("whole") + F.coalesce(once_more, F.lit(0))).alias("copies")
    )

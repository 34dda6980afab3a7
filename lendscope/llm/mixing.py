"""Mix sources to target weights by repeating or thinning their documents.

Everything here is DataFrame expressions: words are summed per source, capped
targets are solved on the table of sources, and each document is taken
floor(rate) times plus once more with a probability equal to the fraction,
decided by a seeded hash of its id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.common import WORD, saved

#: Relative weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: No source is repeated more often than this.
MAX_REPEATS = 3
#: Seeds tried for each source; the one whose draw comes nearest to the target is used.
SEEDS = 16


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words of each source: columns mix_source, source_size, target.

    `sizes` has one row per source (mix_source, source_size). A source gets its share by
    weight of all words, at most `max_repeats` times its own; the excess goes to the others by
    weight until none is above. That is min(cap, level * weight) for one common
    level. Sources are few, so the windows over them all hold one row per source.
    """
    order = Window.orderBy(F.col("mix_source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("mix_source"))
    before, rest = (by_cap.rowsBetween(Window.unboundedPreceding, -1),
                    by_cap.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (sizes.withColumn("weight", weight)
            .withColumn("cap", F.col("source_size").cast("double") * max_repeats)
            .withColumn("level", (F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(rest))
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"),
                                              F.col("level"))).over(everything))
            .select("mix_source", "source_size",
                    F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def copies(rate: Column, key: Column, seed: Column) -> Column:
    """floor(rate), plus 1 with a probability equal to the fraction, by a seeded hash of `key`."""
    draw = F.pmod(F.xxhash64(key, seed), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def mixing_plan(sized: DataFrame, weights: Sequence[float] = WEIGHTS,
                max_repeats: int = MAX_REPEATS, seeds: int = SEEDS) -> DataFrame:
    """One row per source: mix_source, source_size, target, rate and the seed of its draws.

    `sized` has doc_id, source and size. Which seed is used depends on the data
    alone, so reruns take the same documents.
    """
    totals = sized.groupBy(F.col("source").alias("mix_source")).agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, max_repeats).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    targets = saved(targets, "source-targets")
    drawn = sized.join(targets, F.col("source").eqNullSafe(F.col("mix_source"))).groupBy("mix_source").agg(
        *[F.sum(F.col("size") * copies(F.col("rate"), F.col("doc_id"), F.lit(s))).alias(f"drawn_{s}")
          for s in range(seeds)])
    gaps = [F.struct(F.abs(F.col(f"drawn_{s}") - F.col("target")).alias("gap"), F.lit(s).alias("seed"))
            for s in range(seeds)]
    chosen = drawn.withColumnRenamed("mix_source", "drawn_source")
    return saved(targets.join(chosen, F.col("mix_source").eqNullSafe(F.col("drawn_source")))
                 .select("mix_source", "source_size", "target", "rate",
                         F.array_min(F.array(*gaps))["seed"].alias("seed")), "source-mix")


def mix_amounts(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target, taken.

    A null text has no words. Documents without a source form one source, the last
    in order. Documents without an id share one draw; repeated rows are drawn alike.
    Further columns are ignored; an empty table gives no rows.
    """
    sized = saved(docs.select("doc_id", "source", word_count().alias("size")), "document-words")
    plan = mixing_plan(sized, weights, max_repeats)
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("mix_source")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * copies(F.col("rate"), F.col("doc_id"), F.col("seed"))).alias("taken")))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                  max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: the columns of `docs`, each row as often as the mix takes it.

    Null and empty texts are repeated or left out at their source's rate, though they add
    no words. A source without any words is left out. An empty table stays empty.
    """
    sized = saved(docs.select("doc_id", "source", word_count().alias("size")), "document-words")
    plan = mixing_plan(sized, weights, max_repeats)
    taken = copies(F.col("mix.rate"), F.col("docs.doc_id"), F.col("mix.seed"))
    return (docs.alias("docs")
            .join(plan.alias("mix"), F.col("docs.source").eqNullSafe(F.col("mix.mix_source")))
            .select(F.struct("docs.*").alias("document"), F.explode(F.array_repeat(F.lit(1), taken.cast("int"))))
            .select("document.*"))

"""Mix documents of several sources by temperature.

Each source's share of all tokens is raised to an exponent between 0 (all sources
equal) and 1 (shares as they are) and normalised. The exponent is the smallest that
respects a limit on repetition, or the one that reaches a target entropy; both are
found by bisection. The weights are then realised in whole documents: the largest
source is read once, so no document is lost, and the others are repeated until they
reach their weight. The last, partial pass over a source takes blocks of its documents
in a random but reproducible order until its token budget is spent.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.staging import staged

# Blocks per source are 2**BLOCK_BITS: few enough to sum up in one pass, and each a small part of its source.
BLOCK_BITS = 12
# Levels of the bisection that one pass over the source totals evaluates, and passes made.
LEVELS = 4
PASSES = 6


def word_count(text: Column) -> Column:
    """Words of a text, which stand for its tokens when sources are weighed."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _bisect(totals: DataFrame, good: Callable[[dict[str, float]], bool]) -> float:
    """The smallest exponent in [0, 1] for which ``good`` holds, or 1.

    ``good`` must hold from some exponent on. It is given the ``entropy`` of the
    weights (natural logarithm) and the ``repetition`` of the most repeated source.
    """
    low, high, all_tokens = 0.0, 1.0, totals.agg(F.sum("tokens")).first()[0]
    share = F.col("tokens") / F.lit(float(all_tokens))
    for _ in range(PASSES):
        steps = [low + (high - low) * k / 2 ** LEVELS for k in range(2 ** LEVELS)]
        sums = totals.agg(F.min(share).alias("least"), F.max(share).alias("most"), *[
            c for k, e in enumerate(steps) for c in (F.sum(F.pow(share, F.lit(e))).alias(f"sum{k}"),
                                                     F.sum(F.pow(share, F.lit(e)) * F.log(share)).alias(f"log{k}"))]).first()
        first, last = 0, len(steps)  # the answer lies in (steps[first - 1], steps[last]]
        while first < last:
            k = (first + last) // 2
            total = sums[f"sum{k}"]
            state = {"entropy": math.log(total) - steps[k] * sums[f"log{k}"] / total,
                     "repetition": (sums["least"] / sums["most"]) ** (steps[k] - 1)}
            first, last = (first, k) if good(state) else (k + 1, last)
        if first == 0:
            return low
        low, high = steps[first - 1], steps[first] if first < len(steps) else high
    return high


def temperature(totals: DataFrame, most_repeated: float | None = None, entropy: float | None = None) -> float:
    """The exponent for ``totals(tokens)``, one row per source with tokens.

    Give one target: ``most_repeated``, how often the smallest source may be read when
    the largest is read once, or ``entropy`` of the weights in nats. A target out of
    reach gives the nearest end: 0 or 1.
    """
    if (most_repeated is None) == (entropy is None):
        raise ValueError("give either most_repeated or entropy")
    if most_repeated is not None:
        return _bisect(totals, lambda state: state["repetition"] <= most_repeated)
    return _bisect(totals, lambda state: state["entropy"] <= entropy)


def _place(id_col: str, seed: int) -> Column:
    """A document's place, from 0 to 2**63 - 1, in the random order of its source."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 1)


def _block(place: Column) -> Column:
    return F.shiftright(place, 63 - BLOCK_BITS)


def plan_mix(docs: DataFrame, id_col: str, text_col: str, source_col: str, most_repeated: float | None,
             entropy: float | None, seed: int) -> DataFrame:
    """``source, full, last`` per source: its full passes, and the last place that the partial pass reads."""
    rows = staged(docs.select(F.col(source_col).alias("source"), _place(id_col, seed).alias("place"),
                              word_count(F.col(text_col)).alias("tokens")), "mix-documents")
    totals = staged(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")), "mix-sources")
    weighed = totals.where("tokens > 0")
    largest = weighed.agg(F.max("tokens")).first()[0]
    exponent = temperature(weighed, most_repeated, entropy) if largest else 1.0
    passes = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / F.lit(float(largest or 1)), F.lit(exponent - 1)))
    budget = totals.withColumn("passes", F.coalesce(passes, F.lit(1.0))).select(
        "source", F.floor("passes").alias("full"),
        F.round((F.col("passes") - F.floor("passes")) * F.col("tokens")).cast("long").alias("rest"))

    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("source", _block(F.col("place")).alias("block")).agg(F.sum("tokens").alias("tokens")) \
        .withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    split = blocks.alias("k").join(budget.alias("b"), F.expr("k.source <=> b.source")) \
        .where("before < rest and before + tokens >= rest") \
        .select(F.col("k.source").alias("source"), "block", (F.col("rest") - F.col("before")).alias("left"))
    spent = F.sum("tokens").over(Window.partitionBy("r.source").orderBy("place"))
    read = rows.alias("r").join(split.alias("s"), F.expr("r.source <=> s.source") & (_block(F.col("place")) == F.col("block"))) \
        .select(F.col("r.source").alias("source"), "place", "block", "left", spent.alias("spent")) \
        .groupBy("source").agg(F.max(F.when(F.col("spent") <= F.col("left"), F.col("place"))).alias("last"),
                               (F.shiftleft(F.min("block"), 63 - BLOCK_BITS) - 1).alias("before_block"))
    return staged(budget.alias("b").join(read.alias("r"), F.expr("b.source <=> r.source"), "left").select(
        F.col("b.source").alias("source"), "full", F.coalesce("last", "before_block", F.lit(-1)).alias("last")), "mix-plan")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                most_repeated: float | None = 2.0, entropy: float | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with each row as often as the mix reads it, and the columns ``_pass`` and ``_block``.

    Passes count from 0; within a pass, blocks are read in the order of ``_block``,
    which differs from pass to pass. Rows without a source form a source of their own.
    Sources without any words are read once. Rows that repeat an id are read equally often.
    Columns of ``docs`` called ``_pass`` or ``_block`` are replaced; any other name is free.
    """
    given = [c for c in docs.columns if c.lower() not in ("_pass", "_block")]
    plan = plan_mix(docs, id_col, text_col, source_col, most_repeated, entropy, seed).select(F.struct("source", "full", "last").alias("plan"))
    rows = docs.select(F.struct(*given).alias("row"), F.col(source_col).alias("source"), _place(id_col, seed).alias("place"))
    copies = F.col("plan.full") + F.when(F.col("place") <= F.col("plan.last"), 1).otherwise(0)
    planned = rows.join(plan, F.col("source").eqNullSafe(F.col("plan.source")))
    return planned.select("row", "place", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)).alias("pass")) \
        .select("row.*", F.col("pass").alias("_pass"), F.xxhash64("pass", _block(F.col("place"))).alias("_block"))

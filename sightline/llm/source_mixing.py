"""Mixing sources of documents to target weights by capped water-filling.

Sources share a budget of words by weight.  A source cannot give more than
``max_epochs`` times its own size; what it cannot take is shared again among the
others by weight, until no source is above its limit.  The result of that
repetition is known directly: sources fill up in ascending order of limit /
weight, so one pass over the sources in that order finds the level at which the
rest of the budget is spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space (null: 0)."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", "     ")
    return F.size(F.filter(F.split(spaced, " "), lambda w: w != "")).cast("long")


def cycling_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources, in code point order with null last, the weights in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))


def water_filling(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): the words that the mix takes from each source.

    Targets add up to ``budget`` times the size of all sources, or to all limits
    if those are lower.  A source of size 0 or weight 0 gets 0.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    every = Window.partitionBy()
    filled = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    usable = (F.col("weight") > 0) & (F.col("source_size") > 0)
    ranked = (sources.withColumn("cap", F.when(usable, limit).otherwise(0.0))
              .withColumn("share", F.when(usable, F.col("weight")).otherwise(0.0))
              .withColumn("fills_at", F.when(usable, F.col("cap") / F.col("share")).otherwise(0.0))
              .withColumn("total", F.sum("source_size").over(every) * F.lit(float(budget)))
              .withColumn("left", F.col("total") - F.coalesce(F.sum("cap").over(filled), F.lit(0.0)))
              .withColumn("open", F.sum("share").over(every) - F.coalesce(F.sum("share").over(filled), F.lit(0.0)))
              # A source below the level is full; the first one above it shows the level.
              .withColumn("level", F.when(usable & (F.col("left") < F.col("fills_at") * F.col("open")),
                                          F.col("left") / F.col("open")))
              .withColumn("level", F.max("level").over(every)))
    return ranked.select("source", "source_size", "weight",
                         F.least("cap", F.coalesce(F.col("level") * F.col("share"), F.col("cap"))).alias("target"))


def mix_sources(docs: DataFrame, weights: list[float], budget: float = 1.5, max_epochs: float = 2.0,
                seed: int = 17, id_col: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns (id_col, size, source_size, target, copies, taken): a source gives all
    its documents as often as its target holds its whole size, and for the rest
    some of them once more.  Those are the first in an order drawn from the seed
    and the id, up to the document whose middle passes the rest, so the words
    taken differ from the target by at most half a document.  Rows that repeat an
    id are counted, and taken, as separate documents of one draw.  A null or empty
    text has size 0.

    The cut is found in a histogram of SLOTS ranges of the drawn order, and only
    documents of the range that holds it are put in order.
    """
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")),
                   "document-sizes")
    sources = cycling_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    plan = stored(water_filling(sources, budget, max_epochs)
                  .select(F.col("source").alias("name"), "source_size", "target", epochs.alias("whole"),
                          F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("number"))
                  .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "source-targets")

    drawn = (sized.join(plan, F.col("source").eqNullSafe(F.col("name")))
             .withColumn("draw", F.xxhash64(F.lit(seed), "id")).withColumn("slot", F.pmod("draw", F.lit(SLOTS))))
    before = Window.partitionBy("number").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (drawn.groupBy("number", "slot").agg(F.sum("size").alias("slot_size"), F.first("rest").alias("rest"))
            .withColumn("before", F.coalesce(F.sum("slot_size").over(before), F.lit(0)))
            .filter("before < rest").groupBy(F.col("number").alias("cut_number"))
            .agg(F.max(F.struct("slot", "before")).alias("cut")))
    cuts = stored(cuts.select("cut_number", F.col("cut.slot").alias("cut_slot"), "cut.before"), "source-cuts")

    place = F.struct("draw", "id", "size")
    inside = Window.partitionBy("number").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    last = (drawn.join(cuts, (F.col("number") == F.col("cut_number")) & (F.col("slot") == F.col("cut_slot")))
            .withColumn("middle", F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2)
            .filter("middle <= rest").groupBy(F.col("number").alias("last_number")).agg(F.max(place).alias("last")))
    ends = stored(cuts.join(last, F.col("cut_number") == F.col("last_number"), "left")
                  .select("cut_number", "cut_slot", "last"), "source-ends")
    again = (F.col("slot") < F.col("cut_slot")) | ((F.col("slot") == F.col("cut_slot")) & (place <= F.col("last")))
    return (drawn.join(ends, F.col("number") == F.col("cut_number"), "left")
            .withColumn("copies", F.col("whole") + F.when(again, 1).otherwise(0))
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))

"""Token totals for every context limit from an exact histogram of document lengths."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.stored import stored
from sightline.llm.text_pieces import ENCODED_BYTES, library_encoder
from sightline.llm.word_hashes import text_slices

#: Lengths that share a partial sum.
RANGE = 1024


def encoded_lengths(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Number of documents per encoded length (null text: length 0)."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches):
        encoder = library_encoder(shared.value)
        for batch in text_slices(batches, text, ENCODED_BYTES):
            _, ends = encoder.encode(batch.column(0).to_pylist())
            lengths, documents = np.unique(np.diff(ends), return_counts=True)
            yield pa.record_batch([pa.array(lengths.astype(np.int64)), pa.array(documents.astype(np.int64))], ["length", "documents"])

    return (docs.select(text).mapInArrow(count, "length long, documents long")
            .groupBy("length").agg(F.sum("documents").alias("documents")))


def limit_totals(histogram: DataFrame) -> DataFrame:
    """What each length means as a context limit, from suffix sums over (length, documents).

    One row per length that occurs: documents of that length, documents longer
    than it, the share of all documents that fit into it (so the q-quantile is
    the smallest length whose share is at least q), the tokens of all documents
    that fit, and the tokens that remain if every document is cut to it.  Limits
    between two lengths are answered by the row below them: each longer document
    adds the difference.  An empty histogram gives no rows.

    Sums run within ranges of RANGE lengths, and over the ranges' totals.
    """
    tokens = F.col("length") * F.col("documents")
    placed = histogram.withColumn("range", F.floor(F.col("length") / RANGE)).withColumn("tokens", tokens)
    later = Window.orderBy(F.col("range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (placed.groupBy("range").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
              .select("range", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("documents_above"),
                      F.coalesce(F.sum("t").over(later), F.lit(0)).alias("tokens_above")))
    whole = placed.agg(F.sum("documents").alias("all_documents"), F.sum("tokens").alias("all_tokens"))
    longer = Window.partitionBy("range").orderBy(F.col("length").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("d", F.coalesce(F.sum("documents").over(longer), F.lit(0)))
            .withColumn("t", F.coalesce(F.sum("tokens").over(longer), F.lit(0)))
            .join(ranges, "range").join(F.broadcast(whole))
            .withColumn("longer_documents", F.col("d") + F.col("documents_above"))
            .withColumn("fitting_tokens", F.col("all_tokens") - F.col("t") - F.col("tokens_above"))
            .select("length", "documents", "longer_documents",
                    (1 - F.col("longer_documents") / F.col("all_documents")).alias("share_fitting"), "fitting_tokens",
                    (F.col("fitting_tokens") + F.col("length") * F.col("longer_documents")).alias("tokens_if_cut")))


def token_totals(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Totals of all documents for every context limit, see limit_totals."""
    return limit_totals(stored(encoded_lengths(docs, definition, text), "length-histogram"))

"""From raw documents to token ids: rules, classifier, deduplication, mixing and encoding.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with the
columns of ``documents``; the last one returns their token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import divergence_rules, pair_index_bpe, source_mixing, weak_labels, weighted_minhash
from sightline.llm.queries import SOURCE_WEIGHTS, tokenizer_definition
from sightline.llm.stored import stored
from sightline.sources.tables import read_table


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, and the name of its column.

    Ids may be null or repeat, so verdicts are matched by row.  A stored table, as
    each stage gets, numbers its rows alike whenever it is read.
    """
    name = "row"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()), name


def _kept(docs: DataFrame, judge: Callable[..., DataFrame]) -> DataFrame:
    """The documents that ``judge`` keeps, whatever their ids."""
    rows, number = _numbered(docs)
    return rows.join(judge(rows, id_col=number).filter("kept").select(number), number, "left_semi").select(docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat themselves or stray from the usual text of their language."""
    return _kept(docs, divergence_rules.quality_rules)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the trained scorer holds for bad text."""
    return _kept(docs, weak_labels.classify_quality)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return _kept(docs, weighted_minhash.near_duplicates)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    rows, number = _numbered(docs)
    copies = source_mixing.mix_sources(rows, SOURCE_WEIGHTS, id_col=number).filter("copies > 0").select(number, "copies")
    return (rows.join(copies.select(number, F.explode(F.expr("sequence(1L, copies)"))), number)
            .select(docs.columns))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    return pair_index_bpe.bpe_encode(docs, tokenizer_definition())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each to the stored result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

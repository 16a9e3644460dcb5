"""Corpus preparation queries over a data folder: one function (spark, data_dir) per report."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import (cross_entropy, divergence_rules, language_spans, length_histogram, pair_index_bpe,
                           piece_backtracking, projection_forest, source_mixing, token_files, weak_labels, weighted_minhash)
from sightline.session import checkpoint_dir
from sightline.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: Weights that the sources take in turn, in code point order.
SOURCE_WEIGHTS = [5, 2, 1]
#: Id that ends a document in the token files.
END_ID = 2


def tokenizer_definition(folder: str | None = None) -> str:
    """JSON text of the tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as f:
        return f.read()


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its trained quality score and verdict."""
    return weak_labels.classify_quality(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its number of near-duplicates and their component."""
    return projection_forest.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, at one and a half times the corpus."""
    mix = source_mixing.mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, budget=1.5, max_epochs=2)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out of the training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = lambda doc_id: F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
    found = language_spans.identify_languages(docs, docs.filter(~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document, read back from token files that hold the corpus."""
    folder = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    return token_files.read_documents(token_files.write_token_files(docs, tokenizer_definition(), folder, END_ID))


def tokens_by_context_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens that fit every context limit, or remain when cut to it."""
    return length_histogram.token_totals(read_table(spark, data_dir, "documents"), tokenizer_definition())


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return pair_index_bpe.round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer_definition())


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece count and digests of the piece ids and of the decoded text of every document."""
    return piece_backtracking.piece_digests(read_table(spark, data_dir, "documents"), piece_model())


def likeness_to_good_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's loss under a model of well-rated, inoffensive documents and under one of all documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_table(spark, data_dir, "labels").filter("quality = 1 and toxic = 0").select("doc_id")
    # The texts' join has one form at every size, so that small runs tell what large ones need.
    return cross_entropy.cross_entropy_difference(docs, docs.join(good.hint("merge"), "doc_id", "left_semi"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of near-duplicates it belongs to."""
    return weighted_minhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and verdict of the quality rules for every document."""
    return divergence_rules.quality_rules(read_table(spark, data_dir, "documents"))

"""Cross-entropy difference between a target and a background language model.

Both models are word bigram models, with counts gathered from all documents of
their side.  A document's score is its mean loss per word under the target model
minus that under the background model: the lower, the more the document resembles
the target.

Every word and pair counts, however rare.  A side's estimate is that of both sides
together, corrected by how far the side's count is from the one to be expected there.
Something too rare to differ so weighs the same on both sides, whatever their sizes.

A document that belongs to a side is judged by the side's other documents, so that it
gains nothing from its own words.  It belongs to a side that holds each of its words
and pairs at least as often as it does.

The counts can outgrow any machine, so they are never brought together.  Documents
are packed in chunks.  A chunk sends each of its distinct words and pairs once, to
the key range that it falls in; there the counts of all chunks are added up and sent
back.  A very common word thus costs one entry a chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.stored import stored
from sightline.llm.word_hashes import hashed_words, mix, text_slices

CHUNK_WORDS = 1 << 21
#: Words that a key range stands for, on average.
RANGE_WORDS = 1 << 20
#: Weight of the single-word estimate, in observations, within that of a pair.
SMOOTHING = 10.0
#: Expected occurrences that a side must exceed before its own counts outweigh what both sides share.
PRIOR = 5.0
_SEAM = np.uint64(0x2545F4914F6CDD1D)
_PAIR = np.uint64(1)
TARGET, BACKGROUND, NEITHER = 0, 1, 2


def _packed(values: np.ndarray) -> bytes:
    """Compressed bytes of 64-bit integers, equal places together."""
    places = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(places.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    if n == 0:
        return np.zeros(0, np.uint64)
    places = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(places.T).reshape(-1).view(np.uint64)


def _chunks(docs: DataFrame) -> DataFrame:
    """(chunk, ids, n_words, lengths, vocabulary, codes): the words of (id, text) rows, many rows in one."""
    def chunk(held: list) -> pa.RecordBatch:
        ids = pa.concat_arrays([h[0] for h in held])
        vocabulary, codes, n = np.unique(np.concatenate([h[1] for h in held]), return_inverse=True, return_counts=True)
        # Common words get small codes, which compress well.
        order = np.argsort(-n)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        columns = [_packed(np.concatenate([h[2] for h in held])), _packed(vocabulary[order]), _packed(rank[codes])]
        return pa.record_batch([pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([len(codes)], pa.int64()),
                                *(pa.array([c], pa.binary()) for c in columns)], ["ids", "n_words", "lengths", "vocabulary", "codes"])

    def pack(batches):
        held, size = [], 0
        for batch in text_slices(batches, "text"):
            words, ends = hashed_words(batch.column(1))
            held.append((batch.column(0), words, np.diff(ends)))
            size += len(words) + batch.num_rows
            if size >= CHUNK_WORDS:
                yield chunk(held)
                held, size = [], 0
        if held:
            yield chunk(held)

    kind = docs.schema["id"].dataType.simpleString()
    rows = docs.select("id", "text").mapInArrow(pack, f"ids array<{kind}>, n_words long, lengths binary, vocabulary binary, codes binary")
    return stored(rows.withColumn("chunk", F.monotonically_increasing_id()), "word-chunks")


def _keys(lengths: bytes, vocabulary: bytes, codes: bytes) -> tuple[np.ndarray, ...]:
    """(sorted distinct keys, their counts, key position of each word, of each pair, starts of texts, lengths) of a chunk.

    The last bit of a key tells pairs from words.  A word that starts a text has no pair; its position there is 0.
    """
    words, lengths = _unpacked(vocabulary)[_unpacked(codes).astype(np.int64)], _unpacked(lengths).astype(np.int64)
    first = np.zeros(len(words), bool)
    first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    pairs = mix(np.concatenate([words[:1], words[:-1]]) * _SEAM + words) | _PAIR
    keys, at, n = np.unique(np.concatenate([words & ~_PAIR, pairs[~first]]), return_inverse=True, return_counts=True)
    pair_at = np.zeros(len(words), np.int64)
    pair_at[~first] = at[len(words):]
    return keys, n, at[:len(words)], pair_at, first, lengths


def _sent(chunks: DataFrame, side: int, asks: bool, ranges: int) -> DataFrame:
    """(part, chunk, side, keys, n): a chunk's keys and their counts by key range; chunk is null if it needs no answer."""
    width = np.uint64((1 << 64) // ranges + 1) if ranges > 1 else np.uint64((1 << 64) - 1)

    def send(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                chunk, *columns = (c[row].as_py() for c in batch.columns)
                keys, n, *_ = _keys(*columns)
                if len(keys):
                    parts = (keys // width).astype(np.int64)
                    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(keys)]
                    spans = list(zip(cuts, cuts[1:]))
                    yield pa.record_batch([pa.array(parts[cuts[:-1]]), pa.array([chunk if asks else None] * len(spans), pa.int64()),
                                           pa.array([side] * len(spans), pa.int32()),
                                           pa.array([_packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
                                           pa.array([_packed(n[a:b]) for a, b in spans], pa.binary())], ["part", "chunk", "side", "keys", "n"])

    return (chunks.select("chunk", "lengths", "vocabulary", "codes")
            .mapInArrow(send, "part long, chunk long, side int, keys binary, n binary"))


def _answers(table: pa.Table) -> pa.Table:
    """Counts of both sides for the keys that each chunk sent to one range, and a row with the range's number of words."""
    sent = [np.cumsum(_unpacked(k), dtype=np.uint64) for k in table.column("keys").to_pylist()]
    ends = np.cumsum([0, *map(len, sent)])
    keys, at = np.unique(np.concatenate(sent), return_inverse=True)
    counts = np.zeros((2, len(keys)), np.int64)
    for a, b, side, n in zip(ends, ends[1:], table.column("side").to_pylist(), table.column("n").to_pylist()):
        if side != NEITHER:
            counts[side, at[a:b]] += _unpacked(n).astype(np.int64)
    part = table.column("part")[0].as_py()
    rows = [{"part": part, "words": int((counts.any(axis=0) & ((keys & _PAIR) == 0)).sum())}]
    for a, b, chunk in zip(ends, ends[1:], table.column("chunk").to_pylist()):
        if chunk is not None:
            rows.append({"part": part, "chunk": chunk, "target": _packed(counts[TARGET, at[a:b]]), "background": _packed(counts[BACKGROUND, at[a:b]])})
    return pa.Table.from_pylist(rows, pa.schema([("part", pa.int64()), ("chunk", pa.int64()), ("target", pa.binary()), ("background", pa.binary()),
                                                 ("words", pa.int64())]))


def _others(counts: np.ndarray, at: list[np.ndarray], own: list[np.ndarray], text: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """How often one side's other texts hold each word and each pair."""
    words, pairs = (counts[a] for a in at)
    lacks = (words < own[0]) | (~first & (pairs < own[1]))
    belongs = np.bincount(text, lacks) == 0 if len(text) else np.zeros(0, bool)
    return [words - own[0] * belongs[text], np.where(first, 0, pairs - own[1] * belongs[text])]


def _times(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How often each position's key occurs in its own text."""
    _, place, n = np.unique((text << 32) + at, return_inverse=True, return_counts=True)
    return n[place]


def chunk_losses(counts: list[np.ndarray], totals: list[int], words: int, word_at: np.ndarray, pair_at: np.ndarray,
                 first: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Loss of each word of a chunk under the model of either side."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    at = [word_at, np.where(first, -1, pair_at)]
    own = [_times(text, a) for a in at]
    found = [_others(c, at, own, text, first) for c in counts]
    # What both sides hold together, then how far each side strays from it.
    seen, pair = (found[TARGET][i] + found[BACKGROUND][i] for i in range(2))
    word_share = (seen + 1.0) / (sum(totals) + words + 1.0)
    before = np.concatenate([seen[:1], seen[:-1]])
    pair_share = (pair + SMOOTHING * word_share) / (before + SMOOTHING)
    losses = []
    for (seen, pair), total in zip(found, totals):
        single = (seen + PRIOR) / (total * word_share + PRIOR)
        before = np.concatenate([seen[:1], seen[:-1]])
        follows = (pair + PRIOR * single) / (before * pair_share + PRIOR)
        losses.append(-np.log(np.where(first, word_share * single, pair_share * follows)))
    return losses


def cross_entropy_difference(docs: DataFrame, target: DataFrame, background: DataFrame | None = None,
                             id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id_col, n_words, target_loss, background_loss, difference) of every document.

    The documents themselves are the background if none is given.  Losses are in
    nats per word.  A null text or one without words has null losses; so has every
    text if a side has no words.  Rows that repeat are scored alike.
    """
    texts = lambda df: _chunks(df.select(F.lit(None).cast("byte").alias("id"), F.col(text).alias("text")))
    own = _chunks(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")))
    sides = [texts(target), own if background is None else texts(background)]
    totals = [side.agg(F.sum("n_words")).first()[0] or 0 for side in sides]
    ranges = 1 + sum(totals) // RANGE_WORDS
    sent = _sent(sides[TARGET], TARGET, False, ranges).union(_sent(sides[BACKGROUND], BACKGROUND, background is None, ranges))
    if background is not None:
        sent = sent.union(_sent(own, NEITHER, True, ranges))
    answers = stored(sent.groupBy("part").applyInArrow(_answers, "part long, chunk long, target binary, background binary, "
                                                       "words long"), "word-counts")
    words = answers.agg(F.sum("words")).first()[0] or 0
    usable = min(totals) > 0

    def score(chunk: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("part")
        results = []
        for row in range(chunk.num_rows):
            _, _, word_at, pair_at, first, lengths = _keys(*(chunk.column(c)[row].as_py() for c in ("lengths", "vocabulary", "codes")))
            counts = [np.concatenate([np.zeros(0, np.int64), *(_unpacked(c).astype(np.int64) for c in found.column(side).to_pylist())])
                      for side in ("target", "background")]
            losses = []
            for each in chunk_losses(counts, totals, words, word_at, pair_at, first, lengths):
                sums = np.concatenate([[0], np.cumsum(each)])[np.concatenate([[0], np.cumsum(lengths)])]
                losses.append(pa.array(np.diff(sums) / np.maximum(lengths, 1), mask=(lengths == 0) | (not usable)))
            results.append(pa.table([chunk.column("ids").combine_chunks()[row].values, pa.array(lengths), *losses],
                                    ["id", "n_words", "target_loss", "background_loss"]))
        return pa.concat_tables(results)

    kind = docs.schema[id_col].dataType.simpleString()
    counted = answers.filter("chunk is not null").select("chunk", "part", "target", "background")
    return (own.select("chunk", "ids", "lengths", "vocabulary", "codes").groupBy("chunk").cogroup(counted.groupBy("chunk"))
            .applyInArrow(score, f"id {kind}, n_words long, target_loss double, background_loss double")
            .withColumn("difference", F.col("target_loss") - F.col("background_loss")).withColumnRenamed("id", id_col))

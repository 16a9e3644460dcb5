"""Byte-pair encoding through an index of pair positions, and decoding.

Texts are taken in slices.  The distinct pieces of a slice that the task has not
encoded yet lie end to end as linked byte symbols; ids of all others are looked up.
An index maps the rank of every pair that can merge to all positions of the pair.
Ranks are taken in ascending order: all positions of a rank merge at once, and
the pairs that this creates join the lists of their own ranks.  A merge makes a
new symbol, which only later ranks can merge, so one sweep over the active ranks
gives the same result as merging each piece by itself.
"""

from __future__ import annotations

import heapq
import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.text_pieces import ENCODED_BYTES, PATTERN, TextEncoder, gather, return_memory
from sightline.llm.word_hashes import text_slices


INDEXED_AT_ONCE = 1 << 18


def byte_characters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class MergeTable:
    """Merges, first symbols and token bytes of a byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_characters()
        self.first = np.array([vocabulary[c] for c in letters], np.int64)
        self.width = 1 + max([*vocabulary.values(), *self.special.values()])
        pairs = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges], np.int64)
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.left, self.right = np.divmod(pairs, self.width)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        byte_of = {c: b for b, c in enumerate(letters)}
        tokens = [b""] * self.width
        for token, i in vocabulary.items():
            tokens[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.pattern = regex.compile(PATTERN)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; -1 if the pair cannot merge."""
        pairs = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.order[at], -1)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces end to end and their n + 1 offsets."""
        split = [self.pattern.findall(p) for p in pieces]
        ids, offsets = self._merge([w.encode() for s in split for w in s])
        return ids, offsets[np.concatenate([[0], np.cumsum([len(s) for s in split])])]

    def _merge(self, raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each of the byte strings; (ids end to end, n + 1 offsets)."""
        lengths = np.array([len(r) for r in raw], np.int64)
        ends = np.cumsum(lengths)
        n = int(ends[-1])
        # One spare symbol at the end stands for "no neighbour" on either side.
        symbol = np.append(self.first[np.frombuffer(b"".join(raw), np.uint8)], -1).astype(np.int32)
        following, previous = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        following[ends - 1] = n
        previous[ends - lengths] = n
        following[n] = previous[n] = n

        positions: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def index(at: np.ndarray) -> None:
            right = following[at]
            rank = np.where(right < n, self.ranks(symbol[at], symbol[right]), -1)
            at, rank = at[rank >= 0], rank[rank >= 0]
            if len(at) == 0:
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(at)]
            for a, b in zip(cuts, cuts[1:]):
                r = int(rank[a])
                if r not in positions:
                    positions[r] = []
                    heapq.heappush(ranks, r)
                positions[r].append(at[a:b])

        for start in range(0, n, INDEXED_AT_ONCE):
            index(np.arange(start, min(start + INDEXED_AT_ONCE, n), dtype=np.int32))
        while ranks:
            r = heapq.heappop(ranks)
            at = np.concatenate(positions.pop(r))
            a, b = self.left[r], self.right[r]
            right = following[at]
            at = at[(symbol[at] == a) & (symbol[right] == b)]
            if a == b and len(at) > 1:
                at = self._without_overlaps(np.unique(at), following)
            if len(at) == 0:
                continue
            right = following[at]
            after = following[right]
            symbol[at], symbol[right] = self.merged[r], -1
            following[at] = after
            previous[after] = at
            previous[n] = following[n] = n
            before = previous[at]
            index(np.concatenate([at, before[before < n]]))
        alive = symbol[:n] >= 0
        offsets = np.concatenate([[0], np.cumsum(alive)])[np.concatenate([[0], ends])]
        return symbol[:n][alive].astype(np.uint32), offsets

    @staticmethod
    def _without_overlaps(at: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Every other position of each run of adjoining ones, as merging from the left leaves them."""
        adjoins = np.concatenate([[False], following[at[:-1]] == at[1:]])
        place = np.arange(len(at))
        run = np.maximum.accumulate(np.where(adjoins, 0, place))
        return at[(place - run) % 2 == 0]

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids; bytes that are no valid UTF-8 become replacement characters."""
        return gather(self.bytes, self.starts[ids], self.lengths[ids]).tobytes().decode("utf-8", "replace")


def bpe_encode(docs: DataFrame, definition: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id_col, ids) of every document; ids are packed as little-endian unsigned 32-bit integers.

    ``definition`` is the JSON text of the tokenizer's file.  A null text has no
    ids.  The strings of special tokens in a text become their ids.  Rows that
    repeat are encoded one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches):
        table = MergeTable(shared.value)
        encoder = TextEncoder(table.encode_pieces, table.special)
        for batch in text_slices(batches, text, ENCODED_BYTES):
            ids, ends = encoder.encode(batch.column(1).to_pylist())
            ids = ids.astype("<u4", copy=False)
            packed = [ids[a:b].tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.record_batch([batch.column(0), pa.array(packed, pa.binary())], ["id", "ids"])
        del table, encoder
        return_memory()

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(encode, f"id {kind}, ids binary").withColumnRenamed("id", id_col)


def bpe_decode(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded``, the text of the packed ``ids`` (null: null), special tokens included."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def decode(batches):
        table = MergeTable(shared.value)
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            texts = [None if ids is None else table.decode(np.frombuffer(ids, "<u4")) for ids in batch.column(at).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema]
    return encoded.mapInArrow(decode, ", ".join([*fields, "decoded string"]))


def round_trip_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the decoded text of every document."""
    decoded = bpe_decode(bpe_encode(docs, definition), definition)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

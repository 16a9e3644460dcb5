"""SentencePiece BPE by backtracking over longest matches, and decoding.

The tokens of a text are the only way to cut it into pieces so that every two
neighbours, merged by themselves, come out as the same two pieces again.  So no merge
runs over the whole text: an Aho-Corasick automaton finds the longest piece at
every position, the encoder takes it if it stands beside the piece before, and
else tries the next shorter one.  A position from which no piece leads on is marked
in a bitfield and never tried again.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.text_pieces import ENCODED_BYTES, TextEncoder, gather, return_memory
from sightline.llm.word_hashes import text_slices

SPACE = "▁"
#: A run of spaces with the letters, or with the other characters, after it.
WORDS = regex.compile(rf"{SPACE}*[\p{{L}}\p{{M}}]+|{SPACE}*[^\p{{L}}\p{{M}}{SPACE}]+|{SPACE}+")
#: Words that an encoder knows before it starts anew.
MAX_WORDS = 400_000
#: Answers that a table remembers before it starts anew.
MAX_ANSWERS = 1 << 17

codecs.register_error("replace-each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class Answers(dict):
    """Answers of a function by its argument, computed when first asked for."""

    def __init__(self, answer: Callable):
        super().__init__()
        self.answer = answer

    def __missing__(self, question):
        if len(self) >= MAX_ANSWERS:
            self.clear()
        self[question] = found = self.answer(question)
        return found


class PieceModel:
    """Pieces of a SentencePiece BPE model with byte fallback and without text normalisation."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        reserved = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        self.ids = {library.id_to_piece(i): [i] for i in ids if i not in reserved}
        #: Pieces merge in ascending order; of equal ones the leftmost comes first.
        self.order = {piece: -library.get_score(i) for piece, (i,) in self.ids.items()}
        self.bytes_from = library.piece_to_id("<0x00>")
        if not library.is_byte(self.bytes_from) or library.normalize("Ａ  é ") != f"{SPACE}Ａ{SPACE * 2}é{SPACE}":
            raise ValueError("the model must fall back to bytes and leave texts as they are")
        #: How the ends of a piece grow; pieces that no merges lead to never occur.
        self.edges = {piece: edges for piece in self.ids if (edges := self._edges(piece))}
        # Matches are sought from the end of a text, so that they are known by their first character.
        self.matcher = ahocorasick.Automaton()
        for piece in self.edges:
            self.matcher.add_word(piece[::-1], piece)
        self.matcher.make_automaton()
        self.cuts = all(len(WORDS.findall(piece)) == 1 for piece in self.ids)
        self.apart = Answers(self._apart)
        self.shorter = Answers(self._shorter)

    def _edges(self, piece: str) -> tuple | None:
        """Stages of the piece's first and of its last symbol while its characters merge; None if they don't become the piece.

        A stage is (symbol, latest merge that has to happen before the symbol grows).
        """
        parts, first, last = list(piece), [], []
        until_first = until_last = -inf
        while len(parts) > 1:
            rank, at = min((self.order.get(a + b, inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == inf:
                return None
            until_first, until_last = max(until_first, rank), max(until_last, rank)
            if at == 0:
                first.append((parts[0], until_first))
                until_first = -inf
            if at == len(parts) - 2:
                last.append((parts[-1], until_last))
                until_last = -inf
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [*first, (piece, inf)], [*last, (piece, inf)]

    def _apart(self, neighbours: tuple[str, str]) -> bool:
        """Whether merging the characters of two pieces gives the same two pieces.

        Replays the merges on either side of the border: a merge across it happens
        as soon as it comes before what both sides still wait for.
        """
        left, right = neighbours
        before = self.edges[left][1] if left in self.edges else [(left, inf)]
        after = self.edges[right][0] if right in self.edges else [(right, inf)]
        i = j = 0
        while True:
            (a, a_waits), (b, b_waits) = before[i], after[j]
            across = self.order.get(a + b, inf)
            if across < a_waits and across <= b_waits:
                return False
            if a_waits == b_waits == inf:
                return True
            if a_waits <= b_waits:
                i += 1
            else:
                j += 1

    def _shorter(self, piece: str) -> str | None:
        """The longest piece, or else the character, that the piece starts with."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.edges), None)

    def segment(self, text: str) -> list[str]:
        """Pieces of a text whose spaces are escaped; a character that is no piece stands by itself."""
        last = len(text) - 1
        # The automaton names the longest match at a position first, so in reverse order it overwrites the others.
        longest = dict(reversed(list(self.matcher.iter(text[::-1]))))
        failed = bytearray(len(text) // 8 + 1)
        apart, shorter = self.apart, self.shorter
        taken: list[str] = []
        at, piece = 0, longest.get(last) or text[:1]
        while at <= last:
            end = at + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and (not taken or apart[taken[-1], piece]):
                taken.append(piece)
                at = end
                piece = longest.get(last - at) or text[at:at + 1]
                continue
            piece = shorter[piece]
            while piece is None:
                failed[at >> 3] |= 1 << (at & 7)
                piece = taken.pop()
                at -= len(piece)
                piece = shorter[piece]
        return taken

    def encode_pieces(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end and their n + 1 offsets."""
        found, ends = [], [0]
        for word in words:
            escaped = word.replace(" ", SPACE)
            for part in WORDS.findall(escaped) if self.cuts else [escaped]:
                for piece in self.segment(part):
                    found += self.ids.get(piece) or [self.bytes_from + b for b in piece.encode()]
            ends.append(len(found))
        return np.array(found, np.uint32), np.array(ends)


class PieceTexts:
    """What each id of a model stands for."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        bytes_from = library.piece_to_id("<0x00>")
        texts = [b"" if library.is_control(i) else b" \xe2\x81\x87 " if library.is_unknown(i) else bytes([i - bytes_from])
                 if library.is_byte(i) else library.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.spaced = np.array([library.id_to_piece(i).startswith(SPACE) for i in ids])
        self.silent = np.array([library.is_control(i) for i in ids])

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids; each byte that is no valid UTF-8 becomes a replacement character."""
        text = gather(self.bytes, self.starts[ids], self.lengths[ids]).tobytes().decode("utf-8", "replace-each-byte")
        heard = ids[~self.silent[ids]][:1]
        return text[1:] if len(heard) and self.spaced[heard[0]] else text


class PieceEncoder(TextEncoder):
    """Encodes batches of texts by their distinct words; no piece holds a space after another character."""

    def __init__(self, model: PieceModel):
        self.model = model
        super().__init__(model.encode_pieces, {}, MAX_WORDS)

    def _pieces(self, text: str) -> list[tuple[str] | str]:
        text = text.replace(SPACE, " ")
        if not self.model.cuts:
            return [(" " + text,)]
        parts = text.split(" ")
        return [(p,) for p in WORDS.findall(SPACE + text.replace(" ", SPACE))] if "" in parts else parts


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """The model's encoder; a process keeps it, with the words that it knows, for its later tasks."""
    return PieceEncoder(PieceModel(model))


@lru_cache(maxsize=1)
def piece_texts(model: bytes) -> PieceTexts:
    """The texts of a model's ids, kept by the process for its later tasks."""
    return PieceTexts(model)


def piece_encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id_col, ids) of every document, without begin or end ids.

    ``model`` holds the bytes of a SentencePiece BPE model.  A null or empty text
    has no ids.  Characters that the model lacks become the ids of their bytes.
    Rows that repeat are encoded one by one; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches):
        encoder = piece_encoder(shared.value)
        for batch in text_slices(batches, text, ENCODED_BYTES):
            ids, ends = encoder.encode(batch.column(1).to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.record_batch([batch.column(0), lists], ["id", "ids"])
        return_memory()

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def piece_decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text of the array ``ids`` (null: null)."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches):
        pieces = piece_texts(shared.value)
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("ids"))
            texts = [pieces.decode(x.values.to_numpy()) if x.is_valid else None for x in lists]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema]
    return encoded.mapInArrow(decode, ", ".join([*fields, "decoded string"]))


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the decoded text of every document."""
    decoded = piece_decode(piece_encode(docs, model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

"""Encoding whole texts through the distinct pieces they are made of.

Byte-level BPE never merges across the pieces that its split pattern cuts a text
into, and a few pieces make up most of a corpus.  So each distinct piece is
encoded once, and a text's ids are gathered from those of its pieces.
"""

from __future__ import annotations

import ctypes
import gc
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex

#: Split pattern of byte-level BPE vocabularies.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: An encoder forgets its pieces when it knows more than this many.
MAX_KNOWN = 100_000
#: The same for an encoder that serves all tasks of a process.
MAX_SHARED = 1_000_000
#: Text that a task encodes at a time.
ENCODED_BYTES = 2 << 20
#: White space other than the space and the line feed.
RARE_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenation of the runs values[start:start + length]."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def return_memory() -> None:
    """Hand freed memory back to the system, as Spark keeps a task's Python process for later stages."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


class _Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        return number


class TextEncoder:
    """Encodes batches of texts; ``encode_pieces`` turns new pieces into (ids, n + 1 offsets).

    A text whose spaces all stand alone is cut before each of them, which is a
    border of the split pattern; only its distinct parts meet the pattern.  Other
    texts are split by the pattern right away.  ``special`` maps strings that
    stand for one id each; they are cut out of a text first.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], special: dict[str, int],
                 max_known: int = MAX_KNOWN):
        self.max_known = max_known
        self.encode_pieces = encode_pieces
        self.special = special
        self.pattern = regex.compile(PATTERN)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._forget()

    def _forget(self) -> None:
        #: Number of each piece: (piece,) as it is, or a string that follows a space.
        self.known: dict[tuple[str] | str, int] = _Numbers({(s,): i for i, s in enumerate(self.special)})
        self.ids = np.array(list(self.special.values()), np.uint32)
        self.offsets = np.arange(len(self.special) + 1)

    def _pieces(self, text: str) -> list[tuple[str] | str]:
        if any(s in text for s in self.special):
            return [(p,) for part in self.cut.split(text)
                    for p in ([part] if part in self.special else self.pattern.findall(part))]
        parts = text.split(" ")
        if "" in parts or "\n " in text or " \n" in text or any(c in text for c in RARE_SPACES):
            return [(p,) for p in self.pattern.findall(text)]
        parts[0] = (parts[0],)
        return parts

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and their n + 1 offsets (null: no ids)."""
        if len(self.known) > self.max_known:
            self._forget()
        known, before = self.known, len(self.known)
        index = [np.fromiter(map(known.__getitem__, self._pieces(t) if t else ()), np.int32) for t in texts]
        if len(known) > before:
            new = [p[0] if isinstance(p, tuple) else " " + p for p in islice(known, before, None)]
            ids, offsets = self.encode_pieces(new)
            self.offsets = np.concatenate([self.offsets, offsets[1:] + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids])
        flat = np.concatenate(index) if index else np.zeros(0, np.int32)
        lengths = np.diff(self.offsets)[flat]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        texts_end = np.concatenate([[0], np.cumsum([len(i) for i in index])]).astype(np.int64)
        return gather(self.ids, self.offsets[flat], lengths), ends[texts_end]


def _joinable(piece: str) -> bool:
    """Whether a piece stays apart from others like it when they are written end to end."""
    return piece[0] == " " and len(piece) > 1 and not piece[1].isspace() and not piece[-1].isspace()


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> TextEncoder:
    """Text encoder that asks the ``tokenizers`` library for the ids of new pieces.

    ``definition`` is the JSON text of a byte-level BPE tokenizer's file.  Many
    pieces go in one call.  Words with the space before them are written end to end
    and told apart by the length of their tokens; other pieces are held apart by a
    special token, so the tokenizer needs one.  A process keeps its encoder, with
    the pieces that it knows, for its later tasks.
    """
    # Tasks already use all cores; threads of the library would only compete with them.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = {t.content: i for i, t in sorted(tokenizer.get_added_tokens_decoder().items())}
    border, mark = next(iter(special.items()))
    vocabulary = tokenizer.get_vocab()
    # Byte-level vocabularies write each byte as one character.
    widths = np.zeros(1 + max(vocabulary.values()), np.int64)
    for token, i in vocabulary.items():
        widths[i] = len(token)

    def ids_of(text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def encode_group(pieces: list[str], joined: bool) -> tuple[np.ndarray, np.ndarray]:
        """(ids end to end, number of ids of each piece)"""
        if joined:
            ids = ids_of("".join(pieces))
            ends = np.searchsorted(np.cumsum(widths[ids]), np.cumsum([len(p.encode()) for p in pieces])) + 1
            return ids, np.diff(ends, prepend=0)
        ids = ids_of(border.join(pieces) + border)
        ends = np.flatnonzero(ids == mark) - np.arange(len(pieces))
        return ids[ids != mark], np.diff(ends, prepend=0)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joinable = np.array([_joinable(p) for p in pieces])
        order = np.argsort(~joinable, kind="stable")
        # One group at a time: the library's results are many times larger than the ids.
        groups = [encode_group([pieces[i] for i in part[at:at + 8192]], joined)
                  for joined, part in ((True, order[:joinable.sum()]), (False, order[joinable.sum():])) for at in range(0, len(part), 8192)]
        ids, counts = map(np.concatenate, zip(*groups))
        starts, lengths = np.empty_like(counts), np.empty_like(counts)
        starts[order], lengths[order] = np.cumsum(counts) - counts, counts
        return gather(ids, starts, lengths), np.concatenate([[0], np.cumsum(lengths)])

    return TextEncoder(encode, special, MAX_SHARED)

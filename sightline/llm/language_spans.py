"""Language identification of mixed-language text by spans.

Each word gets a score per language from the language's character trigrams.  The
word's script narrows the languages that may claim it.  The best path through all
words of a text, with a penalty for every change of language, cuts the text into
spans; the language with most of the letters is the text's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.dense_counts import BLOCK, sum_over_corpus, to_arrays
from sightline.llm.word_hashes import text_slices, word_spans

SLOTS = 1 << 15
SWITCH_PENALTY = 12.0
#: Share of a language's words that a script needs for the language to claim words in it.
SCRIPT_SHARE = 0.01
#: First and last code point of the main letter ranges of each script.
SCRIPT_RANGES = [
    ("Latin", 0x0041, 0x024F), ("Greek", 0x0370, 0x03FF), ("Cyrillic", 0x0400, 0x052F), ("Armenian", 0x0530, 0x058F),
    ("Hebrew", 0x0590, 0x05FF), ("Arabic", 0x0600, 0x077F), ("Devanagari", 0x0900, 0x097F), ("Bengali", 0x0980, 0x09FF),
    ("Tamil", 0x0B80, 0x0BFF), ("Telugu", 0x0C00, 0x0C7F), ("Thai", 0x0E00, 0x0E7F), ("Georgian", 0x10A0, 0x10FF),
    ("Hangul", 0x1100, 0x11FF), ("Latin", 0x1E00, 0x1EFF), ("Greek", 0x1F00, 0x1FFF), ("Kana", 0x3040, 0x30FF),
    ("Han", 0x3400, 0x4DBF), ("Han", 0x4E00, 0x9FFF), ("Hangul", 0xAC00, 0xD7AF),
]
#: Letters outside all ranges form a script of their own.
SCRIPTS = [*dict.fromkeys(name for name, _, _ in SCRIPT_RANGES), "other"]
#: Code points from here on hold no letters.
_PLANES = 0x40000


def _script_table() -> np.ndarray:
    """Script number by code point (0: no letter)."""
    table = np.full(_PLANES, len(SCRIPTS), np.uint8)
    for name, first, last in SCRIPT_RANGES:
        table[first:last + 1] = SCRIPTS.index(name) + 1
    letters = np.array([chr(c).isalpha() for c in range(_PLANES)])
    return np.where(letters, table, 0).astype(np.uint8)


_SCRIPT = _script_table()


class WordFeatures:
    """Words of a batch of texts with their scripts, and the trigram slots of the whole buffer."""

    def __init__(self, texts: list[str | None]):
        lowered = [(t or "").lower() for t in texts]
        points = np.frombuffer((" " + " ".join(lowered) + "  ").encode("utf-32-le", "replace"), np.uint32)
        starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in lowered])]).astype(np.int64)
        spaces = np.where(points < 256, points, 255).astype(np.uint8)
        self.first, self.last = word_spans(spaces, np.array([0, len(spaces)]))
        self.ends = np.searchsorted(self.first, starts + 1)
        script = _SCRIPT[np.minimum(points, _PLANES - 1)]
        letters = np.concatenate([[0], np.cumsum(script > 0)])
        self.letters = letters[self.last] - letters[self.first]
        # The script of a word is that of its first letter.
        after = np.flatnonzero(script > 0)
        at = np.searchsorted(after, self.first)
        self.script = np.where(self.letters > 0, script[after[np.minimum(at, max(len(after) - 1, 0))]] if len(after) else 0, 0)
        x = points * np.uint32(0x9E3779B1)
        y = (x[:-2] ^ x[1:-1] * np.uint32(0x85EBCA77) ^ x[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
        self.slots = (y >> np.uint32(17)).astype(np.int64)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of ``values[slot]`` over the trigrams of each word, borders included."""
        total = np.concatenate([[0.0], np.cumsum(values[self.slots], dtype=np.float64)])
        return total[self.last] - total[self.first - 1] if len(self.first) else np.zeros(0)


def best_paths(scores: np.ndarray, ends: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Language of every word on the best path of its text; texts advance side by side.

    ``scores`` has a row per word and a column per language; text i has the words
    ends[i]:ends[i + 1].
    """
    n = np.diff(ends)
    order = np.argsort(-n, kind="stable")
    starts, n = ends[:-1][order], n[order]
    longest = int(n[0]) if len(n) else 0
    active = np.searchsorted(-n, -np.arange(longest), side="left")
    value = np.zeros((len(n), scores.shape[1]))
    came = np.empty(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for t in range(longest):
        k = active[t]
        part, at = value[:k], starts[:k] + t
        best = part.argmax(axis=1)
        jump = part[np.arange(k), best][:, None] - penalty
        came[at] = np.where(part >= jump, own, best[:, None])
        np.maximum(part, jump, out=part)
        part += scores[at]
    path = np.empty(len(scores), np.int16)
    current = value.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        k = active[t]
        at = starts[:k] + t
        path[at] = current[:k]
        current[:k] = came[at, current[:k]]
    return path


def learn_languages(docs: DataFrame, text: str, lang: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(languages, log probability per trigram slot, scripts that each language uses) of labelled texts."""
    def count(batches):
        found: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, text):
            names = np.array(batch.column(1).to_pylist(), dtype=object)
            texts = np.array(batch.column(0).to_pylist(), dtype=object)
            for name in set(names):
                words = WordFeatures(list(texts[names == name]))
                counts = found.setdefault(name, np.zeros(SLOTS + BLOCK, np.int64))
                counts[:SLOTS] += np.bincount(words.slots, minlength=SLOTS)
                counts[SLOTS:SLOTS + len(SCRIPTS) + 1] += np.bincount(words.script, minlength=len(SCRIPTS) + 1)
        return found

    known = docs.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, lang)
    arrays = to_arrays(sum_over_corpus(known, count), SLOTS + BLOCK)
    languages = sorted(arrays)
    if not languages:
        return [], np.zeros((0, SLOTS)), np.zeros((0, len(SCRIPTS) + 1), bool)
    counts = np.stack([arrays[x] for x in languages]).astype(float)
    slots, scripts = counts[:, :SLOTS] + 0.5, counts[:, SLOTS:SLOTS + len(SCRIPTS) + 1]
    scripts[:, 0] = 0
    uses = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return languages, np.log(slots / slots.sum(axis=1, keepdims=True)), uses


def identify_languages(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """(id_col, lang_pred, score, spans) of every document, learned from the labelled texts of ``known``.

    score is the share of the text's letters that lie in spans of lang_pred and in a
    script that it uses.  A
    span is (lang, words).  A null text, or one without a letter, gets "und",
    score 0 and no spans; so does every text if ``known`` has no labelled text.
    Of equally strong languages the first by name wins.  Rows that repeat are
    judged alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_languages(known, text, lang))
    span = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int32())]))

    def identify(batches):
        languages, logs, uses = shared.value
        for batch in text_slices(batches, text):
            texts = batch.column(1).to_pylist()
            words = WordFeatures(texts)
            allowed = uses[:, words.script].T if languages else np.zeros((len(words.first), 0), bool)
            scores = np.stack([words.sums(x) for x in logs], axis=1) if languages else np.zeros((len(words.first), 0))
            rows = []
            if languages:
                scores -= scores.max(axis=1, keepdims=True)
                barred = ~allowed & allowed.any(axis=1, keepdims=True)
                scores[barred] = np.minimum(scores[barred], -4 * SWITCH_PENALTY)
                scores[words.letters == 0] = 0
                path = best_paths(scores, words.ends)
                claimed = words.letters * allowed[np.arange(len(path)), path]
            for value, a, b in zip(texts, words.ends, words.ends[1:]):
                if not languages or not words.letters[a:b].any():
                    rows.append(("und", 0.0, []))
                    continue
                own, letters = path[a:b], words.letters[a:b]
                share = np.bincount(own, letters, len(languages)) / letters.sum()
                known = claimed[a:b][own == share.argmax()].sum() / letters.sum()
                cuts = np.concatenate([[0], np.flatnonzero(own[1:] != own[:-1]) + 1, [b - a]])
                rows.append((languages[share.argmax()], min(float(known), 1.0),
                             [{"lang": languages[own[i]], "words": int(j - i)} for i, j in zip(cuts, cuts[1:])]))
            lang_pred, score, spans = zip(*rows)
            yield pa.record_batch([batch.column(0), pa.array(lang_pred), pa.array(score, pa.float64()), pa.array(spans, span)],
                                  ["id", "lang_pred", "score", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.col(text))
            .mapInArrow(identify, f"id {kind}, lang_pred string, score double, spans array<struct<lang:string,words:int>>")
            .withColumnRenamed("id", id_col))

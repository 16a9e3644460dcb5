"""Quality classifier trained on the votes of heuristic labellers.

Eight rules vote on every document: good, bad or no opinion.  A text that piles up
insults is bad whatever the others say.  The other votes overlap and err.  Expectation-maximisation over the counts of all vote patterns (at most
3^8, whatever the size of the corpus) estimates how each rule votes on good and on
bad documents, and with that how likely a pattern is good.  These posteriors are
the labels for a linear scorer over hashed character trigrams and text measures,
which then judges every document.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.divergence_rules import COMMON_WORDS
from sightline.llm.word_hashes import hashed_words, shingles, text_buffers, text_slices

LABELLERS = ["symbols", "capitals", "exclamations", "repeated phrases", "repeated lines", "sentence marks", "common words", "abuse"]
#: Documents the scorer learns from; about this many are drawn by a hash of their id.
SAMPLE = 6000
TRIGRAM_SLOTS = 4096
LEVELS = 8
#: Insults in English, German, French and Spanish; endings of inflected forms may follow.
INSULTS = (
    "idiot|moron|imbecile|dumbass|scum|scumbag|asshole|bastard|bitch|retard|fuck|fucking|fucker|motherfucker|shithead|dickhead|cunt|whore|slut|"
    "arschloch|vollidiot|trottel|schwachkopf|dummkopf|abschaum|wichser|hurensohn|schlampe|fotze|missgeburt|drecksau|"
    "connard|connasse|salaud|salope|encul[ée]|abruti|cr[ée]tin|imb[ée]cile|pute|putain|"
    "idiota|imb[ée]cil|gilipollas|cabr[óo]n|pendejo|escoria|puta|hijueputa|malparido")
#: Words that are insults only in company.
SLIGHTS = "stupid|loser|clown|trash|pathetic|worthless|disgusting|ordure|est[úu]pid[oa]"
_INSULT, _SLIGHT = (re.compile(rf"\b(?:{words})(?:e?s|en|e)?\b", re.IGNORECASE) for words in (INSULTS, SLIGHTS))
#: Different words that make a text abusive, insults counted twice: a text may be about a clown, or quote an insult.
PILE = 3
#: Share of abusive words from which a text is abuse; below, it may only quote or mention them.
ABUSE_SHARE = 0.01
_N = len(LABELLERS)
_EDGES = np.array([0.01, 0.05, 0.1, 0.2, 0.4, 0.7, 1.0])
_COMMON = np.unique(hashed_words(pa.array(sorted({w for ws in COMMON_WORDS.values() for w in ws})))[0])


def abusive_words(text: str) -> int:
    """Number of abusive words of a text that piles up different ones; 0 for any other."""
    insults, slights = ([w.lower() for w in pattern.findall(text)] for pattern in (_INSULT, _SLIGHT))
    return len(insults) + len(slights) if 2 * len(set(insults)) + len(set(slights)) >= PILE else 0


def text_measures(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(number of words, measures) of each text; one measure per labeller, as a share or a rate per word."""
    data, ends = text_buffers(column)
    words, word_ends = hashed_words(column)
    n = np.diff(word_ends)
    per_word = np.maximum(n, 1)

    def count(characters: str) -> np.ndarray:
        table = np.zeros(256, bool)
        table[list(characters.encode())] = True
        return np.diff(np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])[ends])

    upper = count("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    letters = np.maximum(upper + count("abcdefghijklmnopqrstuvwxyz"), 1)
    phrases, lines = np.zeros(len(n)), np.zeros(len(n))
    for i, text in enumerate(column.to_pylist()):
        if n[i] >= 20:
            own = shingles(words[word_ends[i]:word_ends[i + 1]])
            phrases[i] = 1 - len(np.unique(own)) / len(own)
            rows = [r for r in text.split("\n") if r]
            lines[i] = 1 - len(set(rows)) / max(len(rows), 1)
    common = np.diff(np.concatenate([[0], np.cumsum(np.isin(words, _COMMON))])[word_ends])
    abuse = np.zeros(len(n))
    for i in np.flatnonzero(pc.fill_null(pc.match_substring_regex(column, f"(?i){INSULTS}|{SLIGHTS}"), False)):
        abuse[i] = abusive_words(column[int(i)].as_py())
    return n, np.stack([count("#*$%&|<>") / per_word, upper / letters, count("!") / per_word, phrases, lines,
                        count(".,;:?") / per_word, common / per_word, abuse / per_word], axis=1)


def votes(n_words: np.ndarray, measures: np.ndarray) -> np.ndarray:
    """One vote per text and labeller: 2 for good, 0 for bad, 1 for no opinion."""
    symbols, capitals, shouts, phrases, lines, marks, common, abuse = measures.T
    bad = np.stack([symbols > 0.15, capitals > 0.5, shouts > 0.3, phrases > 0.15, lines > 0.3, marks > 0.8, common < 0.04, abuse >= ABUSE_SHARE], axis=1)
    good = np.stack([symbols == 0, capitals < 0.1, shouts == 0, phrases < 0.02, lines == 0,
                     (marks > 0.02) & (marks < 0.4), common > 0.12, np.zeros(len(abuse), bool)], axis=1)
    long_enough = (n_words >= 20)[:, None] | np.isin(np.arange(_N), [0, 1, 2, _N - 1])
    return np.where(bad & long_enough, 0, np.where(good & long_enough, 2, 1))


def vote_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """(probability that each pattern is good, vote rates by class and labeller) by expectation-maximisation.

    Starts from "bad if any labeller says so".  No opinion counts neither way.  Pseudo-counts of a twentieth of
    all documents hold the rates near the belief that good texts draw few bad
    votes, so a corpus without bad documents isn't torn into two classes.
    """
    total = counts.sum()
    belief = np.array([[0.30, 0.70], [0.01, 0.99]])
    strength = 0.05 * total
    one_hot = patterns[:, :, None] == np.array([0, 2])
    good = np.where((patterns == 0).any(axis=1), 0.05, 0.98)
    for _ in range(rounds):
        member = np.stack([1 - good, good]) * counts
        prior = (member.sum(axis=1) + strength * np.array([0.1, 0.9])) / (total + strength)
        rates = np.einsum("cp,plv->clv", member, one_hot) + strength * belief[:, None, :]
        rates /= rates.sum(axis=2, keepdims=True)
        logs = np.log(prior)[:, None] + np.einsum("plv,clv->cp", one_hot, np.log(rates))
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return good, rates


def _trigrams(data: np.ndarray) -> np.ndarray:
    x = data.astype(np.uint32)
    slots = (x[:-2] * np.uint32(0x9E3779B1) ^ x[1:-1] * np.uint32(0x85EBCA77) ^ x[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    return slots >> np.uint32(20)


def _levels(measures: np.ndarray) -> np.ndarray:
    return np.searchsorted(_EDGES, measures) + LEVELS * np.arange(_N) + TRIGRAM_SLOTS


def fit_scorer(texts: pa.Array, good: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a logistic scorer: trigram slots, measure levels and an intercept.

    Gradient descent with momentum on the whole sample, both classes weighing the same.
    """
    data, ends = text_buffers(texts)
    _, measures = text_measures(texts)
    x = np.zeros((len(texts), TRIGRAM_SLOTS + LEVELS * _N + 1), np.float32)
    for i, (a, b) in enumerate(zip(ends, ends[1:])):
        if b - a > 2:
            x[i, :TRIGRAM_SLOTS] = np.bincount(_trigrams(data[a:b]), minlength=TRIGRAM_SLOTS) / (b - a - 2)
    x[:, :TRIGRAM_SLOTS] *= 10
    x[np.arange(len(texts))[:, None], _levels(measures)] = 1
    x[:, -1] = 1
    y = good.astype(np.float32)
    share = np.clip(y.mean(), 0.02, 0.98)
    importance = (y / share + (1 - y) / (1 - share)) / (2 * len(y))
    w, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        speed = 0.9 * speed - 0.2 * (x.T @ (importance * (p - y)) + 1e-5 * w)
        w += speed
    return w


def score_texts(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability of good quality of each text; 0 for a null text, one without words or an abusive one."""
    data, ends = text_buffers(column)
    n, measures = text_measures(column)
    sums = np.zeros(len(data) + 1)
    if len(data) > 2:
        np.cumsum(weights[_trigrams(data)], out=sums[1:-2])
        sums[-2:] = sums[-3]
    width = np.maximum(np.diff(ends) - 2, 0)
    trigram = 10 * (sums[ends[:-1] + width] - sums[ends[:-1]]) / np.maximum(width, 1)
    logit = trigram + weights[_levels(measures)].sum(axis=1) + weights[-1]
    return np.where((n > 0) & (measures[:, -1] < ABUSE_SHARE), 1 / (1 + np.exp(-np.clip(logit, -30, 30))), 0.0)


_PLACES = 3 ** np.arange(_N)


def classify_quality(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                     threshold: float = 0.3, sample: int = SAMPLE) -> DataFrame:
    """(id_col, vote_probability, score, kept) of every document.

    vote_probability is what the labellers' votes say; score is the trained
    scorer's probability of good quality, and kept tells whether it reaches
    ``threshold``.  A null text, one without words and an
    abusive one score 0.  Rows that repeat
    are scored alike.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))

    def patterns(batches):
        for batch in text_slices(batches, "text"):
            codes, counts = np.unique(votes(*text_measures(batch.column(0))) @ _PLACES, return_counts=True)
            yield pa.record_batch([pa.array(codes.astype(np.int64)), pa.array(counts.astype(np.int64))], ["pattern", "n"])

    found = (docs.select("text").mapInArrow(patterns, "pattern long, n long")
             .groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect())
    codes = np.array([r["pattern"] for r in found], np.int64)
    counts = np.array([r["n"] for r in found], float)
    patterns_found = codes[:, None] // _PLACES % 3
    decent = patterns_found[:, -1] != 0
    posterior = np.full(3 ** _N, 0.5)
    posterior[codes[~decent]] = 0
    if decent.any():
        posterior[codes[decent]] = vote_posteriors(patterns_found[decent], counts[decent])[0]

    def learn(batches):
        texts = [t for b in batches for t in b.column(1).to_pylist() if t]
        if texts:
            column = pa.array(texts, pa.large_string())
            weights = fit_scorer(column, posterior[votes(*text_measures(column)) @ _PLACES])
            yield pa.record_batch([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    share = min(1.0, sample / max(counts.sum(), 1))
    drawn = docs.filter((F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)))
    learned = drawn.repartition(1).sortWithinPartitions("id").mapInArrow(learn, "weights binary").collect()
    weights = np.frombuffer(learned[0]["weights"], np.float32) if learned else np.zeros(TRIGRAM_SLOTS + LEVELS * _N + 1, np.float32)
    shared = spark.sparkContext.broadcast((weights, posterior))

    def score(batches):
        weights, posterior = shared.value
        for batch in text_slices(batches, "text"):
            voted = posterior[votes(*text_measures(batch.column(1))) @ _PLACES]
            yield pa.record_batch([batch.column(0), pa.array(voted), pa.array(score_texts(batch.column(1), weights))],
                                  ["id", "vote_probability", "score"])

    kind = docs.schema["id"].dataType.simpleString()
    return (docs.mapInArrow(score, f"id {kind}, vote_probability double, score double")
            .withColumn("kept", F.col("score") >= threshold).withColumnRenamed("id", id_col))

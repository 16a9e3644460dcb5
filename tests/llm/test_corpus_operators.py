"""Corpus operators against brute force, exact round trips and held-out labels.

All texts and vectors below are made up for the tests.
"""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from conftest import data_root
from sightline.llm import (cross_entropy, divergence_rules, language_spans, length_histogram, pair_index_bpe,
                           projection_forest, queries, source_mixing, token_files, weak_labels, weighted_minhash)
from sightline.session import checkpoint_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, key string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    base = prose(rng, 150)
    words = base.split(" ")
    near = [" ".join(words[:i] + ["changed"] + words[i + 1:]) for i in (20, 60, 100)]
    odd = [None, "", "   \n\t ", "one", "one", "a b c", "x " * 400, "é ü 日本 🙂 don't  stop\n\nnow", "THE END!! " * 30, "<|endoftext|> a"]
    return [base, base, *near, *odd, prose(rng, 30_000), *[prose(rng, rng.randint(1, 300)) for _ in range(40)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "de", None][i % 3], ["s1", "s2", None, "s3"][i % 4], 0, 7, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def definition() -> str:
    return queries.tokenizer_definition()


def test_near_duplicates_match_brute_force(docs, texts):
    weights = {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        if words:
            weights[i] = Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4)))
    df = Counter(s for w in weights.values() for s in w)
    idf = {s: 1 if n <= 0.05 * len(texts) else 0.5 + 0.5 * math.log(n / len(texts)) / math.log(0.05) for s, n in df.items()}
    root = list(range(len(texts)))
    for i in weights:
        for j in weights:
            if i < j:
                keys = weights[i].keys() | weights[j].keys()
                low = sum(min(weights[i][s], weights[j][s]) * idf[s] for s in keys)
                high = sum(max(weights[i][s], weights[j][s]) * idf[s] for s in keys)
                if low >= 0.8 * high:
                    a, b = sorted((root[i], root[j]))
                    root = [a if r == b else r for r in root]
    for block in (weighted_minhash.BLOCK_SHINGLES, 200):
        found = {r.doc_id: r.class_id for r in weighted_minhash.near_duplicates(docs, block_shingles=block).collect()}
        assert found == dict(enumerate(root))


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((60, 16))
    vectors = [*centres, *(centres[:10] + 0.05 * rng.standard_normal((10, 16))), *(centres[0] + 0.15 * rng.standard_normal((80, 16)))]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(900, rows[0][1], 0), (901, rows[0][1], None), (902, [0.0] * 16, 0), (903, None, 0), (904, [float("nan")] * 16, 0), (905, [None, 1.0], 1)]
    got = {r.vec_id: r for r in projection_forest.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), leaf=40).collect()}
    assert len(got) == len(rows)
    usable = {i: (np.float32(v).astype(float), label) for i, v, label in rows if i < 901}
    near = lambda a, b: a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.93
    links = {i: [j for j, (b, m) in usable.items() if j != i and m == label and near(a, b)] for i, (a, label) in usable.items()}
    assert sum(got[i].n_links == len(links[i]) for i in links) >= 0.98 * len(links)
    for i in range(901, 906):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    assert got[900].component_id == 0 and not got[900].kept


def test_mix_reaches_targets_without_exceeding_limits(docs, texts):
    rows = source_mixing.mix_sources(docs, [5, 2, 1]).collect()
    assert len(rows) == len(texts)
    sizes = Counter()
    for r in rows:
        assert r.size == len(WORD.findall(texts[r.doc_id] or "")) and r.taken <= 2 * r.size
        sizes[r.source] += r.size
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), [5, 2, 1, 5]))
    target, open_, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not full:
            target |= share
            break
        for s in full:
            target[s] = 2 * sizes[s]
            left -= target[s]
        open_ -= full
    for s in sizes:
        own = [r for r in rows if r.source == s]
        assert own[0].target == pytest.approx(target[s])
        assert abs(sum(r.taken for r in own) - target[s]) <= max(r.size for r in own)
    assert sorted(rows) == sorted(source_mixing.mix_sources(docs, [5, 2, 1]).collect())


def test_rule_counts_match_brute_force(docs, texts):
    for r in divergence_rules.quality_rules(docs).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times = Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if times[run] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_bpe_equals_the_library_and_round_trips(docs, texts, definition):
    library = Tokenizer.from_str(definition)
    rows = pair_index_bpe.bpe_decode(pair_index_bpe.bpe_encode(docs, definition), definition).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert r.decoded == text


def test_token_files_hold_all_documents_in_order(spark, docs, texts, definition):
    library = Tokenizer.from_str(definition)
    folder = f"{checkpoint_dir(spark)}/token-file-test-{os.getpid()}"
    files = token_files.write_token_files(docs, definition, folder, 2, length=64).orderBy("start").collect()
    expected = [library.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    at = 0
    for f in files:
        found = token_files.SequenceFile(f.path)
        for doc_id, start, ids in found.documents():
            assert f.start + start == sum(map(len, expected[:at])) and doc_id == at and ids.tolist() == expected[at]
            at += 1
        ids, mask = found.sequence(0)
        assert len(ids) == len(mask) == 64 and mask[0]
    assert at == len(texts)


def test_limit_totals_match_brute_force(docs, texts, definition):
    library = Tokenizer.from_str(definition)
    lengths = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    rows = length_histogram.token_totals(docs, definition).collect()
    assert {r.length for r in rows} == set(lengths)
    for r in rows:
        assert r.longer_documents == sum(n > r.length for n in lengths)
        assert r.fitting_tokens == sum(n for n in lengths if n <= r.length)
        assert r.tokens_if_cut == sum(min(n, r.length) for n in lengths)


def test_languages_of_held_out_documents(spark):
    folder = f"{data_root()}/sf0.01"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").filter("lang is not null").collect()}
    rows = [r for r in queries.document_languages(spark, folder).collect() if r.held_out and r.doc_id in truth]
    assert sum(r.lang_pred == truth[r.doc_id] for r in rows) > 0.97 * len(rows)


def test_mixed_text_is_cut_into_spans(spark):
    # Invented words of two letters sets stand for two languages.
    rng = random.Random(1)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(5))
    a, b = (lambda n: " ".join(word("abcde") for _ in range(n))), (lambda n: " ".join(word("бгджз") for _ in range(n)))
    known = spark.createDataFrame([(a(50), "x"), (b(50), "y"), (None, "x"), ("q", None)], "text string, lang string")
    docs = spark.createDataFrame([(1, f"{a(30)} {b(20)}"), (2, "12 34 !!"), (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_spans.identify_languages(docs, known).collect()}
    assert [(s["lang"], s["words"]) for s in got[1].spans] == [("x", 30), ("y", 20)] and got[1].lang_pred == "x"
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (2, 3, 4))


def test_classifier_agrees_with_labels(spark):
    folder = f"{data_root()}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic = 0")
    n = {(r.quality, r.kept): r["count"] for r in queries.document_quality(spark, folder).join(labels, "doc_id").groupBy("quality", "kept").count().collect()}
    assert n[1, True] > 0.99 * (n[1, True] + n.get((1, False), 0))
    assert n[0, False] > 0.7 * (n[0, True] + n[0, False])


def test_abusive_documents_are_dropped_however_well_written(spark):
    folder = f"{data_root()}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter("lang = 'en'").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    kept = {(r.toxic, r.kept): r["count"] for r in weak_labels.classify_quality(docs).join(docs.select("doc_id", "toxic", "quality"), "doc_id")
            .filter("quality = 1").groupBy("toxic", "kept").count().collect()}
    assert kept[1, False] > 0.9 * (kept[1, False] + kept.get((1, True), 0))
    assert kept[0, True] > 0.99 * (kept[0, True] + kept.get((0, False), 0))


def test_loss_difference_tells_the_target_apart(spark):
    rng = random.Random(2)
    good, other = [prose(rng, 20) for _ in range(5)], [prose(rng, 20) for _ in range(5)]
    frame = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = frame([*good, *other, None, ""])
    rows = {r.doc_id: r for r in cross_entropy.cross_entropy_difference(docs, frame(good * 3), frame(other * 3)).collect()}
    assert all(rows[i].difference < 0 < rows[i + 5].difference for i in range(5))
    assert rows[10].difference is None and rows[11].difference is None and len(rows) == 12


def test_rare_words_count_in_a_large_corpus(spark):
    rng = random.Random(4)
    filler = [prose(rng, 30_000)] * 100
    good, other = [" ".join(f"{side}{i}" for i in range(30)) for side in ("left", "right")]
    frame = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    target, background = frame([good] * 4 + filler), frame([other] * 4 + filler)
    for parts in (1, 5):
        rows = cross_entropy.cross_entropy_difference(frame([good, other]), target.repartition(parts), background.repartition(parts)).collect()
        found = {r.doc_id: r.difference for r in rows}
        assert found[0] < -0.05 and found[1] > 0.05


def test_empty_tables_give_no_rows(spark, docs, definition):
    none = docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert all(r.count() == 0 for r in [
        weak_labels.classify_quality(none), projection_forest.near_duplicate_vectors(vectors), source_mixing.mix_sources(none, [5, 2, 1]),
        language_spans.identify_languages(none, none), length_histogram.token_totals(none, definition),
        token_files.read_documents(token_files.write_token_files(none, definition, f"{checkpoint_dir(spark)}/no-token-files", 2)),
        pair_index_bpe.bpe_encode(none, definition), cross_entropy.cross_entropy_difference(none, none, none),
        weighted_minhash.near_duplicates(none), divergence_rules.quality_rules(none)])


def test_stages_take_odd_rows_and_keep_the_columns(spark, docs):
    left = docs.union(docs.limit(5))
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, left, "")
        assert result.count() > 0, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == docs.columns
            left = result

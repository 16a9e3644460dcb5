"""Corpus operators on texts and vectors that used to be misjudged.

All texts and vectors below are made up for the tests.
"""

import random

import numpy as np
import pyarrow as pa

import corpus_pipeline
from sightline.llm import language_spans, projection_forest, weak_labels
from sightline.llm.stored import stored


def test_linked_vectors_of_a_crowded_label_are_found(spark):
    """Isolated pairs in a label whose vectors all point one way, over many levels of splits."""
    rng = np.random.default_rng(7)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    own = unit(rng.standard_normal((3_000, 64)))
    base = unit(2 * unit(rng.standard_normal((1, 64))) + own)
    step = rng.standard_normal((150, 64))
    step -= (step * base[:150]).sum(axis=1, keepdims=True) * base[:150]
    pairs = 0.936 * base[:150] + np.sqrt(1 - 0.936 ** 2) * unit(step)
    vectors = np.concatenate([base, pairs]).astype(np.float32)
    near = unit(vectors.astype(float))
    expected = (near @ near.T >= 0.93).sum(axis=1) - 1
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    found = {r.vec_id: r for r in projection_forest.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(8), leaf=12).collect()}
    linked = np.flatnonzero(expected)
    assert len(linked) >= 300 and np.mean([found[i].n_links == expected[i] for i in linked]) >= 0.99
    assert all(found[i].n_links == 0 for i in np.flatnonzero(expected == 0))
    assert np.mean([found[3_000 + i].component_id <= i for i in range(150)]) >= 0.99


def test_only_piled_up_insults_are_abuse():
    for text in ["The clown met another clown at the circus.", "Trash collection is on Monday; the trash goes out early.", "Les ordures sont collectées le lundi.",
                 'She was called an "idiot" once.', "A moronic oxymoron, said the scumbled painter."]:
        assert weak_labels.abusive_words(text) == 0
    for text in ["You idiot, you moron.", "Espèce d'enculé, sale connard !", "stupid pathetic loser"]:
        assert weak_labels.abusive_words(text) >= 2
    _, measures = weak_labels.text_measures(pa.array(["You idiot, you moron.", None, "a clown"]))
    assert measures[:, -1].tolist() == [0.5, 0, 0]


def test_texts_without_a_known_letter(spark):
    known = spark.createDataFrame([("the cat and the dog " * 9, "en"), ("der Hund und die Katze " * 9, "de"), ("ગુજરાતી ભાષા " * 20, "gu")], "text string, lang string")
    texts = ["½ ² 12 _", "ભાષા ગુજરાતી", "한국어 문장", "𝔄𝔟", "the dog ½"]
    got = [tuple(r)[1:3] for r in language_spans.identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), known).collect()]
    assert got[0] == ("und", 0) and got[1] == ("gu", 1) and got[4] == ("en", 1)
    # Letters of a script that no known language uses are assigned, but nothing speaks for it.
    assert got[2][0] != "und" and got[2][1] == 0 and got[3][0] != "und"


def test_documents_are_kept_whatever_their_ids(spark):
    rng = random.Random(9)
    words = "the people of this town have been there for a long time and they know what is good for them".split()
    prose = lambda: " ".join(rng.choice(words) for _ in range(60)) + "."
    texts = [prose() for _ in range(40)]
    rows = [(None if i % 4 == 0 else 5 if i % 4 == 1 else i, t, "en", "s", i) for i, t in enumerate(texts)] + [(5, "bad", "en", "s", 99)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row int").repartition(3)
    docs = stored(docs, "odd-documents")
    numbered = docs.withColumn("doc_id", docs["row"].cast("long"))
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs, numbered = (stored(stage(spark, d, ""), "odd-documents") for d in (docs, numbered))
        left = sorted(r.row for r in docs.collect())
        assert left == sorted(r.row for r in numbered.collect()) and 30 < len(left) <= 40, name
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert len(left) <= len(mixed) <= 2 * len(left) and docs.columns == ["doc_id", "text", "lang", "source", "row"]

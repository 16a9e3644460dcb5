"""SentencePiece encoding and decoding against the library.

All texts below are made up for the tests.
"""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from sightline.llm import piece_backtracking, queries

PARTS = ["the", "ing", "er", " ", "  ", "\n", "\t", "▁", "é", "12", "3.5", ",", "!", "日本", "🙂", "\0", "<s>", "<0x41>", "a", "ſ", "é", "Straße"]


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=queries.piece_model())


@pytest.fixture(scope="module")
def encoder() -> piece_backtracking.PieceEncoder:
    return piece_backtracking.piece_encoder(queries.piece_model())


@pytest.mark.parametrize("cuts", [True, False])
def test_ids_equal_the_library(encoder, library, cuts, monkeypatch):
    rng = random.Random(6)
    pieces = [p.replace("▁", " ") for p in encoder.model.edges]
    texts = ["", *(" " * n + "x" * n for n in range(40)), *("".join(rng.choice("theraniso ") for _ in range(40)) for _ in range(3000))]
    texts += ["".join(rng.choice(PARTS if rng.random() < 0.5 else pieces) for _ in range(rng.randint(1, 12))) for _ in range(6000)]
    monkeypatch.setattr(encoder.model, "cuts", cuts)
    fresh = piece_backtracking.PieceEncoder(encoder.model)
    ids, ends = fresh.encode(texts)
    for text, expected, a, b in zip(texts, library.encode(texts), ends, ends[1:]):
        assert ids[a:b].tolist() == expected, text
        assert piece_backtracking.piece_texts(queries.piece_model()).decode(ids[a:b]) == library.decode(expected)


def test_a_long_text_without_spaces(encoder, library):
    text = "".join(random.Random(1).choice("abcdefgh") for _ in range(200_000))
    ids, _ = encoder.encode([text])
    assert ids.tolist() == library.encode(text)


def test_bytes_that_are_no_text(encoder, library):
    rng = random.Random(2)
    for _ in range(500):
        ids = [rng.randrange(3, 259) for _ in range(rng.randint(1, 6))] + [rng.randrange(259, 32000)]
        # The library reads overlong and surrogate forms in its own way, so only bytes above the lead bytes are mixed in.
        ids = [i for i in ids if i < 3 + 0x80 or i >= 3 + 0xF8]
        assert piece_backtracking.piece_texts(queries.piece_model()).decode(np.array(ids)) == library.decode(ids)


def test_documents(spark, library):
    texts = [None, "", " ", "one", "one", "A  b\n\nc ", "word " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    model = queries.piece_model()
    rows = piece_backtracking.piece_decode(piece_backtracking.piece_encode(docs, model), model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == library.encode(texts[r.doc_id] or "") and r.decoded == library.decode(r.ids)
    assert piece_backtracking.piece_digests(docs.limit(0), model).count() == 0

"""Ids against the library's own, on whole texts."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.test_documents import odd_texts
from transitlab.llm import subwords

PARTS = ["a", "th", "ing", " ", "  ", "▁", "\n", "\t", "é", "首都", "😀", "\x00", "<s>", "<unk>", "<0x0A>", " ", "1", ".", "‍", "\r\n", "ﬁ"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_those_of_whole_texts(make, model_file):
    rng = random.Random(6)
    texts = odd_texts() + ["".join(rng.choice(PARTS) for _ in range(rng.randrange(25))) for _ in range(3000)] + ["x" * 50_000, " " * 3000]
    docs = make([(i, t) for i, t in enumerate(texts)] + [(None, "no id")])
    docs = subwords.decode_ids(subwords.encode_texts(docs, model_file, decoded_col="decoded"), model_file, text_col="again")
    model = SentencePieceProcessor(model_file=model_file)
    for r in docs.collect():
        ids = model.encode(r.text or "")
        assert r.ids == ids and r.decoded == r.again == model.decode(ids)
    assert subwords.encode_texts(make([]), model_file).count() == 0


def test_a_full_table_starts_anew(model_file, monkeypatch):
    monkeypatch.setattr(subwords, "TABLE_BYTES", 2000)
    model = SentencePieceProcessor(model_file=model_file)
    table = subwords.WordTable(model)
    for i in range(60):
        for text in (f"some words {i} ", "and some more", None):
            assert table.encode(text) == model.encode(text or "")
        assert len(table) < 20

"""Piece encoding: ids equal the library's own, in parts as in whole texts, and exact round trips."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from cardrisk.llm import pieces

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
# Texts made up for the test.
TEXTS = ["", " ", "a", "  two  spaces ", "line\n\tnext\r\n", "▁ literal ▁▁x", "日本語のテキスト", "\U0001f600\x00é", "if (a) {\r\n  b();\r\n}"]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Pieces(FILE)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=FILE)


def test_ids_are_the_librarys_own(spark, library):
    plain = [t for t in TEXTS if "▁" not in t] + ["and", "the station and  things in it ", "<s> x</s>", "a\x00 b"]
    texts = [*plain, "word and  more é\n" * 9000, "x" * 70_000, "日本" * 40_000 + " end"]
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts += [r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").select("text").limit(300).collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.token_ids for r in pieces.encoded(docs, FILE).collect()}
    assert [got[i] for i in range(len(texts))] == library.encode(texts)


def test_parts_give_the_ids_of_the_whole_text(vocabulary, library, monkeypatch):
    rng = random.Random(3)
    text = "".join(rng.choice(["ing", "ation", "the", " ", "  ", "é", "\n", ", ", "x", "日"]) for _ in range(900))
    for text in [text, text.replace(" ", "")]:
        for size in (1, 40, 173, 1000):
            monkeypatch.setattr(pieces, "CHUNK", size)
            parts = vocabulary.parts(text)
            assert "".join(parts) == " " + text and len(parts) > 1
            assert np.concatenate([vocabulary.part(p) for p in parts]).tolist() == library.encode(text)


def test_the_mark_for_spaces_is_written_as_bytes(vocabulary, library):
    mark = [vocabulary.bytes[b] for b in "▁".encode()]
    assert vocabulary.encode(["one▁ two"])[0].tolist() == library.encode("one") + mark + library.encode("two")


def test_round_trip(spark):
    texts = [*TEXTS, None, "word and  more▁ é\n" * 9000, "x" * 70_000, "日本" * 40_000 + " end"]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    docs = docs.unionAll(docs.filter("doc_id in (3, 11)"))
    rows = pieces.decoded(pieces.encoded(docs, FILE), FILE).collect()
    assert len(rows) == len(texts) + 2
    assert all(r.decoded == (r.text or "") for r in rows)
    assert pieces.encoded(docs.limit(0), FILE).count() == 0

"""Token files: ids equal the tokenizer's own, and every array and file comes back as it was."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardrisk.llm import huffman, token_files
from cardrisk.llm.storage import shared_folder
from cardrisk.llm.tokens import WordEncoder

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
# Texts made up for the test.
TEXTS = ["", "  ", "a  b", "a   b", "a \n b", "a\n \nb", " a", "a ", "\n\n x\n\n  y", "it's , it's.", "a,b. c., .. ,", "é. ü,\x1c b"]
TEXTS += ["<|endoftext|> x", "a <|endoftext|> b c<|endoftext|>", "a　 b 　 c", "1. a1. ٣. x٣,", "日本語 のテキスト。", "word " * 30_000, "x" * 20_000]


def test_ids_are_the_tokenizers_own():
    encoder = WordEncoder(FILE)
    for texts in (TEXTS, TEXTS[::-1], []):
        want = [e.ids for e in Tokenizer.from_file(FILE).encode_batch(texts, add_special_tokens=False)]
        assert [np.frombuffer(i, np.uint32).tolist() for i in encoder.encode(texts)] == want


@pytest.mark.parametrize("size,symbols", [(0, 1), (1, 1), (3, 2), (5000, 3), (300_000, 50_000)])
def test_codes_come_back(size, symbols):
    ids = np.minimum(np.random.default_rng(size).zipf(1.3, size) - 1, symbols - 1)
    lengths = huffman.code_lengths(np.bincount(ids, minlength=symbols))
    assert lengths.max(initial=0) <= 16 and sum(2.0 ** -int(n) for n in lengths if n) <= 1
    bits, checkpoints = huffman.encode(ids, lengths, huffman.codes(lengths))
    assert huffman.decode(bits, checkpoints, size, lengths).tolist() == ids.tolist()


def test_code_lengths_are_the_best_within_the_limit():
    assert huffman.code_lengths(np.array([1, 0, 1, 2, 4, 8])).tolist() == [4, 0, 4, 3, 2, 1]
    counts = np.array([2**i for i in range(20)])  # without a limit, the longest code would have 19 bits
    lengths = huffman.code_lengths(counts)
    assert lengths.max() == 16 and sum(2.0 ** -int(n) for n in lengths) == 1


def test_files_come_back_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 50)
    rows = [(len(TEXTS) - i, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (3, None), (-5, "below")]
    path = shared_folder(spark, "tokens-test")
    token_files.write_tokens(spark.createDataFrame(rows, "doc_id int, text string").repartition(4), path, FILE, per_file=2)
    got = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: (r.start, r.n_tokens))
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: -(10**9) if i is None else i)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    own = Tokenizer.from_file(FILE)
    want = sorted((i or 0, own.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in rows)
    assert sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want


def test_empty_table(spark):
    path = shared_folder(spark, "tokens-test")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, FILE)
    assert token_files.read_tokens(spark, path).count() == 0

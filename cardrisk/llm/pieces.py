"""Encode texts into the ids that a SentencePiece vocabulary gives them, and decode them.

The pieces are the library's own: it applies the vocabulary's merges in their order.
No piece goes on over the start of a word, so most of a text is looked up word by
word, and the library only has to see a word the first time. A giant document is cut
where no piece holds the characters on both sides. No merge crosses such a place, so
each part can be encoded by itself, in any task.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for a space in pieces; the character itself is encoded by its bytes.
SPACE = "▁"
#: Stands for that character where spaces are marked: no valid text holds it.
_LITERAL = "\udc81"
#: A character that no piece holds.
_GUARD = "\x00"
#: Characters from which a document counts as a giant, and about as many in each of its parts.
CHUNK = 1 << 15
#: Words whose ids a process keeps, besides those of the texts at hand.
KEPT_WORDS = 200_000


class Pieces:
    """A vocabulary with its scores, read from a SentencePiece model file with byte pieces."""

    def __init__(self, file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=file)
        self.known: dict[str, tuple[float, tuple[int, ...]]] = {}
        self.bytes, self.text = [0] * 256, []
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:-1], 16)
                self.bytes[value] = i
                self.text.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i):
                self.text.append(b"")
            else:
                self.known[piece] = (model.get_score(i), (i,))
                self.text.append(piece.replace(SPACE, " ").encode())
        if any(SPACE in piece.lstrip(SPACE) for piece in self.known):
            raise ValueError("pieces that go on over the start of a word are not supported")
        if any(_GUARD in piece for piece in self.known):
            raise ValueError("pieces that hold a null character are not supported")
        self.model, self.before = model, len(model.encode(_GUARD))
        self.longest = max(map(len, self.known))
        self.inside = {p[i : i + 2].replace(SPACE, " ") for p in self.known for i in range(len(p) - 1)}
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts that are no giants."""
        # Pieces may join spaces next to each other.
        loose = lambda t: "  " in t or SPACE in t or t[:1] == " " or t[-1:] == " "
        split = [None if loose(t) else t.split(" ") for t in texts]
        words = self.words
        if len(words) > KEPT_WORDS:
            words.clear()
        new = list(set().union(*filter(None, split)).difference(words))
        words.update(zip(new, (array("i", ids).tobytes() for ids in self.model.encode(new, num_threads=1))))
        found = [
            self.part(" " * bool(t) + t) if own is None else np.frombuffer(b"".join(map(words.__getitem__, own)), np.int32)
            for t, own in zip(texts, split)
        ]
        for word in new:
            if len(word) >= 64:
                del words[word]
        return found

    def part(self, part: str) -> np.ndarray:
        """Ids of a part of a text, without a space put before it.

        The library takes the mark for spaces in a text for a space. Here it is written as
        bytes, so that it comes back.
        """
        ids: list[int] = []
        for i, own in enumerate(part.split(SPACE)):
            if i:
                ids += (self.bytes[b] for b in SPACE.encode())
            ids += self.model.encode(_GUARD + own)[self.before :]
        return np.array(ids, np.int32)

    def parts(self, text: str) -> list[str]:
        """A text, with a space put before it, in parts whose ids make up those of the text."""
        text, found, start = " " + text, [], 0
        while start < len(text):
            end = start + CHUNK
            while end < len(text) and text[end - 1 : end + 1] in self.inside:
                end += 1
            found.append(text[start:end])
            start = end
        return found

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def loaded(file: str) -> Pieces:
    """The vocabulary, once for each process."""
    return Pieces(file)


def encoded(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) to ``docs``, in place of a column of this name.

    The ids are those of ``SentencePieceProcessor.encode``, but for the character "▁":
    its bytes are encoded, so :func:`decoded` gives every text back exactly. A null text
    is encoded as an empty one. Rows keep their other columns, repeated rows included.
    """
    value = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    docs = docs.drop("token_ids")

    @F.pandas_udf("array<int>")
    def whole(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in _parts(batches):
            yield pd.Series(loaded(model).encode(texts.tolist()), dtype=object)

    short = docs.filter(F.length(value) <= CHUNK).withColumn("token_ids", whole(value))
    giants = docs.filter(F.length(value) > CHUNK)

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        return pd.Series([loaded(model).parts(t) for t in texts], dtype=object)

    @F.pandas_udf("array<int>")
    def within(parts: pd.Series) -> pd.Series:
        return pd.Series([loaded(model).part(p) for p in parts], dtype=object)

    # Equal texts have equal ids, so giants are told apart by their digest.
    key = F.sha2(value.cast("binary"), 256)
    ids = (
        giants.select(key.alias("_key"), value.alias("text"))
        .dropDuplicates(["_key"])
        .select("_key", F.posexplode(cut("text")).alias("k", "part"))
        .repartition("_key", "k")
        .select("_key", F.struct("k", within("part").alias("ids")).alias("part"))
        .groupBy("_key")
        .agg(F.flatten(F.sort_array(F.collect_list("part"))["ids"]).alias("token_ids"))
    )
    return short.unionByName(giants.join(ids, key == F.col("_key")).drop("_key"))


def _parts(batches: Iterator[pd.Series], rows: int = 500) -> Iterator[pd.Series]:
    """The same values in smaller parts, so that results don't pile up in memory."""
    return (batch[i : i + rows] for batch in batches for i in range(0, len(batch), rows))


def decoded(docs: DataFrame, model: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add the text of the ids as column ``to``; null ids give a null."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in _parts(batches):
            yield pd.Series([None if r is None else loaded(model).decode(r.tolist()) for r in rows], dtype=object)

    return docs.withColumn(to, texts(F.col(f"`{ids}`")))

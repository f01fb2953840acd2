"""Encode texts with a byte-level BPE tokenizer at the speed of a table look-up."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

#: Words whose ids a process keeps, about 150 bytes each.
KEPT_WORDS = 1_500_000
#: White space around a space: there the tokenizer may join what lies on both sides.
_LOOSE = re.compile(r" (?<=\s )(?:\s|\Z)")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes
    stand for themselves, the others take the code points from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder(dict):
    """Ids of whole texts, the same as the tokenizer's own, from the ids of their words.

    A byte-level BPE tokenizer first cuts a text before each space that begins a word
    and never merges across such a cut. So a text's ids are those of its words, each
    with its space, and the tokenizer only has to see a word the first time. Texts with
    runs of white space around a space go through the tokenizer whole, and so do texts
    that hold a token added to the vocabulary, such as an end mark: it is cut out first.
    """

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(file)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        self.marks = dict(zip(".,", self._encode([".", ","])))

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __missing__(self, word: str) -> bytes:
        """Ids of a space and the word. Letters alone are never cut: the tokenizer's model takes them at once."""
        if word.isalpha():
            mapped = " " + word if word.isascii() else (" " + word).encode().decode("latin-1")
            found = array("I", [t.id for t in self.tokenizer.model.tokenize(mapped.translate(self.letters))]).tobytes()
        elif word[-1:] in self.marks and word[:-1].isalpha():  # letters and a mark after them are tokens apart
            found = self[word[:-1]] + self.marks[word[-1]]
        else:
            (found,) = self._encode([" " + word])
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = found
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as unsigned 32-bit integers in the machine's byte order."""
        split = [[t] if _LOOSE.search(t) or any(a in t for a in self.added) else t.split(" ") for t in texts]
        first = self._encode([words[0] for words in split])
        return [f + b"".join(map(self.__getitem__, words[1:])) for f, words in zip(first, split)]


@lru_cache(maxsize=1)
def loaded(file: str) -> WordEncoder:
    """The encoder and the words it has seen, once for each process."""
    return WordEncoder(file)

"""Byte-level tokenizer files of the ``tokenizers`` library, applied to whole columns of texts.

Such a tokenizer never merges across the space between two words, so a text's
ids are its words' ids in a row.  Each different word is encoded once and its
ids are kept, which is several times faster than encoding every text whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

# Before a space between two characters that no definition of white space includes: what stands before it can't
# change the ids of what follows.
CUT = re.compile(r"(?<=[^\s\u180e])(?= [^\s\u180e])")
# Words whose ids a Python worker keeps; then it starts anew.
KEPT_WORDS = 800_000
LONGEST_KEPT = 40


def vocabulary_file(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class ByteVocabulary:
    """One tokenizer file; ``marks_as_text`` reads its special tokens' names inside texts as plain text."""

    def __init__(self, definition: str, marks_as_text: bool = False):
        from tokenizers import Tokenizer

        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = marks_as_text
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.line_end = np.array(self.tokenizer.encode("\n", add_special_tokens=False).ids, self.dtype)
        # Ids by word: as it stands, and with a space before it.
        self.plain: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, self.dtype) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str], before: str, into: dict[str, bytes]) -> None:
        """Add the ids of ``words`` that hold no white space, each with the text ``before`` it."""
        for start in range(0, len(words), 2048):
            # A line end between two words is a token of its own, so one text can hold them all.
            part = words[start:start + 2048]
            found, = self.ids(["\n".join([before + word for word in part])])
            ends = np.append(np.flatnonzero(found == self.line_end[0]), len(found)).tolist()
            data, width, at = found.tobytes(), self.dtype.itemsize, 0
            for word, end in zip(part, ends, strict=True):
                into[word] = data[at * width:end * width]
                at = end + 1

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as the bytes of an array of ``dtype``."""
        if len(self.plain) + len(self.spaced) > KEPT_WORDS:
            self.plain, self.spaced = {}, {}
        out: list[bytes | None] = [None] * len(texts)
        lines = {}
        for i, text in enumerate(texts):
            words = [line.split(" ") for line in text.split("\n")]
            if words == [line.split() for line in text.split("\n")] and "\u180e" not in text:
                lines[i] = words
        first = {line[0] for words in lines.values() for line in words}
        other = set().union(*[line[1:] for words in lines.values() for line in words])
        new = [(self.plain, "", list(first - self.plain.keys())), (self.spaced, " ", list(other - self.spaced.keys()))]
        for known, before, words in new:
            self.learn(words, before, known)
        end = self.line_end.tobytes()
        for i, words in lines.items():
            out[i] = end.join([self.plain[line[0]] + b"".join(map(self.spaced.__getitem__, line[1:])) for line in words])
        for known, _, words in new:
            for word in words:
                if len(word) > LONGEST_KEPT:
                    del known[word]
        # Texts with other white space: words with all that stands before them.
        rest = {i: CUT.split(text) for i, text in enumerate(texts) if out[i] is None}
        words = list(set().union(*rest.values()))
        found = {}
        for start in range(0, len(words), 2048):
            part = words[start:start + 2048]
            found.update(zip(part, (own.tobytes() for own in self.ids(part))))
        for i, own in rest.items():
            out[i] = b"".join(map(found.__getitem__, own))
        return out


@lru_cache(maxsize=4)
def vocabulary(definition: str, marks_as_text: bool = False) -> ByteVocabulary:
    """The vocabulary of this Python worker, with the words that earlier tasks met."""
    return ByteVocabulary(definition, marks_as_text)

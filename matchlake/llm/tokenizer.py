"""Token ids of whole texts by a byte-level BPE definition of the tokenizers library."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# A space between two characters that aren't white space always begins a new word for a
# byte-level pre-tokenizer, so a text may be cut there and its parts encoded apart.
WORD_CUT = re.compile(r"(?<!\s) (?=\S)")


def definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's JSON definition, read where the job starts and sent to its tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
MARKS, LAST_LETTER = ",.", "\u0530"      # letters up to Cyrillic are the same in every Unicode version


class TextEncoder:
    """Encodes texts and remembers the ids of the words it has seen.

    Most words of a text have occurred before, and looking them up is far cheaper than merging
    their bytes again.  The memory holds at most `most_words` words and then starts afresh.
    """

    def __init__(self, json: str, most_words: int = 1 << 20):
        self.tokenizer = Tokenizer.from_str(json)
        self.tokenizer.encode_special_tokens = True     # their strings are ordinary text here
        self.most_words = most_words
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: set[str]) -> None:
        """Remember words; a full stop or comma after a letter is a token of its own."""
        marked = {word for word in new if word[-1] in MARKS and "A" <= word[-2:-1] < LAST_LETTER
                  and word[-2].isalpha()}
        words = list((new - marked) | ({word[:-1] for word in marked} - self.known.keys()))
        self.known.update(zip(words, self._ids([" " + word for word in words])))
        marks = dict(zip(MARKS, self._ids(list(MARKS))))
        self.known.update((word, self.known[word[:-1]] + marks[word[-1]]) for word in marked)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        cut = [text.split(" ") for text in texts]
        new = set().union(*(parts[1:] for parts in cut)) - self.known.keys()
        unsafe = {word for word in new if not word or word[0].isspace()}
        if unsafe:      # runs of white space: cut only where that can't change the words
            for k, parts in enumerate(cut):
                if not unsafe.isdisjoint(parts[1:]):
                    cut[k] = WORD_CUT.split(texts[k])
            new = set().union(*(parts[1:] for parts in cut)) - self.known.keys()
        if len(self.known) + len(new) > self.most_words:
            self.known.clear()
            new = set().union(*(parts[1:] for parts in cut))
        self._learn(new)
        first = self._ids([parts[0] for parts in cut])
        find = self.known.__getitem__
        return [start + b"".join(map(find, parts[1:])) for start, parts in zip(first, cut)]


@lru_cache(maxsize=2)
def encoder(json: str) -> TextEncoder:
    """One encoder per Python worker, so its memory lasts over tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(json)

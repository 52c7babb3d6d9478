"""Token ids of whole texts from a public tokenizer file, without encoding a word twice.

No token of the supported tokenizers holds white space that follows a visible character,
so a text may be cut there, and likewise between a letter or digit and the punctuation
after it.  The ids of the parts, joined, are the ids of the text; parts seen before in
the same process are looked up.
"""

from __future__ import annotations

import os
import re
from operator import add

import numpy as np

# Unicode's White_Space characters, which the tokenizers' own patterns split at.
_SPACE = "\t-\r \x85\xa0  -     　"
#: White space with the visible run after it; white space at the end of a text alone.
PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

#: Words kept per process; beyond that the table is started anew (about 200 MB).
KEPT_WORDS = 1_000_000

_PUNCTUATION = ".,!?;:*#$%&|"
# A space that isn't followed by a visible character: such texts are cut by PIECE.
_LOOSE_SPACE = re.compile(f" (?:[{_SPACE}]|$)")
# The last line break before a visible character is a token or dropped, whatever stands before it.
_LINE_START = re.compile(f"\n(?=[^{_SPACE}])")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; ``folder`` defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encodes texts with the definition of a ``tokenizers`` file, special tokens off."""

    _made: dict[int, TextEncoder] = {}

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.words: dict[str, bytes] = {}  # by the word after a space
        self.parts: dict[str, bytes] = {}

    @classmethod
    def of(cls, definition: str) -> TextEncoder:
        """The process's encoder for this definition."""
        key = hash(definition)
        if key not in cls._made:
            cls._made[key] = cls(definition)
        return cls._made[key]

    def _encode(self, parts: list[str]) -> list[bytes]:
        """The ids of each part by itself, in one call of the library."""
        found = self.tokenizer.encode(parts, is_pretokenized=True, add_special_tokens=False)
        data = np.array(found.ids, dtype="<u4").tobytes()
        owner = np.array(found.word_ids, dtype=np.int64)
        ends = (4 * np.searchsorted(owner, np.arange(len(parts)), side="right")).tolist()
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def _learn(self, words: list[str]) -> None:
        """Encode words that follow a space or begin with a line break, stem and closing punctuation apart."""
        stems, ends = [], []
        for word in words:
            stem = word.rstrip(_PUNCTUATION)
            if not stem[-1:].isalnum():
                stem = word
            stems.append(stem if stem[:1] == "\n" else " " + stem)
            ends.append(word[len(stem):])
        if len(self.parts) + 2 * len(words) > KEPT_WORDS:
            self.parts.clear()
        parts = self.parts
        new = list(set(stems).union(ends).difference(parts))
        if new:
            parts.update(zip(new, self._encode(new), strict=True))
        look_up = parts.__getitem__
        self.words.update(zip(words, map(add, map(look_up, stems), map(look_up, ends)), strict=True))

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        loose = [text is None or _LOOSE_SPACE.search(text) is not None for text in texts]
        split = [[] if odd else _LINE_START.sub(" \n", text).split(" ") for text, odd in zip(texts, loose, strict=True)]
        starts = [PIECE.findall(text or "") if odd else words[:1]
                  for text, words, odd in zip(texts, split, loose, strict=True)]
        split = [words[1:] for words in split]
        new = list(set().union(*split).difference(self.words))
        if len(self.words) + len(new) > KEPT_WORDS:
            self.words.clear()
            new = list(set().union(*split))
        self._learn(new)
        first = list(set().union(*starts))
        heads = dict(zip(first, self._encode(first), strict=True)) if first else {}
        return [b"".join(map(heads.__getitem__, start)) + b"".join(map(self.words.__getitem__, words))
                for start, words in zip(starts, split, strict=True)]

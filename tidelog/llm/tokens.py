"""Byte-level BPE ids of whole texts, with repeated words encoded once."""

from __future__ import annotations

import os
import re
import sys
from types import ModuleType

import numpy as np
from tokenizers import Tokenizer

#: Memory for new words and their ids; as much again is kept for older ones.
MAX_CACHED_BYTES = 125_000_000
#: What a word takes besides its characters and ids.
WORD_BYTES = 180
#: Longer words, such as whole lines of languages written without spaces, are not kept.
MAX_WORD_LENGTH = 200
#: A single space or line feed between two other characters: no byte-level token spans this place.
_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts as the `tokenizers` library does, without special tokens.

    Only for byte-level BPE files without a normalizer.  Such a tokenizer never
    joins characters across a single space or line feed between words.  So each
    distinct word, with the character before it, is encoded once, and the
    results are strung together.  A text's new words are encoded in one call.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.normalizer is not None:
            raise ValueError(f"{path} normalises texts; words can't be encoded one by one")
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0  # bytes taken by `known`
        self.line_feed = self._ids("\n")

    def _ids(self, text: str) -> bytes:
        (encoded,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode words that have no white space at their end and no line feed but at their start."""
        after_space = [word for word in words if word[0] != "\n"]
        after_line = [word for word in words if word[0] == "\n"]
        # The line feeds show where each word's ids begin.
        text = "".join(["\n " + word for word in after_space] + after_line + ["\n"])
        data = self._ids(text)
        size = len(self.line_feed)
        begins = (4 * np.flatnonzero(np.frombuffer(data, "<u4") == np.frombuffer(self.line_feed, "<u4"))).tolist()
        for number, word in enumerate(after_space + after_line):
            skipped = size if number < len(after_space) else 0
            self.known[word] = data[begins[number] + skipped : begins[number + 1]]
        self.held += sys.getsizeof(text) + len(data) + WORD_BYTES * len(words)

    def encode(self, text: str | None) -> bytes:
        """Ids of one text as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if text[0].isspace():
            first, *rest = _CUT.split(text, maxsplit=1)
            return self._ids(first) + (self._after_words(rest[0]) if rest else b"")
        return self._after_words("\n" + text)[len(self.line_feed) :]

    def _after_words(self, text: str) -> bytes:
        """Ids of a text that starts with one space or line feed, then a word, and may follow another word."""
        # A word's key starts with a line feed if one comes before it; a space is left out.
        words = text.replace("\n", " \n").split(" ")
        del words[0]
        if self.held >= MAX_CACHED_BYTES:
            self.known, self.older, self.held = {}, self.known, 0
        new = set(words).difference(self.known)
        again = [word for word in new if word in self.older]
        self.known.update((word, self.older[word]) for word in again)
        self.held += sum(map(len, again)) + WORD_BYTES * len(again)
        new.difference_update(again)
        if any(
            not (bare := word.removeprefix("\n")) or len(bare) > MAX_WORD_LENGTH or bare[0].isspace() or bare[-1].isspace() for word in new
        ):
            return self._around_spaces(text)
        if new:
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))

    def _around_spaces(self, text: str) -> bytes:
        """The same for a text with runs of white space, which are encoded with the words around them, or with very long words."""
        pieces = [piece.removeprefix(" ") for piece in _CUT.split(text) if piece]
        runs = {piece for piece in pieces if "\n" in piece[1:] or piece[-1].isspace() or len(piece) > MAX_WORD_LENGTH}
        self._learn(set(pieces).difference(self.known, runs))
        return b"".join(
            [self._ids(piece if piece[0] == "\n" else " " + piece) if piece in runs else self.known[piece] for piece in pieces]
        )


def shared_encoder(path: str) -> TextEncoder:
    """This process's encoder for `path`, with the words that earlier tasks have encoded.

    Python workers outlive tasks, but this package's functions are shipped anew
    with each one.  So the encoders are kept in a module of their own, which stays.
    """
    kept = vars(sys.modules.setdefault("shared_text_encoders", ModuleType("shared_text_encoders")))
    if path not in kept:
        kept[path] = TextEncoder(path)
    return kept[path]

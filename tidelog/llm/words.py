"""Vectorised word hashing shared by the text operators.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  A block of texts is hashed in a few array
passes over its bytes instead of one call per word.  The passes take one piece
of the bytes after another, so a very long text needs little more memory than
itself and its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 1 << 20
PIECE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C55)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that close values end up far apart."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base)
    powers[0] = 1
    return np.multiply.accumulate(powers, out=powers)


SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = {lower: _byte_codes(lower) for lower in (False, True)}


@dataclass
class TextBlock:
    """Some texts as bytes, with a hash for each word."""

    raw: np.ndarray  # bytes of all texts, one line feed after each
    starts: np.ndarray  # where each text begins in `raw`
    hashes: np.ndarray  # one per word
    owner: np.ndarray  # index of the text that holds the word
    begin: np.ndarray  # first byte of each word
    end: np.ndarray  # one past its last byte
    lower: bool  # whether A-Z count as a-z

    def slices(self, begin: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
        """For each array of `ends`, hashes of the byte ranges [begin, end).  All arrays must ascend."""
        size = min(PIECE_BYTES, len(self.raw) + 1)
        powers, inverses, codes = _powers(_BASE, size), _powers(_BASE_INVERSE, size), _CODES[self.lower]
        places = [begin, *ends]
        sums, factors = [np.empty(len(begin), np.uint64) for _ in places], np.empty(len(begin), np.uint64)
        total, power, inverse = 0, 1, 1  # the sum of all bytes before this piece, and the powers at its start
        for first in range(0, len(self.raw) + 1, size):
            piece = self.raw[first : first + size]
            running = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(codes[piece] * powers[: len(piece)], out=running[1:])
            running = running * np.uint64(power) + np.uint64(total)
            for place, found in zip(places, sums, strict=True):
                inside = slice(*np.searchsorted(place, (first, first + size)))
                found[inside] = running[place[inside] - first]
            inside = slice(*np.searchsorted(begin, (first, first + size)))
            factors[inside] = inverses[begin[inside] - first] * np.uint64(inverse)
            total = int(running[-1])
            power, inverse = power * pow(int(_BASE), size, 1 << 64) & _MASK, inverse * pow(int(_BASE_INVERSE), size, 1 << 64) & _MASK
        return [mix((found - sums[0]) * factors) for found in sums[1:]]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all `size`-word windows inside one text, and their first words' indices."""
        count = len(self.hashes) - size + 1
        if count <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        first = np.flatnonzero(self.owner[:count] == self.owner[size - 1 :])
        value = self.hashes[first]
        for k in range(1, size):
            value = mix(value * _BASE + self.hashes[first + k])
        return value, first


def hash_words(texts: list[str], lower: bool = False) -> TextBlock:
    """Hash every word of `texts`; `lower` treats A-Z as a-z."""
    parts = [text.encode("utf-8", "surrogatepass") for text in texts]
    raw = np.frombuffer(b"\n".join([*parts, b""]), dtype=np.uint8)
    lengths = np.fromiter((len(part) + 1 for part in parts), np.int64, len(parts))
    starts = np.cumsum(lengths) - lengths
    inside = ~SPACE[raw]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    begin, end = edges[0::2], edges[1::2]
    owner = np.searchsorted(starts, begin, side="right") - 1
    block = TextBlock(raw, starts, np.empty(0, np.uint64), owner, begin, end, lower)
    (block.hashes,) = block.slices(begin, end)
    return block


def blocks(texts: list[str | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[str]]]:
    """Cut a list of texts into runs of about `limit` characters; null becomes the empty text.

    Yields the position of the first text and the texts.  A longer text forms a run of its own.
    """
    first, size, run = 0, 0, []
    for position, text in enumerate(texts):
        text = text or ""
        if run and size + len(text) > limit:
            yield first, run
            first, size, run = position, 0, []
        run.append(text)
        size += len(text)
    if run:
        yield first, run

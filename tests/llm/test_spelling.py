"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from tidelog.llm import spelling

SCHEMA = "doc_id long, text string"


def _one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[k + (len(short) == len(long)) :] == long[k + 1 :]


def _plain(rows, min_length, min_count, one_in):
    """The same result word by word and pair by pair."""
    counts = Counter()
    for doc_id, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in word)
            code = zlib.crc32(f"{doc_id}:{word}".encode())
            if one_in and doc_id is not None and code % one_in == 0:
                gap = code % len(word)
                word = word[:gap] + word[gap + 1 :]
            counts[word] += 1
    words = {word: n for word, n in counts.items() if len(word) >= min_length and n >= min_count}
    near = {word: [other for other in words if _one_edit(word, other)] for word in words}
    form = {}
    for word, n in words.items():
        best = min(near[word], key=lambda other: (-words[other], other), default=None)
        form[word] = best if best and words[best] >= 2 * n else None

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {(word, form[word], root(word), n, len(near[word]), words.get(form[word])) for word, n in words.items()}


def _found(spark, rows, **options):
    got = spelling.spelling_variants(spark.createDataFrame(rows, SCHEMA), **options).collect()
    assert len(set(got)) == len(got)
    return {tuple(row) for row in got}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abé") for _ in range(rng.randint(1, 7))) for _ in range(150)]
    rows = [(k, " ".join(rng.choices(vocabulary, k=60)).replace("ab", "Ab")) for k in range(40)]
    rows += [(None, "abba abba"), (50, None), (51, ""), (51, "1-2 世界 ퟿"), rows[0], (52, "x" * 3000 + "y" + " x" * 3)]
    for one_in in (0, 5):
        assert _found(spark, rows, min_length=1, min_count=2, misspell_one_in=one_in) == _plain(rows, 1, 2, one_in)
    assert _found(spark, rows) == _plain(rows, 5, 3, 97)


def test_forms_lead_to_their_root(spark):
    text = " ".join(["letters"] * 30 + ["leters"] * 12 + ["leter"] * 4 + ["litters"] * 16)
    got = {row[0]: row[1:3] for row in _found(spark, [(1, text)], misspell_one_in=0)}
    assert got["leter"] == ("leters", "letters") and got["litters"] == (None, "litters")


def test_no_words(spark):
    assert _found(spark, []) == set() == _found(spark, [(1, None), (2, "short")])

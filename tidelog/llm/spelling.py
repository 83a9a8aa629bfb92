"""Group spelling variants: words that one inserted, deleted or replaced letter turns into each other.

All words form a trie, kept as a table of edges: node, label, child.  A search
state is a word, the position reached in it, a node, and the edits made so far.
Level by level, a join with the edges moves all states of all words on; those
that end on another word after one edit are neighbours.

The trie holds each word forwards and backwards.  One edit leaves at least one
half of a word as it is, so each search starts below the first half, where few
branches are left.  Edges run from branch to branch, so that the number of
levels depends on branches and not on the length of words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.words import blocks
from tidelog.workspace import run_folder

MIN_LENGTH, MIN_COUNT = 5, 3
#: A form must be at least so many times as frequent as its variant.
FORM_RATIO = 2
#: One of so many spellings in a text loses a letter, which plants variants of known origin; 0 for none.
MISSPELL_ONE_IN = 97
#: Characters that are counted together, and distinct words that a task holds before it passes counts on.
BLOCK_CHARACTERS, MAX_COUNTED = 1 << 22, 400_000

# Letters as single ASCII bytes, so that Arrow can split and count them: a to z
# stand for themselves and A to Z, the 64 bytes from "!" on for the letters
# U+00C0 to U+00FF, and a space for everything else.
_CODES = bytes(range(33, 97))
_TO_CODES = bytes(k if 97 <= k <= 122 else k + 32 if 65 <= k <= 90 else _CODES[k - 192] if k >= 192 else 32 for k in range(256))
_TO_LETTERS = bytes(k + 159 if 33 <= k <= 96 else k for k in range(256))


def _checksum_steps() -> np.ndarray:
    """How a CRC-32 changes with one more zero byte, by its lowest byte."""
    return np.array([zlib.crc32(b"\0", k) ^ zlib.crc32(b"\0") for k in range(256)], np.uint32)


def _misspell(words: list[bytes], chosen: np.ndarray, owner: np.ndarray, ids: list, one_in: int) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences that lose a letter: their places in `chosen`, and their checksums.

    `chosen` numbers the word of each occurrence, `owner` its text.  The
    checksum is the CRC-32 of "doc_id:word".  A checksum of joined parts is
    that of the second part, changed by the first part's moved on by as many
    zero bytes; so words and texts are taken one by one and joined in arrays.
    """
    utf8 = [word if word.isascii() else word.decode("latin-1").encode() for word in words]
    own = np.array([zlib.crc32(word) for word in utf8], np.uint32)
    sizes = np.array([len(word) for word in utf8], np.int64)
    moved, steps, codes = np.array([zlib.crc32(f"{k}:".encode()) for k in ids], np.uint32), _checksum_steps(), np.zeros(len(chosen), np.uint32)
    order = np.argsort(sizes[chosen], kind="stable")
    bounds = np.searchsorted(sizes[chosen][order], np.arange(int(sizes.max(initial=0)) + 2))
    for size in range(len(bounds) - 1):
        at = order[bounds[size] : bounds[size + 1]]
        codes[at] = own[chosen[at]] ^ moved[owner[at]]
        moved = steps[moved & 255] ^ (moved >> 8)
    known = np.array([k is not None for k in ids], bool)
    hit = np.flatnonzero((codes % one_in == 0) & known[owner])
    return hit, codes[hit]


def count_block(ids: list, texts: list[str], misspell_one_in: int) -> pa.Table:
    """Occurrences of each word in some texts, words as ASCII codes."""
    coded = pa.array([text.encode("latin-1", "replace").translate(_TO_CODES) for text in texts], pa.string())
    split = pc.ascii_split_whitespace(coded)
    encoded = pc.list_flatten(split).dictionary_encode()
    chosen, names = encoded.indices.to_numpy(), encoded.dictionary
    counts = np.bincount(chosen, minlength=len(names))
    variants: list[bytes] = []
    if misspell_one_in:
        owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
        words = [name.encode().translate(_TO_LETTERS) for name in names.to_pylist()]
        hit, codes = _misspell(words, chosen, owner, ids, misspell_one_in)
        for word, code in zip(chosen[hit].tolist(), codes.tolist(), strict=True):
            if name := names[word].as_py():
                counts[word] -= 1
                gap = code % len(name)
                variants.append(name[:gap] + name[gap + 1 :])
    table = pa.table({"word": names, "n": pa.array(counts, pa.int64())})
    return pa.concat_tables([table, pa.table({"word": pa.array(variants, pa.string()), "n": pa.array([1] * len(variants), pa.int64())})])


def word_counts(docs: DataFrame, misspell_one_in: int = MISSPELL_ONE_IN) -> DataFrame:
    """Occurrences of each word in `docs` (doc_id, text): runs of Latin letters, A to Z lower-cased."""

    def rows(counts: pa.Table) -> Iterator[pa.RecordBatch]:
        letters = [name.encode().translate(_TO_LETTERS).decode("latin-1") for name in counts["word"].to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(letters, pa.string()), counts["n"].combine_chunks()], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = pa.table({"word": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for first, texts in blocks(batch.column("text").to_pylist(), BLOCK_CHARACTERS):
                both = pa.concat_tables([total, count_block(ids[first : first + len(texts)], texts, misspell_one_in)])
                total = both.group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])
                if len(total) > MAX_COUNTED:
                    yield from rows(total)
                    total = total.slice(0, 0)
        yield from rows(total)

    partial = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def _from(position: Column, length: Column | int) -> Column:
    """`length` letters of `word` from the 0-based `position` on."""
    return F.substring("word", position + 1, F.lit(length))


def _half(length: Column | int) -> Column:
    return F.floor((F.lit(length) - 1) / 2).cast("int")


def _trie(words: DataFrame, min_length: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Edges of the trie, and the first search state of each word, forwards and backwards.

    The trie's upper levels, which no search visits, are left out.  Each edge
    tells which letters may come after it.
    """
    spark = words.sparkSession
    both = words.select("word", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
    both = both.select("backwards", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")).alias("word"))
    top = _half(min_length)
    places = both.withColumn("position", F.explode(F.sequence(top, F.length("word"))))
    places = places.withColumns(
        {"node": F.xxhash64("backwards", F.substring("word", F.lit(1), F.col("position"))), "next": _from(F.col("position"), 1)}
    )
    # A node is a branch if words go on differently from it, or if one ends there and others go on.
    branches = places.groupBy("node").agg(F.min("next").alias("first"), F.max("next").alias("last"))
    at_border = (F.col("position") == top) | (F.col("next") == "")
    inner = places.where(~at_border).join(branches.where("first <> last").select("node"), "node", "left_semi")
    columns = ["backwards", "word", "position", "node"]
    stops = inner.select(columns).unionByName(places.where(at_border).select(columns)).groupBy("backwards", "word")
    stops.agg(F.sort_array(F.collect_list(F.struct("position", "node"))).alias("stops")).write.parquet(f"{folder}/stops")
    stops = spark.read.parquet(f"{folder}/stops")
    step = F.transform(
        F.slice("stops", F.lit(1), F.size("stops") - 1), lambda stop, k: F.struct(stop.alias("a"), F.get("stops", k + 1).alias("b"))
    )
    begin, end = F.col("step.a.position"), F.col("step.b.position")
    edges = stops.select("word", F.explode(step).alias("step")).select(
        F.col("step.a.node").alias("node"),
        _from(begin, end - begin).alias("label"),
        F.col("step.b.node").alias("child"),
        _from(end, 1).alias("after"),
        F.when(end == F.length("word"), F.col("word")).alias("ending"),
    )
    edges = edges.groupBy("node", "label", "child").agg(
        F.max("ending").alias("ending"), F.array_join(F.collect_set("after"), "").alias("after")
    )
    start = F.element_at(F.filter("stops", lambda stop: stop["position"] <= _half(F.length("word"))), -1)
    states = stops.select("backwards", "word", start["position"].alias("position"), start["node"].alias("node"), F.lit(0).alias("edits"))
    return edges, states


def _move(states: DataFrame, edges: DataFrame) -> DataFrame:
    """All states one edge further, without those that can't go on from there.

    Of two neighbours only one finds the other: the longer one by leaving out a
    letter, or of two equally long ones the first in order.
    """
    here, size, label = F.col("position"), F.length("label"), F.col("label")
    equal = (
        states.withColumn("next", _from(here, 1))
        .join(edges.withColumn("next", F.substring("label", 1, 1)), ["node", "next"])
        .where(_from(here, size) == label)
        .withColumn("position", here + size)
    )
    edited = states.where("edits = 0").join(edges, "node").withColumn("edits", F.lit(1))
    same_size, longer, left = _from(here, size), _from(here, size + 1), F.length("word") - here
    replaced = (left >= size) & (same_size < label) & ((size == 1) | (F.levenshtein(same_size, label, 1) == 1))
    # A letter left out right after the label is left to the next edge, if the word has one.
    left_out = F.when(same_size == label, left == size + 1).otherwise(
        F.when(size == 1, _from(here + 1, 1) == label).otherwise((left > size) & (F.levenshtein(longer, label, 1) == 1))
    )
    lengths = F.filter(F.array(F.when(replaced, size), F.when(left_out, size + 1)), lambda length: length.isNotNull())
    edited = edited.where(replaced | left_out).withColumn("moved", F.explode(lengths)).withColumn("position", here + F.col("moved"))
    columns = ["backwards", "word", "position", F.col("child").alias("node"), "edits", "ending", "after"]
    moved = equal.select(columns).unionByName(edited.select(columns))
    found = (F.col("edits") == 1) & F.col("ending").isNotNull()
    at_end = here == F.length("word")
    may_go_on = (F.col("edits") == 0) | F.col("after").contains(_from(here, 1))
    return moved.where(F.when(at_end, found).otherwise(may_go_on)).drop("after")


def near_words(words: DataFrame, min_length: int = 1) -> DataFrame:
    """Pairs (word, near) of distinct `words` (word) that differ by exactly one edit, in both directions.

    No word may be shorter than `min_length`.
    """
    folder = run_folder(words.sparkSession, "near_words")
    edges, states = _trie(words, min_length, folder)
    edges.write.parquet(f"{folder}/edges")
    edges, levels = words.sparkSession.read.parquet(f"{folder}/edges"), []
    at_end = F.col("position") == F.length("word")
    while not levels or not states.isEmpty():
        levels.append(f"{folder}/level={len(levels)}")
        _move(states, edges).write.parquet(levels[-1])
        states = words.sparkSession.read.parquet(levels[-1]).where(~at_end).drop("ending")
    found = words.sparkSession.read.parquet(*levels).where(at_end)
    pair = [F.when(F.col("backwards"), F.reverse(name)).otherwise(F.col(name)) for name in ("word", "ending")]
    both = F.array(F.struct(pair[0].alias("word"), pair[1].alias("near")), F.struct(pair[1].alias("word"), pair[0].alias("near")))
    return found.select(F.inline(both)).distinct()


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """For each of `forms` (word, form) the last word reached by going from form to form."""
    spark = forms.sparkSession
    forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).write.parquet(f"{folder}/0")
    rounds = 0
    while True:
        roots = spark.read.parquet(f"{folder}/{rounds}")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = roots.join(further, "root", "left")
        rounds += 1
        moved.select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")
        ).write.parquet(f"{folder}/{rounds}")


def spelling_variants(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, misspell_one_in: int = MISSPELL_ONE_IN
) -> DataFrame:
    """The words of `docs` (doc_id, text), each with the more frequent word that it is a variant of.

    Returns word, form, root (the form's form and so on, the word itself if it
    has none), n, n_near (words one edit away) and form_n.  A form is the most
    frequent near word, the first in order among equals, if it is at least
    twice as frequent.  Null and empty texts have no words, repeated rows count
    each time, and other columns are ignored.  Without a doc_id nothing is
    misspelled.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "spelling")
    counts = word_counts(docs, misspell_one_in)
    counts.where((F.col("n") >= min_count) & (F.length("word") >= min_length)).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    near = near_words(words.select("word"), min_length).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    first = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n"))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), first.alias("best"))
    is_form = F.col("best.near_n") >= FORM_RATIO * F.col("n")
    words.join(best, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near_n")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _roots(forms.where(F.col("form").isNotNull()), f"{folder}/roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

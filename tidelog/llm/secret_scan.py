"""Find credentials in texts.

An Aho-Corasick automaton finds all keywords in one pass over a text.  Regular
expressions anchored at a keyword run only there.  Tokens of kinds that embed
a checksum are reported only if it holds.  Long runs of hexadecimal digits,
which no keyword announces, are matched directly.

Kinds: `assign` (a value given to a password-like name), `access` (cloud
access key ids), `hex` (hexadecimal runs) and `checked` (tokens whose last six
characters are the CRC-32 of the rest in base 62).
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

KINDS = ("assign", "access", "hex", "checked")
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Prefixes of tokens with a checksum; 30 random characters and 6 of checksum follow.
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
MIN_ASSIGNED, MIN_ACCESS = 12, 18

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum(body: str) -> str:
    """CRC-32 of a token's random part as six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _DIGITS[digit] + digits
    return digits


def keyword_automaton() -> ahocorasick.Automaton:
    """Automaton over all lower-cased keywords; a hit gives the kind and the keyword's length."""
    automaton = ahocorasick.Automaton()
    for kind, words in (("assign", ASSIGN_NAMES), ("access", ("akia",)), ("checked", CHECKED_PREFIXES)):
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret, by start and then kind; end is exclusive."""
    found = [(match.start(), match.end(), "hex") for match in _HEX.finditer(text)]
    lowered = text.lower() if text.isascii() else text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    free = dict.fromkeys(KINDS, 0)  # where the next match of a kind may begin
    for last, (kind, length) in automaton.iter(lowered):
        start = last + 1 - length
        if start < free[kind]:
            continue
        match = {"assign": _ASSIGN, "access": _ACCESS, "checked": _CHECKED}[kind].match(text, start)
        if not match:
            continue
        free[kind] = match.end()
        if (
            (kind == "assign" and len(match[2]) >= MIN_ASSIGNED)
            or (kind == "access" and len(match[0]) >= MIN_ACCESS)
            or (kind == "checked" and checksum(match[1]) == match[2])
        ):
            found.append((start, match.end(), kind))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each text of `docs` (doc_id, text).

    Returns one row per input row: doc_id, n_assign, n_access, n_hex,
    base_sha256 (of the joined spans of these three kinds), spans (all kinds,
    as kind:start:end in code points, joined by commas) and n_checked.  A null
    text counts as empty.  Spans of different kinds may overlap.  Other columns
    are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = keyword_automaton()
        for batch in batches:
            found = [find_secrets(text.as_py() or "", automaton) for text in batch.column("text")]
            count = {kind: [sum(span[2] == kind for span in spans) for spans in found] for kind in KINDS}
            joined = [[f"{kind}:{start}:{end}" for start, end, kind in spans] for spans in found]
            base = [",".join(span for span in spans if not span.startswith("checked")) for spans in joined]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    *(pa.array(count[kind], pa.int64()) for kind in KINDS[:3]),
                    pa.array([hashlib.sha256(spans.encode()).hexdigest() for spans in base], pa.string()),
                    pa.array([",".join(spans) for spans in joined], pa.string()),
                    pa.array(count["checked"], pa.int64()),
                ],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_checked"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        scan,
        T.StructType(
            [docs.schema["doc_id"]]
            + [T.StructField(name, T.LongType()) for name in ("n_assign", "n_access", "n_hex")]
            + [T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())]
            + [T.StructField("n_checked", T.LongType())]
        ),
    )


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """`docs` with each secret in `text` replaced by `mask`; overlapping secrets become one mask."""
    at = docs.columns.index("text")

    def clean(text: str | None, automaton: ahocorasick.Automaton) -> str | None:
        spans = find_secrets(text, automaton) if text else []
        if not spans:
            return text
        parts, end = [], 0
        for start, stop, _ in spans:
            if start >= end:
                parts += [text[end:start], mask]
            end = max(end, stop)
        return "".join([*parts, text[end:]])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = keyword_automaton()
        for batch in batches:
            texts = pa.array([clean(text.as_py(), automaton) for text in batch.column(at)], pa.string())
            columns = [texts if k == at else column for k, column in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(rewrite, docs.schema)

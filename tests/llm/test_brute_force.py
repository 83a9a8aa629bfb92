"""Counts, credentials and captures of many made-up rows against slow but plain code."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from tidelog.llm import quality, secret_scan, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _documents(spark, texts):
    return spark.createDataFrame([(k, text, "en") for k, text in enumerate(texts)], "doc_id long, text string, lang string")


def _counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {k + step for k, window in enumerate(windows) if often[window] > 1 for step in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_quality_counts(spark):
    rng = random.Random(21)
    pieces = ["a", "b", "Aé", "日本", "#", "<x>", " ", "  ", "\n", "\r\n", "\t", "\x0b", "\x1c", "\xa0", "a b c", "the line\n"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(400))) for _ in range(300)]
    texts += [None, "", " ".join(map(str, range(49))), " ".join(map(str, range(50))), "same " * 60]
    rows = quality.quality_rules(_documents(spark, texts)).orderBy("doc_id").collect()
    names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    assert [tuple(row[name] for name in names) for row in rows] == [_counts(text) for text in texts]
    assert not any(row.kept for row in rows if row.base_failed)


def _base_spans(text):
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(assign, text, re.ASCII) if len(m[2]) >= 12]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [span for _, _, span in sorted(found)]


def test_credentials_at_every_place(spark):
    rng = random.Random(22)
    pieces = ["password", "Secret", "TOKEN", "api_key", "apiKey", "paſſword", "İ", "é", "=", ":", " ", '"', "'", "AKIA", "AKIAAKIA",
              "ABCDEFGH12345678", "0123456789abcdef", "abcdef", "x", "token=", "secret: ", "\n", "🙂", "a1b2c3d4e5f6g7"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(1500)]
    rows = secret_scan.scan_secrets(_documents(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        spans = _base_spans(text)
        assert row.spans == ",".join(spans), text
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        kinds = Counter(span.split(":")[0] for span in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])


def test_captures_of_repeated_pages(spark, scratch):
    rng = random.Random(23)
    bodies = [None, "", "x" * 99, "x" * 100, "é" * 49, "é" * 50, "WARC/1.1\r\n\r\n" * 20, "<html>\r\n\r\n" + "y" * 3000]
    pages = [(k, f"http://a/{k}", rng.choice(bodies)) for k in rng.sample(range(1000), 200)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5)
    warc.write_archives(table, f"{scratch}/archives", archive_bytes=20_000)
    expected, first = [], {}
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        original = first.setdefault(payload, page_id) if len(payload) >= 100 else page_id
        kind, refers_to = ("response", None) if original == page_id else ("revisit", original)
        expected.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), kind, refers_to))
    found = warc.read_archives(spark, f"{scratch}/archives")
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert [tuple(row) for row in found.select(*columns).orderBy("page_id").collect()] == expected

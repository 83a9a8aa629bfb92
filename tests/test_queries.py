"""Jobs over the sf0.01 tables, checked against reference SQL run in DuckDB
and against brute-force Python decoders of the payload rules."""

from __future__ import annotations

import json
import math
import re
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from tidelog.plans import accounts, frames, merchants, numbers, sales, words

TABLES = ["number_log", "text_lines", "sale_log", "merchant_click_log", "console_lines",
          "account_sale_log", "temperature_log", "wire_log"]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(sf001) / (t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


CASES = [
    (numbers.count_by_key, numbers.COUNT_BY_KEY_SQL),
    (numbers.count_changelog, numbers.COUNT_CHANGELOG_SQL),
    (numbers.reduce_sum, numbers.REDUCE_SUM_SQL),
    (numbers.reduce_changelog, numbers.REDUCE_CHANGELOG_SQL),
    (numbers.reduce_latest, numbers.REDUCE_LATEST_SQL),
    (numbers.filter_values, numbers.FILTER_VALUES_SQL),
    (numbers.map_double, numbers.MAP_DOUBLE_SQL),
    (numbers.map_values_triple, numbers.MAP_VALUES_TRIPLE_SQL),
    (numbers.udf_map_values, numbers.MAP_VALUES_TRIPLE_SQL),
    (numbers.copy_log, numbers.COPY_LOG_SQL),
    (numbers.foreach_lines, numbers.FOREACH_LINES_SQL),
    (words.count_by_value, words.COUNT_BY_VALUE_SQL),
    (words.split_sentences, words.SPLIT_SENTENCES_SQL),
    (words.flat_map_values_job, words.FLAT_MAP_VALUES_SQL),
    (sales.log_compaction, sales.LOG_COMPACTION_SQL),
    (sales.log_compaction_purged, sales.LOG_COMPACTION_PURGED_SQL),
    (merchants.windowed_count, merchants.WINDOWED_COUNT_SQL),
    (merchants.stream_scan, merchants.STREAM_SCAN_SQL),
    (frames.keyed_text_ingest, frames.KEYED_TEXT_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck, job, sql):
    df = job(spark, sf001)
    got = df.collect()
    want = duck.sql(sql).fetchall()
    assert len(got) == len(want)
    assert _rows(got) == _rows(want)


# ---------------------------------------------------- brute-force decoders

_NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\Z")


class _Num(str):
    """A JSON number kept as its source text."""


class _Obj(list):
    """The members of a JSON object, in source order."""


def _strict_object(text):
    """Members of one JSON object of scalars, or None when the text is not one."""

    def no_constants(name):
        raise ValueError(name)

    try:
        pairs = json.loads(text, object_pairs_hook=_Obj, parse_float=_Num,
                           parse_int=_Num, parse_constant=no_constants)
    except (ValueError, RecursionError):
        return None
    if not isinstance(pairs, _Obj):
        return None
    if any(isinstance(v, (list, dict)) for _, v in pairs):
        return None
    return dict(pairs)


def _field(members, name, kind, missing=None, null=None):
    """(value, ok) of one field under the payload rules."""
    if name not in members:
        return missing, True
    v = members[name]
    if v is None:
        return null, True
    if isinstance(v, bool):
        return None, False
    if kind == "text":
        return (v, True) if isinstance(v, str) and not isinstance(v, _Num) else (None, False)
    if kind == "scalar":
        return str(v), True
    if kind == "number":
        if isinstance(v, _Num) or _NUMBER.match(v):
            return float(v), True
        return None, False
    if kind == "integer":
        if isinstance(v, _Num) and re.fullmatch(r"-?(?:0|[1-9][0-9]*)", v) and -(2**63) <= int(v) < 2**63:
            return int(v), True
        return None, False
    raise AssertionError(kind)


def _decode(text, spec, tombstones=True):
    if text is None or text == "" or (text.strip(" \t\n\r") == "null"):
        return ("tomb",) if tombstones else ("bad",)
    members = _strict_object(text)
    if members is None or set(members) - {n for n, *_ in spec}:
        return ("bad",)
    out = []
    for name, kind, missing, null in spec:
        v, ok = _field(members, name, kind, missing, null)
        if not ok:
            return ("bad",)
        out.append(v)
    return ("good", *out)


SALES_SPEC = [("country", "text", "", None), ("amount", "number", 0.0, None)]
CLICK_SPEC = [("place", "scalar", "", None)]
TEMP_SPEC = [("station", "text", None, None), ("temperature", "number", 0.0, 0.0), ("timestamp", "integer", 0, 0)]


def _same(a, b):
    return all((x == y) or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y))
               for x, y in zip(a, b)) and len(a) == len(b)


def _check_decoder(df, fields, spec, tombstones, raw_rows):
    decoded = {(r.src_partition, r.src_offset): r for r in df.collect()}
    for r in raw_rows:
        want = _decode(r.value, spec, tombstones)
        got = decoded[(r.src_partition, r.src_offset)]
        if want[0] == "bad":
            assert got.error, (r.value, got)
        elif want[0] == "tomb":
            assert got.tombstone and got.error is None, (r.value, got)
        else:
            assert got.error is None, (r.value, got)
            assert _same(tuple(getattr(got, f) for f in fields), want[1:]), (r.value, got, want)


def test_json_decode_matches_python(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/sale_log.parquet").collect()
    _check_decoder(sales.json_decode(spark, sf001), ["country", "amount"], SALES_SPEC, True, raw)


def test_click_decode_matches_python(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/merchant_click_log.parquet").collect()
    _check_decoder(merchants.click_decode(spark, sf001), ["place"], CLICK_SPEC, True, raw)


def test_temperature_decode_matches_python(spark, sf001):
    from tidelog.plans import sensors

    raw = spark.read.parquet(f"{sf001}/temperature_log.parquet").collect()
    df = sensors.temperature_decode(spark, sf001).withColumn("tombstone", F.lit(False))
    _check_decoder(df, ["station", "temperature", "timestamp"], TEMP_SPEC, False, raw)


def test_routing_counts_and_laws(spark, sf001):
    routed = merchants.merchant_routing(spark, sf001)
    assert routed.count() == routed.dropDuplicates(["src_partition", "src_offset"]).count()
    order = {r.key: r["count"] for r in merchants.merchant_order_count(spark, sf001).collect()}
    updates = {r.key: r.updates for r in merchants.table_update_count(spark, sf001).collect()}
    assert order == updates
    changelog = merchants.merchant_order_count_changelog(spark, sf001)
    last = changelog.groupBy("key").agg(F.max("count").alias("c")).collect()
    assert {r.key: r.c for r in last} == order
    cogroup = {r.key: r.orders for r in merchants.merchant_cogroup(spark, sf001).collect() if r.orders}
    assert cogroup == order


def test_table_laws(spark, sf001):
    snap = {r.key: tuple(r) for r in sales.table_snapshot(spark, sf001).collect()}
    changelog = sales.table_changelog(spark, sf001)
    w = changelog.groupBy("key").agg(F.max_by(F.struct("*"), F.struct("src_offset", "src_partition")).alias("l"))
    for r in w.collect():
        last = r.l
        if last.deleted:
            assert last.key not in snap
        else:
            assert snap[last.key] == (last.key, last.country, last.amount, last.src_partition, last.src_offset)
    merged = accounts.snapshot_upsert_merge(spark, sf001).collect()
    assert _rows(merged) == _rows(accounts.account_snapshot(spark, sf001).collect())


def test_retraction_laws(spark, sf001):
    totals = {r.country: r.total for r in accounts.table_aggregate(spark, sf001).collect()}
    changelog = accounts.table_aggregate_changelog(spark, sf001)
    last = changelog.groupBy("country").agg(
        F.max_by("total", F.struct("src_offset", "src_partition", "seq")).alias("t")).collect()
    assert set(totals) == {r.country for r in last}
    for r in last:
        assert math.isclose(r.t, totals[r.country], abs_tol=1e-4)
    current = accounts.account_snapshot(spark, sf001).where(F.col("country").isNotNull() & F.col("amount").isNotNull())
    present = {r.country: r.total for r in current.groupBy("country").agg(F.sum("amount").alias("total")).collect()}
    for country, total in totals.items():
        assert math.isclose(present.get(country, 0.0), total, abs_tol=1e-4)
    accounts_now = {r.country: r.accounts for r in accounts.udf_retracting_fold(spark, sf001).collect()}
    counted = {r.country: r["count"] for r in current.groupBy("country").count().collect()}
    assert {c: n for c, n in accounts_now.items() if n} == counted


def test_word_count_laws(spark, sf001):
    counts = {r.word: r["count"] for r in words.word_count(spark, sf001).collect()}
    changelog = words.word_count_changelog(spark, sf001)
    last = changelog.groupBy("word").agg(F.max("count").alias("c")).collect()
    assert {r.word: r.c for r in last} == counts
    rekeyed = words.flat_map_rekey(spark, sf001).groupBy("key").count().collect()
    assert {r.key: r["count"] for r in rekeyed} == counts


def test_wire_round_trip_is_exact(spark, sf001):
    rows = frames.wire_roundtrip(spark, sf001)
    assert rows.count() > 0
    assert rows.where(~F.col("same")).count() == 0

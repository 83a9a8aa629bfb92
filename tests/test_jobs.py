"""Jobs over small logs whose results, quarantines included, are written out by hand."""

from __future__ import annotations

from pathlib import Path

import pytest

from tidelog.operators import running
from tidelog.plans import accounts, frames, merchants, numbers, sales, sensors, words
from tidelog.sources.logs import RECORD_LOG, WIRE_LOG
from tidelog.workspace import shared_folder

# Every sale, click, reading, frame and line below is made up for the tests.
SALES = [
    # key, value, partition, offset
    ("brazil", '{"country":"brazil","amount":100.5}', 0, 0),
    ("brazil", '{"country":"brazil","amount":100.5}', 0, 0),  # delivered twice
    ("brazil", '{"country":"peru","amount":"2.25"}', 1, 5),
    ("brazil", None, 0, 7),
    ("Brazil", '{"amount":3}', 0, 8),
    ("mexico", '{"country":"x","amount":null}', 0, 9),
    (None, '{"country":"x","amount":1}', 0, 10),
    ("peru", "{bad", 1, 11),
    ("argentina", "null", 1, 12),
]
CLICKS = [
    ("m1", '{"place":"MENU"}', 0, 0),
    ("m1", '{"place":"MENU"}', 0, 0),  # delivered twice
    ("m1", '{"place":"MENU"}', 1, 0),
    ("m2", '{"place":"MENU"}', 0, 1),
    ("m2", '{"place":"menu"}', 0, 2),
    ("m2", '{"place":"ORDER"}', 0, 3),
    (None, '{"place":"MENU"}', 0, 4),
    ("m1", '{"place":"MENU"', 0, 5),
]
READINGS = [
    ('"S1"', '{"station":"S1","temperature":25.1,"timestamp":7}', 0, 0),
    ('"S1"', '{"station":"S1","temperature":25.1,"timestamp":7}', 0, 0),  # delivered twice
    ("S2", '{"station":"S2","temperature":25.0,"timestamp":7}', 0, 1),
    ("S2", '{"station":"S3","temperature":"30"}', 0, 2),
    ("S2", '{"temperature":40}', 0, 3),
    ("S2", '{"temperature":4}', 0, 4),
    (None, None, 0, 5),
]
FRAMES = [
    # key, value, topic, partition, offset
    (b"u1", b"\xff\xff\xff\xfe", "numbers-int", 0, 0),
    (b"u1", b"\xff\xff\xff\xfe", "numbers-int", 0, 0),  # delivered twice
    (b"u1", b"\x00\x00\x01", "numbers-int", 0, 1),
    (b"w", b"\x00\x00\x00\x01\x00\x00\x00\x00", "counts-long", 0, 0),
    (b"peru", b"\xbf\xf8\x00\x00\x00\x00\x00\x00", "totals-double", 0, 0),
    (None, "é".encode(), "plaintext", 0, 0),
    (b"k", None, "plaintext", 0, 1),
    (b"\xff", b"a", "plaintext", 0, 2),
    (None, b"\xc3", "plaintext", 0, 3),
]
NUMBERS = [("u1", "12", 0, 0), ("u1", "12", 0, 0), ("u1", "12", 1, 0), (None, "x", 0, 3)]  # one delivered twice
LINES = [(None, text, 0, at) for at, text in enumerate(["a  b  ", "   ", "", None, "A a", "b\t"])]


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("logs")
    for name, rows in {"sale_log": SALES, "merchant_click_log": CLICKS, "text_lines": LINES,
                       "temperature_log": READINGS, "account_sale_log": SALES, "number_log": NUMBERS}.items():
        frame = spark.createDataFrame([(*row, None) for row in rows], RECORD_LOG)
        frame.write.parquet(f"{folder}/{name}.parquet")
    wire = spark.createDataFrame([(*row, None, 0) for row in FRAMES], WIRE_LOG)
    wire.write.parquet(f"{folder}/wire_log.parquet")
    return str(folder)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _quarantined(spark, job, logs):
    """The job's result, and the positions that this run put into quarantine."""
    runs = Path(shared_folder(spark).removeprefix("file:")) / "runs" / job.__name__
    before = set(runs.glob("*"))
    result = _rows(job(spark, logs))
    (run,) = set(runs.glob("*")) - before
    bad = spark.read.parquet(f"{run}/quarantine")
    assert bad.where("error IS NULL").isEmpty()
    return result, _rows(bad.select("src_partition", "src_offset"))


def test_sales_count(spark, logs):
    result, bad = _quarantined(spark, sales.sales_count, logs)
    assert result == [("Brazil", 1), ("argentina", 1), ("brazil", 3), ("mexico", 1)]
    assert bad == [(1, 11)]


def test_sales_count_changelog(spark, logs):
    result, bad = _quarantined(spark, sales.sales_count_changelog, logs)
    assert result == [(0, 0, "brazil", 1), (0, 7, "brazil", 3), (0, 8, "Brazil", 1), (0, 9, "mexico", 1),
                      (1, 12, "argentina", 1), (1, 5, "brazil", 2)]
    assert bad == [(1, 11)]


def test_sales_aggregate_takes_the_latest_country(spark, logs):
    result, bad = _quarantined(spark, sales.sales_aggregate, logs)
    assert result == [("Brazil", "", 3.0), ("brazil", "peru", 102.75)]
    assert bad == [(0, 9), (1, 11)]


def test_sales_aggregate_changelog(spark, logs):
    result, bad = _quarantined(spark, sales.sales_aggregate_changelog, logs)
    assert result == [(0, 0, "brazil", "brazil", 100.5), (0, 8, "Brazil", "", 3.0), (1, 5, "brazil", "peru", 102.75)]
    assert bad == [(0, 9), (1, 11)]


def test_branch_by_key(spark, logs):
    result, bad = _quarantined(spark, sales.branch_by_key, logs)
    routes = {(partition, offset): route for route, _, _, partition, offset in result}
    assert len(result) == len(routes)
    assert routes == {
        (0, 0): "output-brazil", (1, 5): "output-brazil", (0, 7): "output-brazil", (0, 8): "output-unknown",
        (0, 9): "output-mexico", (0, 10): "output-unknown", (1, 12): "output-argentina",
    }
    assert bad == [(1, 11)]


def test_json_encode(spark, logs):
    values = {(r.src_partition, r.src_offset): r.value for r in sales.json_encode(spark, logs).collect()}
    assert values == {
        (0, 0): '{"country":"brazil","amount":100.5}', (1, 5): '{"country":"peru","amount":2.25}', (0, 7): None,
        (0, 8): '{"country":"","amount":3.0}', (0, 9): '{"country":"x","amount":null}',
        (0, 10): '{"country":"x","amount":1.0}', (1, 12): None,
    }


def test_merchant_menu_count(spark, logs):
    assert _rows(merchants.merchant_menu_count(spark, logs)) == [("m1", 2), ("m2", 1)]


def test_word_count_trimmed(spark, logs):
    assert _rows(words.word_count_trimmed(spark, logs)) == [("", 2), ("a", 3), ("b", 1), ("b\t", 1)]


def test_udf_flat_map_drops_empty_pieces(spark, logs):
    result = words.udf_flat_map(spark, logs).select("src_offset", "pos", "value")
    assert _rows(result) == [(0, 0, "a"), (0, 1, "b"), (4, 0, "A"), (4, 1, "a"), (5, 0, "b\t")]


def test_count_sink_encode(spark, logs):
    counts = {bytes(r.key).decode(): int.from_bytes(r.value, "big") for r in words.count_sink_encode(spark, logs).collect()}
    assert counts == {row.word: row["count"] for row in words.word_count(spark, logs).collect()}
    assert counts["a"] == 3


def test_merchant_menu_count_changelog(spark, logs):
    result, bad = _quarantined(spark, merchants.merchant_menu_count_changelog, logs)
    assert result == [(0, 0, "m1", 1), (0, 1, "m2", 1), (1, 0, "m1", 2)]
    assert bad == [(0, 5)]


def test_stream_to_table(spark, logs):
    result, bad = _quarantined(spark, merchants.stream_to_table, logs)
    assert result == [("menus", "m1", "MENU", 1, 0), ("menus", "m2", "MENU", 0, 1), ("orders", "m2", "ORDER", 0, 3)]
    assert bad == [(0, 5)]


def test_temperature_alarm(spark, logs):
    result, bad = _quarantined(spark, sensors.temperature_alarm, logs)
    assert result == [('"S1"', "S1", 25.1, 7, 0, 0), ("S2", "S3", 30.0, 0, 0, 2)]
    assert bad == [(0, 3), (0, 5)]


def _bad_frames(spark, job, logs):
    """Like `_quarantined`, for frames."""
    runs = Path(shared_folder(spark).removeprefix("file:")) / "runs" / job.__name__
    before = set(runs.glob("*"))
    result = _rows(job(spark, logs))
    (run,) = set(runs.glob("*")) - before
    return result, _rows(spark.read.parquet(f"{run}/quarantine").select("topic", "offset"))


def test_broker_frame_ingest(spark, logs):
    result, bad = _bad_frames(spark, frames.broker_frame_ingest, logs)
    assert result == [("k", None, 0, 1, None), (None, "é", 0, 0, None)]
    assert bad == [("plaintext", 2), ("plaintext", 3)]


def test_wire_decode(spark, logs):
    result, bad = _bad_frames(spark, frames.wire_decode, logs)
    assert result == sorted([
        ("counts-long", 0, 0, "w", None, 1 << 32, None, None),
        ("numbers-int", 0, 0, "u1", -2, None, None, None),
        ("plaintext", 0, 0, None, None, None, None, "é"),
        ("plaintext", 0, 1, "k", None, None, None, None),
        ("totals-double", 0, 0, "peru", None, None, -1.5, None),
    ], key=repr)
    assert bad == [("numbers-int", 1), ("plaintext", 2), ("plaintext", 3)]


def test_copy_into_one_folder_twice(spark, logs, scratch):
    first = numbers.copy_log(spark, logs, f"{scratch}/copy")
    rows = sorted(map(repr, first.collect()))
    assert sorted(map(repr, numbers.copy_log(spark, logs, f"{scratch}/copy").collect())) == rows
    assert len(set(rows)) == len(rows) > 0


def test_changelogs_over_several_buckets(spark, logs, monkeypatch):
    """Updates don't depend on how the log is cut into buckets."""
    jobs = (words.word_count_changelog, accounts.table_aggregate_changelog)
    whole = [_rows(job(spark, logs)) for job in jobs]
    monkeypatch.setattr(running, "DEFAULT_BUCKET_WIDTH", 2)
    assert [_rows(job(spark, logs)) for job in jobs] == whole

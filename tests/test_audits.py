"""Reports on stored logs, the comparison of old and new results, and replays of the quarantine."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidelog.plans import audits, merchants, numbers, replay, sales, sensors
from tidelog.sources.logs import RECORD_LOG
from tidelog.sources.store import Store


def test_health_of_every_partition(spark, sf001):
    bad = {
        "sale_log": sales.json_decode(spark, sf001).where("error IS NOT NULL"),
        "merchant_click_log": merchants.click_decode(spark, sf001).where("error IS NOT NULL"),
        "temperature_log": sensors.temperature_decode(spark, sf001).where("error IS NOT NULL"),
        "number_log": numbers.number_records(spark, sf001).where("error IS NOT NULL").dropDuplicates(["src_partition", "src_offset"]),
    }
    report = {(r.log, r.src_partition): r for r in audits.log_health_report(spark, sf001).collect()}
    for log in ("merchant_click_log", "text_lines", "number_log", "sale_log", "account_sale_log", "temperature_log"):
        partitions = defaultdict(list)
        for r in spark.read.parquet(f"{sf001}/{log}.parquet").select("src_partition", "src_offset", F.unix_micros("ts").alias("at"), "key").collect():
            partitions[r.src_partition].append((r.src_offset, r.at, r.key is None))
        assert {p for name, p in report if name == log} == set(partitions)
        for partition, rows in partitions.items():
            records, highest, delays = sorted(set(rows)), -math.inf, []
            for _, at, _ in records:
                delays.append(max(highest - at, 0))
                highest = max(highest, at)
            first, last = records[0][0], records[-1][0]
            got = report[log, partition]
            assert (got.records, got.copies, got.first_offset, got.last_offset) == (len(records), len(rows) - len(records), first, last)
            assert got.missing == last - first + 1 - len(records)
            assert got.null_keys == sum(null for _, _, null in records)
            assert (got.late, got.max_delay_us) == (sum(d > 0 for d in delays), max(delays))
        if log in bad:
            counts = Counter(r.src_partition for r in bad[log].select("src_partition").collect())
            assert {p: report[log, p].bad for p in partitions} == {p: counts[p] for p in partitions}


def test_verdicts_of_compared_results(spark):
    """Made-up results: close doubles, NaN, infinities, and keys that differ in case."""
    schema = "topic string, key string, integer long, double double"
    nan, inf = math.nan, math.inf
    old = [("n", "a", 1, None), ("n", "b", 1, None), ("n", "", 3, None), ("d", "x", None, 1.0), ("d", "nan", None, nan),
           ("d", "inf", None, inf), ("d", "far", None, inf), ("d", "half", None, nan), ("n", "Key", 1, None)]
    new = [("n", "a", 1, None), ("n", "b", 2, None), ("n", "", 3, None), ("d", "x", None, 1.0005), ("d", "nan", None, nan),
           ("d", "inf", None, inf), ("d", "far", None, -inf), ("d", "half", None, 1.0), ("n", "key", 1, None)]
    got = audits.compare_results(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    assert {(r.topic, r.key): r.verdict for r in got} == {
        ("n", "a"): "same", ("n", "b"): "different", ("n", ""): "same", ("d", "x"): "same", ("d", "nan"): "same",
        ("d", "inf"): "same", ("d", "far"): "different", ("d", "half"): "different", ("n", "Key"): "old only", ("n", "key"): "new only"}


def test_cutover_check_covers_both_sides(spark, sf001):
    rows = audits.cutover_check(spark, sf001).collect()
    assert len({(r.topic, r.key) for r in rows}) == len(rows)
    sums = {r.key: r.total for r in numbers.reduce_sum(spark, sf001).collect()}
    assert {r.key: r.new_integer for r in rows if r.topic == "numbers-int" and r.verdict != "old only"} == sums
    old = {}
    frames = spark.read.parquet(f"{sf001}/wire_log.parquet").where("topic = 'numbers-int' AND key IS NOT NULL")
    for r in sorted(frames.collect(), key=lambda r: (r.offset, r.partition)):
        try:
            key = bytes(r.key).decode()
        except UnicodeDecodeError:
            continue
        if r.value is None or len(r.value) == 4:
            old[key] = None if r.value is None else int.from_bytes(r.value, "big", signed=True)
    stored = {r.key: r.old_integer for r in rows if r.topic == "numbers-int" and r.verdict != "new only"}
    assert stored == {key: value for key, value in old.items() if value is not None}


@pytest.mark.parametrize(
    "text,kept",
    [
        ('{"place":"MENU","extra":{"place":[1,{"a":2}]}}', '{"place":"MENU"}'),
        ('{"Place":"MENU"}', "{}"),
        ('{"place":1.50,"n":[NaN]}', '{"place":1.50,"n":[NaN]}'),
        ('{"place":1.50e3,"place":"x"}', '{"place":1.50e3,"place":"x"}'),
        ('{"place":[1]}', '{"place":{}}'),
        ('{"place":{},"n":true}', '{"place":{}}'),
        ('{"place":null,"n":1}', '{"place":null}'),
        ('{"n":[]} x', '{"n":[]} x'),
        ("[]", "[]"),
        ("[[1,2]]", "[[1,2]]"),
        ("7", "7"),
        ("[" * 100_000, "[" * 100_000),
    ],
)
def test_unknown_members_are_left_out(text, kept):
    assert replay.keep_members(text, {"place"}) == kept


def _click_store(spark, folder, rows):
    spark.createDataFrame(rows, RECORD_LOG).write.parquet(f"{folder}/merchant_click_log.parquet")
    store = Store(spark, f"{folder}/outputs")
    replay.first_run(store, merchants.clicks(spark, folder))
    return store


def test_replay_adds_each_repaired_click_once(spark, scratch):
    """Made-up clicks with fields that the decoder doesn't know."""
    rows = [
        ("m", '{"place":"ORDER"}', 0, 1, None),
        ("m", '{"place":"ORDER","app":{"v":[1]}}', 0, 5, None),
        ("m", '{"place":"ORDER","app":{"v":[1]}}', 0, 5, None),  # delivered twice
        ("m", '{"app":1}', 1, 2, None),
        (None, '{"place":"MENU","app":1}', 0, 6, None),
        ("m", '{"place":', 0, 7, None),
        ("n", '{"place":true,"app":1}', 0, 8, None),
    ]
    store = _click_store(spark, scratch, rows)
    assert store.view().table(replay.QUARANTINE).count() == 5
    want = [("events-unknown", "m", 1, 1, 1, 2), ("merchant-order-count-events", "m", 2, 1, 0, 5)]
    for _ in range(2):
        replay.replay(store)
        assert sorted(map(tuple, replay.merchants_table(store).collect())) == want
        assert {r.src_offset for r in store.view().table(replay.QUARANTINE).collect()} == {7, 8}
        routed = store.view().log(replay.ROUTED).collect()
        assert sorted((r.src_offset, r.value) for r in routed) == sorted({(r[3], r[1]) for r in rows[:5]})


def test_replay_equals_one_run_without_unknown_fields(spark, sf001, scratch):
    log = replay.without_unknown_fields(spark.read.parquet(f"{sf001}/merchant_click_log.parquet"))
    log = log.withColumn("value", F.when(F.col("value") != "", F.col("known")).otherwise(F.col("value")))
    log.drop("known").write.parquet(f"{scratch}/merchant_click_log.parquet")
    once = merchants.merchant_routing(spark, scratch).where("key IS NOT NULL").groupBy("route", "key").agg(
        F.count("*").alias("count"), F.max(F.struct("src_offset", "src_partition")).alias("last"))
    want = {(r.route, r.key): (r["count"], r.last.src_partition, r.last.src_offset) for r in once.collect()}
    got = replay.quarantine_replay(spark, sf001).collect()
    assert {(r.route, r.key): (r["count"], r.src_partition, r.src_offset) for r in got} == want
    assert sum(r.replayed for r in got) > 0

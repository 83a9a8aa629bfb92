"""Operators on small hand-built logs, compared with plain Python folds."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.payloads import SALES
from tidelog.operators import aggregates, folds, running, tables, transforms
from tidelog.plans.common import decoded
from tidelog.plans.words import word_count_updates, word_tokens
from tidelog.sources.logs import RECORD_LOG, unique_records

POS = ["src_partition", "src_offset"]

# Every key, sale, click and reading below is made up for the tests.


def _log(spark, rows, partition=0):
    """A record log from (key, value) pairs at offsets 0, 1, 2, ..."""
    data = [(k, v, partition, i, None) for i, (k, v) in enumerate(rows)]
    return spark.createDataFrame(data, RECORD_LOG)


def _sales_json(country, amount):
    return None if country is None else f'{{"country":"{country}","amount":{amount}}}'


def test_word_count_updates_follow_record_order(spark):
    log = _log(spark, [("t", "tick"), ("t", None), ("t", "Tick  tock tick")])
    rows = word_count_updates(word_tokens(log)).orderBy("src_offset", "pos").collect()
    assert [(r.src_offset, r.pos, r.word, r["count"]) for r in rows] == [
        (0, 0, "tick", 1), (2, 0, "tick", 2), (2, 1, "", 1), (2, 2, "tock", 1), (2, 3, "tick", 3)
    ]


def test_regrouped_totals_equal_a_replayed_table(spark):
    """Totals after each step are those of a plain dictionary that is replayed record by record."""
    rng = random.Random(11)
    log, table, totals, expected = [], {}, {}, []
    for offset in range(60):
        account = f"acc{rng.randrange(7)}"
        sale = None if rng.random() < 0.25 else (rng.choice(["north", "south", "west"]), rng.randrange(1, 400) / 4)
        log.append((account, None if sale is None else _sales_json(*sale)))
        for seq, sign, entry in ((0, -1, table.pop(account, None)), (1, 1, sale)):
            if entry:
                totals[entry[0]] = totals.get(entry[0], 0.0) + sign * entry[1]
                expected.append((offset, seq, entry[0], totals[entry[0]]))
        if sale:
            table[account] = sale
    updates = tables.table_updates(decoded(_log(spark, log), SALES))
    deltas = tables.regroup_deltas(updates, F.col("country"), F.col("amount"), bucket_width=8)
    changelog = tables.retracting_sum_changelog(deltas, bucket_width=8).orderBy("src_offset", "seq")
    assert [(r.src_offset, r.seq, r.group, r.total) for r in changelog.collect()] == expected
    assert {r.group: r.total for r in tables.retracting_sum(deltas).collect()} == totals


def test_emptied_group_is_exactly_zero_after_large_amounts(spark):
    rng = random.Random(5)
    amounts = [rng.randrange(1, 10**12) / 100 for _ in range(400)]
    deltas = [(0, k, 1, 1, "peru", a) for k, a in enumerate(amounts)]
    deltas += [(0, 400 + k, 0, -1, "peru", a) for k, a in enumerate(rng.sample(amounts, len(amounts)))]
    columns = "src_partition int, src_offset long, seq int, sign int, group string, amount double"
    df = spark.createDataFrame(deltas, columns)
    changelog = tables.retracting_sum_changelog(df, bucket_width=64).orderBy("src_offset").collect()
    expected, total = [], 0
    for *_, sign, _, amount in deltas:
        total += sign * round(amount * 100)
        expected.append(total / 100)
    assert [r.total for r in changelog] == expected
    assert tables.retracting_sum(df).first().total == 0.0


def test_regroup_same_group_and_unseen_delete(spark):
    log = _log(spark, [("joe", _sales_json("brazil", 5.0)), ("joe", _sales_json("brazil", 7.0)), ("ann", None)])
    deltas = tables.regroup_deltas(tables.table_updates(decoded(log, SALES)), F.col("country"), F.col("amount"))
    changelog = tables.retracting_sum_changelog(deltas).orderBy("src_offset", "seq").collect()
    assert [r.total for r in changelog] == [5.0, 0.0, 7.0]


def test_compaction_keeps_the_last_record_of_each_key(spark):
    log = _log(spark, [("q", None), ("r", _sales_json("r", 8.0)), (None, _sales_json("r", 1.0)), ("q", _sales_json("q", 3.0)),
                       ("s", _sales_json("s", 5.0)), ("r", None), ("s", "null"), ("t", None), ("q", _sales_json("q", 4.0))])
    snap = tables.table_snapshot(tables.table_updates(decoded(log, SALES)), ["country", "amount"])
    assert [(r.key, r.amount) for r in snap.collect()] == [("q", 4.0)]  # "null" deletes like an absent value
    compacted = tables.compact_log(log)
    assert sorted((r.key, r.src_offset) for r in compacted.collect()) == [("q", 8), ("r", 5), ("s", 6), ("t", 7)]
    assert sorted(tables.compact_log(compacted).collect()) == sorted(compacted.collect())
    purged = tables.compact_log(log, purge_tombstones=True)
    assert sorted((r.key, r.src_offset) for r in purged.collect()) == [("q", 8), ("s", 6)]


def test_merge_upserts_late_records(spark):
    stored = spark.createDataFrame(
        [("a", "x", 1.0, False, 10, 0), ("b", None, None, True, 20, 0)],
        "key string, country string, amount double, tombstone boolean, src_offset bigint, src_partition int",
    )
    updates = spark.createDataFrame(
        [("a", "y", 2.0, False, 5, 0), ("b", "z", 3.0, False, 15, 0), ("c", "w", 4.0, False, 1, 0),
         ("a", None, None, True, 30, 0)],
        "key string, country string, amount double, tombstone boolean, src_offset bigint, src_partition int",
    )
    merged = tables.merge_upserts(stored, updates, ["country", "amount"])
    present = {r.key: r.country for r in merged.where(~F.col("tombstone")).collect()}
    assert present == {"c": "w"}


def test_branch_first_match(spark):
    log = _log(spark, [("brazil", "1"), ("mexico", "2"), ("argentina", "3"), ("peru", "4"), (None, "5")])
    routed = transforms.branch(
        log, [("output-brazil", F.col("key") == "brazil"), ("output-argentina", F.col("key") == "argentina"),
              ("output-mexico", F.col("key") == "mexico")], "output-unknown")
    assert [r.route for r in routed.orderBy("src_offset").collect()] == [
        "output-brazil", "output-mexico", "output-argentina", "output-unknown", "output-unknown"]


def _random_log(n, keys, seed):
    rng = random.Random(seed)
    rows, offsets = [], {p: 0 for p in range(3)}
    for _ in range(n):
        p = rng.randrange(3)
        offsets[p] += rng.randint(1, 3)
        key = rng.choice(keys)
        rows.append((key, rng.randint(-(2**31), 2**31 - 1), p, offsets[p]))
    rows += rng.sample(rows, n // 20)  # re-deliveries: exact copies
    return rows


def test_running_totals_match_plain_window(spark):
    rows = _random_log(600, ["hot"] * 8 + ["a", "b", "", None], seed=7)
    df = spark.createDataFrame(rows, "key string, n int, src_partition int, src_offset bigint")
    df = df.where(F.col("key").isNotNull())
    counted = aggregates.running_count(df, bucket_width=4)
    summed = aggregates.running_sum_int32(df, "n", bucket_width=4)
    distinct = df.dropDuplicates(POS)
    w = Window.partitionBy("key").orderBy("src_offset", "src_partition")
    plain = distinct.select(*POS, F.row_number().over(w).alias("c"))
    got = {(r.src_partition, r.src_offset): r["count"] for r in counted.collect()}
    want = {(r.src_partition, r.src_offset): r.c for r in plain.collect()}
    assert got == want
    by_key = {}
    expect = {}
    for key, n, p, o in sorted(set(r for r in rows if r[0] is not None), key=lambda r: (r[3], r[2])):
        by_key[key] = (by_key.get(key, 0) + n + 2**31) % 2**32 - 2**31
        expect[(p, o)] = by_key[key]
    assert {(r.src_partition, r.src_offset): r.total for r in summed.collect()} == expect


def test_with_previous_matches_lag(spark):
    rows = _random_log(400, ["hot"] * 6 + ["x", "y"], seed=3)
    df = spark.createDataFrame(rows, "key string, n int, src_partition int, src_offset bigint").dropDuplicates(POS)
    got = running.with_previous(df, ["key"], ["src_offset", "src_partition"], F.struct("n"), bucket_width=5)
    w = Window.partitionBy("key").orderBy("src_offset", "src_partition")
    want = df.select(*POS, F.lag("n").over(w).alias("p"))
    g = {(r.src_partition, r.src_offset): (r.previous.n if r.previous else None) for r in got.collect()}
    assert g == {(r.src_partition, r.src_offset): r.p for r in want.collect()}


def test_ordered_fold_serial_and_merged(spark):
    rows = [(k, n, 0, i) for i, (k, n) in enumerate(
        [("a", 5), ("b", 1), ("a", 7), ("a", -2), ("b", 2**31 - 1), ("b", 3), ("a", 9)] * 5)]
    df = spark.createDataFrame(rows, "key string, n int, src_partition int, src_offset bigint")

    def step(acc, n):
        return (acc * 31 + n + 2**31) % 2**32 - 2**31

    want = {}
    for k, n, _, _ in rows:
        want[k] = step(want.get(k, 0), n)
    got = folds.ordered_fold(df, ["n"], lambda: 0, step, T.IntegerType())
    assert {r.key: r.acc for r in got.collect()} == want
    sums = folds.ordered_fold(df, ["n"], lambda: 0, lambda a, n: a + n, T.LongType(),
                              merge=lambda a, b: a + b, bucket_width=3)
    assert {r.key: r.acc for r in sums.collect()} == {
        k: sum(n for kk, n, _, _ in rows if kk == k) for k in ("a", "b")}


def test_peek_and_foreach_side_output(spark, scratch):
    log = _log(spark, [("k", "1"), (None, "x\ny"), ("z", None)])
    side = f"{scratch}/side"
    out = transforms.peek(log, transforms.append_lines_to(side)).collect()
    assert len(out) == 3
    lines = sorted(r.line for r in spark.read.parquet(side).collect())
    assert lines == ["key=k, value=1", "key=null, value=x\ny", "key=z, value=null"]
    printed = f"{scratch}/printed"
    transforms.for_each(log, transforms.append_lines_to(printed))
    assert spark.read.parquet(printed).count() == 3


def test_side_output_has_one_file_per_task(spark, scratch):
    log = spark.range(25_000).repartition(1).select(F.lit("k").alias("key"), F.col("id").cast("string").alias("value"))
    transforms.for_each(log, transforms.append_lines_to(f"{scratch}/lines"))
    assert len(spark.read.parquet(f"{scratch}/lines").inputFiles()) == 1
    assert spark.read.parquet(f"{scratch}/lines").distinct().count() == 25_000


def test_rows_are_counted_while_they_are_written(spark, scratch):
    rows, seen = transforms.count_passing(spark.range(10), "numbers", small=F.col("id") < 3, even=F.col("id") % 2 == 0)
    rows.write.parquet(f"{scratch}/out")
    assert seen.get == {"small": 3, "even": 5}


def test_bad_payloads_end_the_job_on_request(spark):
    log = _log(spark, [("a", _sales_json("peru", 1.0)), ("b", "{bad")])
    assert decoded(log, SALES).where("error is not null").count() == 1
    with pytest.raises(Exception, match="bad payload at 0/1"):
        decoded(log, SALES, on_error="fail").where("error is null").collect()
    assert decoded(log.limit(1), SALES, on_error="fail").where("error is null").count() == 1


def test_unique_records_deals_large_logs_into_parts(spark):
    offsets = spark.range(8_000).selectExpr("id % 4000 AS src_offset")
    log = offsets.selectExpr("string(src_offset % 7) AS key", "src_offset % 2 AS src_partition", "src_offset")
    records = unique_records(log, part_rows=200)
    sizes = records.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert records.select("src_offset").distinct().count() == sum(sizes) == 4_000
    assert len(sizes) == 40
    assert max(sizes) < 200

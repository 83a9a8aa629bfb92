"""Live jobs give the batch results whatever the order of arrival, the cut
into micro-batches, the re-deliveries and the restarts."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.numbers import wrap_int32
from tidelog.plans import accounts, merchants, numbers, sales, sensors, words
from tidelog.sources.frames import count_frames
from tidelog.sources.logs import CONSOLE_LINES, RECORD_LOG, RECORD_ORDER, table_path
from tidelog.sources.store import Change, Store
from tidelog.streaming import jobs, linked, sales_hub, takeover, windows

POSITION = ["src_partition", "src_offset"]

# Every key, sale, click, reading and console line below is made up for the tests.


def _rows(values, keys, seed):
    """Records spread over four partitions, with gaps between offsets, in random order."""
    rng = random.Random(seed)
    offsets = [0] * 4
    rows = []
    for value in values:
        partition = rng.randrange(4)
        offsets[partition] += rng.randint(1, 3)
        rows.append((rng.choice(keys), value, partition, offsets[partition], datetime(2026, 10, 1)))
    rng.shuffle(rows)
    return rows


def _feed(spark, rows, folder, run, cuts=2):
    """Deliver `rows` in parts, each with copies of earlier records, and restart the job after each."""
    bounds = [len(rows) * cut // cuts for cut in range(cuts + 1)]
    for first, last in zip(bounds, bounds[1:]):
        part = rows[first:last] + rows[:first][::7]
        spark.createDataFrame(part, RECORD_LOG).coalesce(1).write.mode("append").parquet(folder)
        run()


def _same(got, want):
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.select(got.columns).collect()))


def _sales(seed):
    rng = random.Random(seed)
    broken = [None, "null", "{bad", '{"country":"a\\x"}']
    good = ['{"country":"%s","amount":%d}' % (c, n) for c in ("brazil", "peru", "chile") for n in range(1, 30)]
    return [rng.choice(broken) if rng.random() < 0.15 else rng.choice(good) for _ in range(150)]


LINES = ["Alpha beta  GAMMA", "beta ", "", None, "alpha, delta alpha"] * 15
SALES = _rows(_sales(4), ["a1", "a2", "a3", "a4", None], seed=4)
NUMBERS = _rows([str(n % 9) for n in range(150)] + ["x"], ["hot"] * 5 + ["a", None], seed=1)
TEXTS = _rows(LINES, [None, "d"], seed=2)
CLICKS = _rows(['{"place":"%s"}' % place for place in ("ORDER", "MENU", "CART", "menu")] * 20 + ["{bad"], ["m1", "m2", None], seed=5)
READINGS = _rows(
    ['{"station":"S%d","temperature":%d.5,"timestamp":%d}' % (n % 3, 20 + n % 10, n) for n in range(60)] + ["{bad"], ['"S0"'], seed=9
)

WORDS = replace(jobs.WORDS, bucket_width=16)
COUNTRIES = replace(jobs.COUNTRIES, bucket_width=16)


def _words(view):
    return WORDS.read(view).select(*POSITION, "pos", "word", "count")


def _word_job(spark, source, folder, **options):
    return jobs.run_word_count(spark, source, folder, counts=WORDS, **options)


def _country_job(spark, source, folder, **options):
    return jobs.run_table_aggregate(spark, source, folder, totals=COUNTRIES, **options)


def _fold_job(spark, source, folder, **options):
    return jobs.run_fold(spark, source, folder, lambda: 0, numbers.hash31, T.IntegerType(), bucket_width=16, **options)


CASES = {
    "copy": (NUMBERS, "number_log", jobs.run_copy, lambda v: v.log("records"), numbers.copy_log),
    "filter": (NUMBERS, "number_log", jobs.run_number_transforms, lambda v: v.log("filter"), numbers.filter_values),
    "pieces": (TEXTS, "text_lines", jobs.run_comma_pieces, lambda v: v.log("pieces"), words.flat_map_values_job),
    "countries": (SALES, "sale_log", jobs.run_country_routing, lambda v: v.log("routes"), sales.branch_by_key),
    "alarms": (READINGS, "temperature_log", jobs.run_temperature_alarm, lambda v: v.log("alarms"), sensors.temperature_alarm),
    "clicks": (CLICKS, "merchant_click_log", jobs.run_merchant_routing, lambda v: v.log("routes"), merchants.merchant_routing),
    "merchants": (
        CLICKS,
        "merchant_click_log",
        jobs.run_merchant_tables,
        lambda v: v.table(jobs.MERCHANT_TABLES).select("table", "key", "last.place", "last.src_partition", "last.src_offset"),
        merchants.stream_to_table,
    ),
    "snapshot": (SALES, "sale_log", jobs.run_table_snapshot, jobs.present_sales, sales.table_snapshot),
    "count": (NUMBERS, "number_log", jobs.run_count_by_key, jobs.COUNTS.read, numbers.count_changelog),
    "sum": (
        NUMBERS,
        "number_log",
        jobs.run_reduce_sum,
        lambda v: jobs.INT_SUMS.read(v).withColumn("total", wrap_int32("total")),
        numbers.reduce_changelog,
    ),
    "sales": (SALES, "sale_log", jobs.run_sales_totals, jobs.SALE_SUMS.read, sales.sales_aggregate_changelog),
    "words": (TEXTS, "text_lines", _word_job, _words, words.word_count_changelog),
    "regrouped": (
        SALES,
        "account_sale_log",
        _country_job,
        lambda v: COUNTRIES.read(v).select(*POSITION, "seq", "country", jobs.country_total()),
        accounts.table_aggregate_changelog,
    ),
    "fold": (NUMBERS, "number_log", _fold_job, lambda v: jobs.folded(v, T.IntegerType()), numbers.udf_fold),
}


@pytest.mark.parametrize("case", CASES)
def test_live_equals_batch(spark, scratch, case):
    rows, log, run, read, batch = CASES[case]
    source, folder = f"{scratch}/source", f"{scratch}/live"
    _feed(spark, rows, source, lambda: run(spark, source, folder, files_per_batch=1))
    spark.createDataFrame(rows, RECORD_LOG).write.parquet(table_path(f"{scratch}/batch", log))
    _same(read(Store(spark, folder).view()), batch(spark, f"{scratch}/batch"))


def test_country_totals_keep_emptied_countries(spark, scratch):
    sale = '{"country":"%s","amount":%s}'
    values = [sale % ("peru", "1e33"), sale % ("chile", "1e-7"), None, sale % ("chile", "2.5"), sale % ("brazil", "4")]
    rows = [(f"a{k % 2}", value, 0, k, None) for k, value in enumerate(values)]
    source = f"{scratch}/source"

    def run():
        _country_job(spark, source, f"{scratch}/each")
        jobs.run_country_totals(spark, source, f"{scratch}/coalesced")

    _feed(spark, rows, source, run, cuts=3)
    spark.createDataFrame(rows, RECORD_LOG).write.parquet(table_path(f"{scratch}/batch", "account_sale_log"))
    want = accounts.table_aggregate(spark, f"{scratch}/batch")
    assert {row.country: row.total for row in want.collect()} == {"peru": 0.0, "chile": 2.5, "brazil": 4.0}
    _same(COUNTRIES.current(Store(spark, f"{scratch}/each").view()).select("country", jobs.country_total()), want)
    reported = Store(spark, f"{scratch}/coalesced").view().log("totals")
    _same(reported.groupBy("country").agg(F.max_by("total", "batch_id").alias("total")), want)


def test_late_record_rewrites_only_its_bucket(spark, scratch):
    rows = [("k", "x", 0, offset, None) for offset in range(64)]
    counts = replace(jobs.COUNTS, bucket_width=16)

    def handle(records, change):
        counts.update(change, records.select("key", *POSITION, F.lit(1).cast("bigint").alias("count")))

    source, folder = f"{scratch}/source", f"{scratch}/live"
    for part in (rows[:40] + rows[41:50], rows[50:], rows[40:41]):
        spark.createDataFrame(part, RECORD_LOG).write.mode("append").parquet(source)
        jobs.follow_records(spark, source, folder, handle)
    view = Store(spark, folder).view()
    written = view.log("counts").groupBy("batch").agg(F.count("*"), F.min("src_offset"), F.max("src_offset")).orderBy("batch").collect()
    assert [tuple(row) for row in written] == [(0, 49, 0, 49), (1, 14, 50, 63), (2, 16, 32, 47)]
    assert [row["count"] for row in counts.read(view).orderBy("src_offset").collect()] == list(range(1, 65))

    assert len(counts.merge_log(Store(spark, folder))) == 3
    merged = Store(spark, folder).view()
    assert merged.log("counts").count() == 64  # rows of the rewritten bucket are gone
    spark.createDataFrame([("k", "x", 1, 20, None)], RECORD_LOG).write.mode("append").parquet(source)
    jobs.follow_records(spark, source, folder, handle)
    assert [row["count"] for row in counts.read(merged).orderBy("src_offset").collect()] == list(range(1, 65))
    again = counts.read(Store(spark, folder).view()).orderBy(*RECORD_ORDER)
    assert [row["count"] for row in again.collect()] == list(range(1, 66))


@pytest.mark.parametrize("committed", [False, True])
def test_crash_around_a_commit(spark, scratch, monkeypatch, committed):
    source, folder = f"{scratch}/source", f"{scratch}/live"
    spark.createDataFrame(CLICKS, RECORD_LOG).write.parquet(source)
    commit = Change.commit

    def crash(change):
        if committed:
            commit(change)
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patched:
        patched.setattr(Change, "commit", crash)
        with pytest.raises(Exception, match="stopped on purpose"):
            jobs.run_merchant_counts(spark, source, folder)
    assert (Store(spark, folder).last() is not None) == committed
    jobs.run_merchant_counts(spark, source, folder)
    spark.createDataFrame(CLICKS, RECORD_LOG).write.parquet(table_path(f"{scratch}/batch", "merchant_click_log"))
    counts = Store(spark, folder).view().table(jobs.MERCHANT_COUNTS)
    for counter, job in ((jobs.ORDER_COUNTER, merchants.merchant_order_count), (jobs.MENU_COUNTER, merchants.merchant_menu_count)):
        _same(counts.where(F.col("counter") == counter).select("key", "count"), job(spark, f"{scratch}/batch"))


def test_job_that_keeps_running(spark, scratch):
    source = f"{scratch}/source"
    spark.createDataFrame(TEXTS[:30], RECORD_LOG).write.parquet(source)
    query = jobs.run_word_count_coalesced(spark, source, f"{scratch}/live", available_now=False)
    try:
        query.processAllAvailable()
        spark.createDataFrame(TEXTS[20:], RECORD_LOG).write.mode("append").parquet(source)
        query.processAllAvailable()
    finally:
        query.stop()
    spark.createDataFrame(TEXTS, RECORD_LOG).write.parquet(table_path(f"{scratch}/batch", "text_lines"))
    view, want = Store(spark, f"{scratch}/live").view(), words.word_count(spark, f"{scratch}/batch")
    _same(view.table(jobs.WORD_COUNTS), want)
    updates = view.log("updates")
    assert updates.count() == updates.select("word", "batch_id").distinct().count() > want.count()
    _same(updates.groupBy("word").agg(F.max_by("count", "batch_id").alias("count")), want)


def test_counts_of_records_come_with_the_outputs(spark, scratch):
    source = f"{scratch}/source"
    spark.createDataFrame(CLICKS, RECORD_LOG).write.parquet(source)
    jobs.run_merchant_routing(spark, source, f"{scratch}/live")
    metrics = Store(spark, f"{scratch}/live").view().metrics
    assert metrics["payloads"] == {"good": 80, "bad": 1}
    assert metrics["routes"] == {merchants.ORDER_ROUTE: 20, merchants.MENU_ROUTE: 20, merchants.UNKNOWN_ROUTE: 40}


def test_memory_of_seen_records_is_small(spark, scratch):
    source, folder = f"{scratch}/source", f"{scratch}/live"
    log = spark.range(1_000_000).select(
        F.lit("k").alias("key"), F.lit("1").alias("value"), (F.col("id") % 2).cast("int").alias("src_partition"), F.col("id").alias("src_offset"), F.lit(None).cast("timestamp").alias("ts")
    )
    for part in (log, log.where("id % 1000 = 3")):
        part.write.mode("append").parquet(source)
        jobs.run_copy(spark, source, folder)
    view = Store(spark, folder).view()
    assert view.log("records").count() == 1_000_000
    assert view.table(jobs.SEEN).agg(F.sum(F.length("offsets"))).first()[0] < 300_000


# --------------------------------------------------------------- windows

HOUR, DAYS = timedelta(hours=1), timedelta(days=3)


def _counted(rows):
    """Hourly counts without records that are too late, record by record."""
    counts, high = {}, {}
    for key, value, partition, _, ts in sorted(rows, key=lambda row: (row[2], row[3])):
        start = ts.replace(minute=0, second=0)
        late = partition in high and start + HOUR + DAYS <= high[partition]
        if key is not None and value is not None and not late:
            counts[key, start] = counts.get((key, start), 0) + 1
        high[partition] = max(ts, high.get(partition, ts))
    return counts


def test_windows_close_for_each_partition(spark, scratch):
    rng = random.Random(6)
    rows = []
    for partition in range(3):
        time = datetime(2026, 10, 1)
        for offset in range(120):
            time += timedelta(minutes=rng.randrange(240))
            ts = time - timedelta(hours=rng.randrange(150)) if rng.random() < 0.3 else time
            rows.append((rng.choice(["a", "b", None]), rng.choice(["v", "v", None]), partition, offset, ts))
    order = rows[:120] + rows[120:180] + rows[240:] + rows[180:240]  # the partitions run far apart
    source, folder = f"{scratch}/source", f"{scratch}/live"
    _feed(spark, order, source, lambda: windows.run_windowed_count(spark, source, folder), cuts=5)
    view = Store(spark, folder).view()
    got = {(row.key, row.window_start): row["count"] for row in windows.window_counts(view).collect()}
    assert got == _counted(rows)
    assert sum(got.values()) < sum(row[0] is not None and row[1] is not None for row in rows)
    marks = {row.src_partition: row.high for row in view.table(windows.MARKS).collect()}
    still_open = view.table(windows.OPEN).collect()
    assert still_open and all(row.window_start + HOUR + DAYS > marks[row.src_partition] for row in still_open)


# --------------------------------------------------------------- several jobs


def test_takeover_loads_the_start_counts_once(spark, scratch, monkeypatch):
    top = 2**63 - 1
    counts = spark.createDataFrame([("alpha", 5), ("gone", 7), ("beta", top), ("Old", 2)], "word string, count bigint")
    frames = count_frames(counts, "counts").withColumns({"partition": F.lit(0), "offset": F.monotonically_increasing_id()})
    last = frames.where("decode(key, 'UTF-8') = 'gone'").withColumns({"value": F.lit(None).cast("binary"), "offset": F.lit(2**60)})
    short = frames.limit(1).withColumns({"value": F.lit(b"abc"), "offset": F.lit(2**61)})
    frames = frames.unionByName(last).unionByName(short).withColumn("topic", F.lit("counts-long"))
    source, folder = f"{scratch}/source", f"{scratch}/live"
    spark.createDataFrame(TEXTS[:1], RECORD_LOG).write.parquet(source)

    def run():
        takeover.run_word_count_takeover(spark, frames, "counts-long", source, folder)

    with monkeypatch.context() as patched:
        patched.setattr(Change, "commit", lambda change: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    _feed(spark, TEXTS, source, run)
    spark.createDataFrame(TEXTS, RECORD_LOG).write.parquet(table_path(f"{scratch}/batch", "text_lines"))
    view = Store(spark, folder).view()
    totals = {row.word: tuple(row)[1:] for row in takeover.word_totals(view).collect()}
    added = {row.word: row["count"] for row in words.word_count(spark, f"{scratch}/batch").collect()}
    start = {"alpha": 5, "beta": top, "Old": 2}
    assert totals == {
        word: (start.get(word, 0), n := added.get(word, 0), (start.get(word, 0) + n + 2**63) % 2**64 - 2**63) for word in {*start, *added}
    }
    assert view.log("bad_frames").count() == 1


def test_linked_jobs_pass_on_each_line_once(spark, scratch):
    lines = ['m1:{"place":"ORDER"}', 'm1 :{"place":"ORDER"}\r', 'm2:{"place":"MENU"}', ':{"place":"ORDER"}', "m1:17", "no colon", 'm1:{"place":"ORDER"}']
    source, folder = f"{scratch}/lines", f"{scratch}/chain"
    for number in range(3):
        rows = [(number * 10 + k, line) for k, line in enumerate(lines)]
        spark.createDataFrame(rows, CONSOLE_LINES).write.mode("append").parquet(source)
        if number == 0:  # only the first job runs
            linked.run_console_ingest(spark, source, f"{folder}/events")
        else:
            linked.run_merchant_event_chain(spark, source, folder)
    counts = {(row.counter, row.key): row["count"] for row in linked.chain_counts(spark, folder).collect()}
    order, menu = jobs.ORDER_COUNTER, jobs.MENU_COUNTER
    assert counts == {(order, "m1"): 6, (order, "m1 "): 3, (order, ""): 3, (menu, "m2"): 3}
    assert Store(spark, f"{folder}/routes").view().log("quarantine").count() == 6


def test_sales_hub_equals_its_four_jobs(spark, scratch):
    source, folder, batch = f"{scratch}/source", f"{scratch}/hub", f"{scratch}/batch"
    keyed = [("brazil" if key == "a1" else key, *rest) for key, *rest in SALES]
    _feed(spark, keyed, source, lambda: sales_hub.run_sales_hub(spark, source, folder))
    spark.createDataFrame(keyed, RECORD_LOG).write.parquet(table_path(batch, "sale_log"))
    got = sales_hub.sales_by_key(Store(spark, folder).view())
    _same(got.select("key", "count"), sales.sales_count(spark, batch))
    totals = sales.sales_aggregate(spark, batch)
    _same(got.where("total is not null").select("key", F.col("total_country").alias("country"), F.col("total").alias("amount")), totals)
    latest = got.where("present").select("key", F.col("latest_country").alias("country"), F.col("latest_amount").alias("amount"))
    _same(latest, sales.table_snapshot(spark, batch))
    routed = Store(spark, folder).view().log("routes").where("key is not null").groupBy("key", "route").count()
    _same(got.select("key", "route", "count"), routed)

"""Results over time: daily country totals, high-temperature episodes and folds in parts, against plain loops."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelog.operators.tables import signed_parts
from tidelog.plans import accounts, numbers, sensors
from tidelog.sources.logs import RECORD_LOG, unique_records


def _totals_by_day(rows, days):
    """(day, country) -> (accounts, total), from all records anew for every day."""
    expected = {}
    rows = sorted(rows, key=lambda r: (r.src_offset, r.src_partition))
    for day in days:
        state = {r.key: r for r in rows if r.day <= day}
        groups = defaultdict(list)
        for r in state.values():
            if not r.tombstone and r.country is not None and r.amount is not None:
                groups[r.country].append(r.amount)
        expected |= {(day, country): (len(amounts), sum(amounts)) for country, amounts in groups.items()}
    return expected


def test_country_totals_of_every_day(spark, sf001, scratch):
    updates = accounts.account_updates(spark, sf001, scratch).withColumn("day", accounts.utc_day("ts"))
    days = sorted(r.day for r in spark.read.parquet(f"{sf001}/account_sale_log.parquet").select(accounts.utc_day("ts").alias("day")).distinct().collect())
    want = _totals_by_day(unique_records(updates).collect(), days)
    got = {(r.day, r.country): (r.accounts, r.total) for r in accounts.country_totals_history(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for place, (count, total) in want.items():
        assert got[place] == (count, pytest.approx(total, abs=1e-4)), place
    today = {country: total for (day, country), (_, total) in got.items() if day == days[-1]}
    current = {r.country: r.total for r in accounts.table_aggregate(spark, sf001).collect()}
    assert {country: current[country] for country in today} == pytest.approx(today, abs=1e-4)


def test_late_sale_counts_from_its_own_day(spark, scratch):
    """Made-up sales: one arrives late, one is late and already replaced, and one day has none at all."""

    def sale(key, value, offset, day):
        return key, value, 0, offset, datetime(2026, 1, day, 12, tzinfo=timezone.utc)

    rows = [
        sale("a", '{"country":"peru","amount":5}', 1, 2),
        sale("a", '{"country":"chile","amount":7}', 2, 5),
        sale("a", '{"country":"peru","amount":9}', 3, 1),  # late, and the last one in order
        sale("b", '{"country":"chile","amount":1}', 4, 2),
        sale("b", None, 5, 5),
        sale(None, '{"country":"chile","amount":1}', 6, 6),
    ]
    spark.createDataFrame(rows, RECORD_LOG).write.parquet(f"{scratch}/account_sale_log.parquet")
    got = sorted(map(tuple, accounts.country_totals_history(spark, scratch).collect()))
    chile = [(date(2026, 1, 2), "chile", 1, 1.0)]
    assert got == sorted(chile + [(date(2026, 1, day), "peru", 1, 9.0) for day in (1, 2, 5, 6)])


def test_history_of_an_empty_log(spark, scratch):
    spark.createDataFrame([], RECORD_LOG).write.parquet(f"{scratch}/account_sale_log.parquet")
    assert accounts.country_totals_history(spark, scratch).collect() == []


def test_retracted_amounts_leave_nothing(spark):
    rows = spark.createDataFrame([(1, 0.1), (1, 0.7), (-1, 0.1), (-1, 0.7)], "sign int, amount double")
    exact, rest = signed_parts(F.col("amount"))
    assert tuple(rows.agg(F.sum(exact).cast("double"), F.sum(rest)).first()) == (0.0, 0.0)


def _episodes(rows, threshold):
    found = []
    for station, readings in groupby(sorted(rows), key=lambda r: r[0]):
        running = None
        for moment, same in groupby(readings, key=lambda r: r[1]):
            heat = [temperature for _, _, temperature in same]
            if max(heat) <= threshold:
                running = None
                continue
            if running is None:
                running = [station, moment, moment, 0, max(heat)]
                found.append(running)
            running[2] = moment
            running[3] += sum(t > threshold for t in heat)
            running[4] = max(running[4], *heat)
    return sorted(map(tuple, found))


def test_episodes_equal_a_plain_loop(spark, sf001):
    decoded = sensors.temperature_decode(spark, sf001).where("error IS NULL AND station IS NOT NULL AND timestamp <> 0")
    rows = [(r.station, r.timestamp, r.temperature) for r in decoded.collect()]
    got = sensors.temperature_episodes(spark, sf001)
    assert sorted(map(tuple, got.collect())) == _episodes(rows, sensors.ALARM_ABOVE)
    alarms = sensors.temperature_alarm(spark, sf001).where("timestamp <> 0").count()
    assert got.agg(F.sum("alarms")).first()[0] == alarms


def test_episodes_across_long_times(spark):
    """Made-up readings: silence doesn't end an episode, equal times are one moment, times may be negative."""
    day = int(timedelta(days=1).total_seconds())
    rows = [("s", -5, 26.0), ("s", 3, 30.0), ("s", 3, 20.0), ("s", 9 * day, 25.5), ("s", 9 * day + 1, 25.0),
            ("s", 20 * day, 40.0), ("t", 20 * day, 40.0), ("u", 1, 25.0)]
    got = sensors.episodes(spark.createDataFrame(rows[::-1], "station string, timestamp long, temperature double"))
    assert sorted(map(tuple, got.collect())) == [
        ("s", -5, 9 * day, 3, 30.0), ("s", 20 * day, 20 * day, 1, 40.0), ("t", 20 * day, 20 * day, 1, 40.0)]


@pytest.mark.parametrize("part_offsets", [1, 50, 1 << 20])
def test_fold_in_parts_equals_serial_fold(spark, sf001, part_offsets):
    whole = {r.key: r.acc for r in numbers.udf_fold(spark, sf001).collect()}
    parts = numbers.udf_fold_merged(spark, sf001, part_offsets=part_offsets).collect()
    assert {r.key: r.acc for r in parts} == whole
    counted = {r.key: r.n for r in parts}
    good = unique_records(numbers.number_records(spark, sf001).where("key IS NOT NULL AND n IS NOT NULL"))
    assert counted == {r.key: r["count"] for r in good.groupBy("key").count().collect()}


def test_fold_in_parts_with_another_merge(spark, scratch):
    """A made-up fold that keeps the first and last value of each key."""
    rows = [("k", str(n), 0, n, None) for n in (4, 8, 15, 16, 23)]
    spark.createDataFrame(rows, RECORD_LOG).write.parquet(f"{scratch}/number_log.parquet")
    got = numbers.udf_fold_merged(
        spark,
        scratch,
        start=lambda: {"first": None, "last": None},
        step=lambda state, n: {"first": n if state["first"] is None else state["first"], "last": n},
        merge=lambda before, after: {"first": before["first"], "last": after["last"]},
        state_type=StructType.fromDDL("first int, last int"),
        part_offsets=10,
    )
    assert [tuple(r) for r in got.collect()] == [("k", 4, 23)]

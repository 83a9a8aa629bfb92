"""Live, restartable jobs over record logs read as streams.

Every job follows a log folder from its earliest file and keeps outputs and
progress in a folder of its own (see `tidelog.sources.store`).  Running a job
again with the same folder goes on where it stopped.  The outputs of a
micro-batch become visible together and once, and each record is used once,
however the log is cut, and however often, late or out of order records arrive.

All `run_*` functions take the options of `follow`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidelog.functions.numbers import TWO_32
from tidelog.functions.payloads import CLICK, SALES, TEMPERATURE
from tidelog.functions.text import lower_text, split_keep_all
from tidelog.operators.aggregates import count_per_key
from tidelog.operators.folds import resumed_fold
from tidelog.operators.running import DEFAULT_BUCKET_WIDTH
from tidelog.operators.tables import signed_deltas, signed_parts, snap_zero, table_updates, with_replaced
from tidelog.plans.common import decoded
from tidelog.plans.merchants import MENU_COUNTER, MENU_ROUTE, ORDER_COUNTER, ORDER_ROUTE, UNKNOWN_ROUTE, route_clicks
from tidelog.plans.numbers import parsed, scaled, without_123
from tidelog.plans.sales import refuse_missing_amounts, route_sales
from tidelog.plans.sensors import alarm_readings
from tidelog.plans.words import comma_pieces, word_tokens
from tidelog.sources.logs import RECORD_LOG, RECORD_ORDER, stream_log, unique_records
from tidelog.sources.store import Change, Store, Table, View
from tidelog.streaming.changelog import Changelog

POSITION = ["src_partition", "src_offset"]
Handler = Callable[[DataFrame, Change], None]

#: Positions of all records used so far: one bit for each offset.
SEEN = Table(
    "seen", ("src_partition", "chunk"), {"offsets": "bitmap_or_agg(offsets)"}, "src_partition int, chunk bigint, offsets binary"
)


def follow(stream: DataFrame, store: Store, handle: Handler, available_now: bool = True) -> StreamingQuery:
    """Run `handle(batch, change)` for each micro-batch and commit its outputs.

    Stops when everything present is read; with `available_now=False` it keeps
    running, and the returned query stops it.
    """

    def run(batch: DataFrame, number: int) -> None:
        last = store.last()
        if last is not None and number <= last:
            return  # committed just before a crash
        spark = batch.sparkSession
        spark.conf.set("spark.sql.adaptive.enabled", "true")  # streams switch it off, for stateful operators
        change = store.change(number, spark)
        handle(batch, change)
        change.commit()

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{store.folder}/checkpoint")
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def first_deliveries(batch: DataFrame, change: Change) -> DataFrame:
    """Records of a micro-batch that no earlier one held, each once; remembers them."""
    places = {"chunk": F.bitmap_bucket_number("src_offset"), "bit": F.bitmap_bit_position("src_offset")}
    rows = unique_records(batch).withColumns(places)
    keys = list(SEEN.keys)
    byte = F.conv(F.hex(F.substring("offsets", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    seen = F.coalesce(F.call_function("shiftright", byte, (F.col("bit") % 8).cast("int")).bitwiseAND(F.lit(1)) == 1, F.lit(False))
    fresh = change.keep(rows.join(change.table(SEEN, only=rows), keys, "left").where(~seen).drop("offsets"))
    change.merge(SEEN, fresh.groupBy(*keys).agg(F.bitmap_construct_agg("bit").alias("offsets")))
    return fresh.drop("chunk", "bit")


def follow_records(
    spark: SparkSession,
    source: str,
    folder: str,
    handle: Handler,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Follow the record log `source` and hand each record to `handle` once; a micro-batch reads at most `files_per_batch` new files."""

    def once(batch: DataFrame, change: Change) -> None:
        handle(first_deliveries(batch, change), change)

    return follow(stream_log(spark, source, RECORD_LOG, files_per_batch), Store(spark, folder), once, available_now)


def quarantine_bad(rows: DataFrame, change: Change) -> DataFrame:
    """Rows without an error; the others go to the quarantine log."""
    rows = change.keep(rows)
    bad = F.col("error").isNotNull()
    change.append("quarantine", change.observe("payloads", rows, good=~bad, bad=bad).where(bad))
    return rows.where(~bad)


# --------------------------------------------------------------- record by record


def run_copy(spark: SparkSession, source: str, folder: str, **options) -> StreamingQuery:
    """Copy a log to the log `records`, unchanged."""
    return follow_records(spark, source, folder, lambda records, change: change.append("records", records), **options)


def run_number_transforms(spark: SparkSession, source: str, folder: str, **options) -> StreamingQuery:
    """Filter, doubling and tripling of integer texts, to the logs `filter`, `map` and `map-values`."""

    def handle(records: DataFrame, change: Change) -> None:
        good = quarantine_bad(parsed(records), change)
        for name, rows in (("filter", without_123(good)), ("map", scaled(good, 2)), ("map-values", scaled(good, 3))):
            change.append(name, rows)

    return follow_records(spark, source, folder, handle, **options)


def run_comma_pieces(spark: SparkSession, source: str, folder: str, **options) -> StreamingQuery:
    """Values split on commas, to the log `pieces`."""

    def handle(records: DataFrame, change: Change) -> None:
        change.append("pieces", comma_pieces(records.where(F.col("value").isNotNull())))

    return follow_records(spark, source, folder, handle, **options)


def run_country_routing(spark: SparkSession, source: str, folder: str, **options) -> StreamingQuery:
    """Sales routed by key, to the log `routes` with one folder per route."""

    def handle(records: DataFrame, change: Change) -> None:
        routed = route_sales(quarantine_bad(decoded(records, SALES), change))
        change.append("routes", routed.select("route", "key", "value", *POSITION), by="route")

    return follow_records(spark, source, folder, handle, **options)


def run_temperature_alarm(spark: SparkSession, source: str, folder: str, **options) -> StreamingQuery:
    """Readings above the threshold, to the log `alarms`."""

    def handle(records: DataFrame, change: Change) -> None:
        readings = decoded(records, TEMPERATURE)
        hot = alarm_readings(readings)
        alarms = quarantine_bad(hot.unionByName(readings.where(F.col("error").isNotNull())), change)
        change.append("alarms", alarms.select("key", "station", "temperature", "timestamp", *POSITION))

    return follow_records(spark, source, folder, handle, **options)


# --------------------------------------------------------------- merchant clicks

MERCHANT_COUNTS = Table(
    "counts", ("counter", "key"), {"count": "sum(count)"}, "counter string, key string, count bigint"
)
MERCHANT_TABLES = Table(
    "latest",
    ("table", "key"),
    {"last": "max(last)"},
    "table string, key string, last struct<src_offset:bigint,src_partition:int,place:string>",
)


def _routed_clicks(records: DataFrame, change: Change) -> DataFrame:
    return route_clicks(quarantine_bad(decoded(records, CLICK), change))


def _append_routes(routed: DataFrame, change: Change) -> None:
    by_route = {name: F.col("route") == F.lit(name) for name in (ORDER_ROUTE, MENU_ROUTE, UNKNOWN_ROUTE)}
    change.append("routes", change.observe("routes", routed.select("route", "key", "value", *POSITION), **by_route), by="route")


def run_merchant_routing(spark: SparkSession, source: str, folder: str, **options) -> StreamingQuery:
    """Clicks routed by place, to the log `routes` with one folder per route."""
    return follow_records(
        spark, source, folder, lambda records, change: _append_routes(_routed_clicks(records, change), change), **options
    )


def click_counts(routed: DataFrame) -> DataFrame:
    """Orders and menu views per merchant, each under its counter's name."""
    counter = F.when(F.col("route") == F.lit(ORDER_ROUTE), F.lit(ORDER_COUNTER)).when(
        F.col("route") == F.lit(MENU_ROUTE), F.lit(MENU_COUNTER)
    )
    counted = routed.withColumn("counter", counter).where(F.col("counter").isNotNull() & F.col("key").isNotNull())
    return counted.groupBy("counter", "key").agg(F.count(F.lit(1)).alias("count"))


def run_merchant_counts(spark: SparkSession, source: str, folder: str, **options) -> StreamingQuery:
    """Order and menu counters per merchant, in the table `MERCHANT_COUNTS`."""

    def handle(records: DataFrame, change: Change) -> None:
        change.merge(MERCHANT_COUNTS, click_counts(_routed_clicks(records, change)))

    return follow_records(spark, source, folder, handle, **options)


def run_merchant_tables(spark: SparkSession, source: str, folder: str, **options) -> StreamingQuery:
    """Latest order and latest menu click per merchant, in the table `MERCHANT_TABLES`; other clicks go to the log `events-unknown`."""

    def handle(records: DataFrame, change: Change) -> None:
        routed = _routed_clicks(records, change)
        change.append(UNKNOWN_ROUTE, routed.where(F.col("route") == F.lit(UNKNOWN_ROUTE)).select("key", "value", *POSITION))
        table = F.when(F.col("route") == F.lit(ORDER_ROUTE), F.lit("orders")).when(F.col("route") == F.lit(MENU_ROUTE), F.lit("menus"))
        named = routed.withColumn("table", table).where(F.col("table").isNotNull() & F.col("key").isNotNull())
        change.merge(MERCHANT_TABLES, named.groupBy("table", "key").agg(F.max(F.struct(*RECORD_ORDER, "place")).alias("last")))

    return follow_records(spark, source, folder, handle, **options)


# --------------------------------------------------------------- latest sales

#: The last record of each key, deletes included, so that an older one can't bring a deleted key back.
LATEST_SALES = Table(
    "latest_sales",
    ("key",),
    {"last": "max(last)"},
    "key string, last struct<src_offset:bigint,src_partition:int,tombstone:boolean,country:string,amount:double>",
)
_SALE = [*RECORD_ORDER, "tombstone", "country", "amount"]


def _latest(updates: DataFrame) -> DataFrame:
    return updates.groupBy("key").agg(F.max(F.struct(*_SALE)).alias("last"))


def present_sales(view: View) -> DataFrame:
    """The latest sale of each key that isn't deleted."""
    latest = view.table(LATEST_SALES).select("key", "last.*")
    return latest.where(~F.col("tombstone")).select("key", "country", "amount", *POSITION)


def run_table_snapshot(spark: SparkSession, source: str, folder: str, **options) -> StreamingQuery:
    """Latest sale per key, in the table `LATEST_SALES`."""

    def handle(records: DataFrame, change: Change) -> None:
        change.merge(LATEST_SALES, _latest(table_updates(quarantine_bad(decoded(records, SALES), change))))

    return follow_records(spark, source, folder, handle, **options)


COUNTRY_TOTALS = Table(
    "country_totals",
    ("country",),
    {"exact": "cast(sum(exact) as decimal(38,6))", "rest": "sum(rest)"},
    "country string, exact decimal(38,6), rest double",
)


def run_country_totals(spark: SparkSession, source: str, folder: str, **options) -> StreamingQuery:
    """Totals over each account's latest sale, to the log `totals` once per touched country and micro-batch.

    A country that no account names any more is reported with 0.
    """

    def handle(records: DataFrame, change: Change) -> None:
        latest = change.keep(_latest(table_updates(quarantine_bad(decoded(records, SALES), change))))
        before = change.table(LATEST_SALES, only=latest)
        moved = latest.join(before.withColumnRenamed("last", "old"), "key", "left")
        moved = moved.where(F.col("old").isNull() | (F.col("old") < F.col("last")))
        sides = F.array(
            F.struct(F.lit(-1).alias("sign"), F.col("old").alias("sale")), F.struct(F.lit(1).alias("sign"), F.col("last").alias("sale"))
        )
        signed = moved.select(F.inline(sides)).select("sign", "sale.*").where("not tombstone and country is not null and amount is not null")
        exact, rest = signed_parts(F.col("amount"))
        changed = change.keep(signed.groupBy("country").agg(F.sum(exact).alias("exact"), F.sum(rest).alias("rest")))
        change.merge(LATEST_SALES, latest)
        change.merge(COUNTRY_TOTALS, changed)
        total = snap_zero(F.col("exact").cast("double") + F.col("rest"))
        totals = change.table(COUNTRY_TOTALS, only=changed).select("country", total.alias("total"))
        change.append("totals", totals.withColumn("batch_id", F.lit(change.number).cast("bigint")))

    return follow_records(spark, source, folder, handle, **options)


# --------------------------------------------------------------- running totals

_TOKEN_ORDER = ("src_offset", "src_partition", "pos")
COUNTS = Changelog("counts", {"count": "bigint"})
INT_SUMS = Changelog("sums", {"total": "bigint"}, modulus=TWO_32)
SALE_SUMS = Changelog("sales", {"amount": "double"})
WORDS = Changelog("words", {"count": "bigint"}, key="word", order=_TOKEN_ORDER)


def _keyed(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("key").isNotNull())


def run_count_by_key(spark: SparkSession, source: str, folder: str, **options) -> StreamingQuery:
    """Running count per key of records with a value, in the changelog `COUNTS`."""

    def handle(records: DataFrame, change: Change) -> None:
        counted = _keyed(records).where(F.col("value").isNotNull())
        COUNTS.update(change, counted.select("key", *POSITION, F.lit(1).cast("bigint").alias("count")))

    return follow_records(spark, source, folder, handle, **options)


def run_sales_count(spark: SparkSession, source: str, folder: str, **options) -> StreamingQuery:
    """Running count per key of sales and deletes, in the changelog `COUNTS`."""

    def handle(records: DataFrame, change: Change) -> None:
        good = quarantine_bad(decoded(records, SALES), change)
        COUNTS.update(change, _keyed(good).select("key", *POSITION, F.lit(1).cast("bigint").alias("count")))

    return follow_records(spark, source, folder, handle, **options)


def run_reduce_sum(spark: SparkSession, source: str, folder: str, **options) -> StreamingQuery:
    """Running integer sum per key, in the changelog `INT_SUMS`."""

    def handle(records: DataFrame, change: Change) -> None:
        good = quarantine_bad(parsed(_keyed(records)), change)
        INT_SUMS.update(change, good.select("key", *POSITION, F.col("n").cast("bigint").alias("total")))

    return follow_records(spark, source, folder, handle, **options)


def run_sales_totals(spark: SparkSession, source: str, folder: str, **options) -> StreamingQuery:
    """Running sales total per key, in the changelog `SALE_SUMS`."""

    def handle(records: DataFrame, change: Change) -> None:
        good = quarantine_bad(refuse_missing_amounts(decoded(_keyed(records), SALES)), change).where(~F.col("tombstone"))
        SALE_SUMS.update(change, good.select("key", *POSITION, "country", "amount"))

    return follow_records(spark, source, folder, handle, **options)


def run_word_count(
    spark: SparkSession, source: str, folder: str, split: Callable = split_keep_all, counts: Changelog = WORDS, **options
) -> StreamingQuery:
    """Running count per word, in the changelog `counts`."""

    def handle(records: DataFrame, change: Change) -> None:
        tokens = word_tokens(records.where(F.col("value").isNotNull()), split)
        counts.update(change, tokens.withColumn("count", F.lit(1).cast("bigint")))

    return follow_records(spark, source, folder, handle, **options)


WORD_COUNTS = Table("word_counts", ("word",), {"count": "sum(count)"}, "word string, count bigint")


def _word_increments(records: DataFrame) -> DataFrame:
    words = records.select(F.explode(split_keep_all(lower_text("value"))).alias("word"))
    return count_per_key(words, "word")


def run_word_count_coalesced(spark: SparkSession, source: str, folder: str, **options) -> StreamingQuery:
    """Word counts in a table, and in the log `updates` once per changed word and micro-batch."""

    def handle(records: DataFrame, change: Change) -> None:
        increments = change.keep(_word_increments(records))
        change.merge(WORD_COUNTS, increments)
        counts = change.table(WORD_COUNTS, only=increments)
        change.append("updates", counts.withColumn("batch_id", F.lit(change.number).cast("bigint")))

    return follow_records(spark, source, folder, handle, **options)


# --------------------------------------------------------------- regrouped table

#: Country totals after every retraction and addition.
COUNTRIES = Changelog(
    "countries", {"exact": "decimal(38,6)", "rest": "double"}, key="country", order=("src_offset", "src_partition", "seq")
)


def run_table_aggregate(
    spark: SparkSession, source: str, folder: str, totals: Changelog = COUNTRIES, **options
) -> StreamingQuery:
    """Country totals over the accounts' latest sales, in the changelog `totals`.

    The table `LATEST_SALES` keeps each account's value, which its next sale
    retracts.  A late sale comes between two others: it retracts the one before
    it, and the one after it now retracts the late one.
    """

    def handle(records: DataFrame, change: Change) -> None:
        updates = table_updates(quarantine_bad(decoded(records, SALES), change)).select("key", *_SALE)
        known = change.keep(change.table(LATEST_SALES, only=updates))
        first = updates.groupBy("key").agg(F.min(F.struct(*RECORD_ORDER)).alias("first"))
        end = F.struct(F.col("last.src_offset"), F.col("last.src_partition"))
        late = change.keep(known.join(first, "key").where(F.col("first") < end).select("key"))
        older = known.join(late, "key", "left_anti").select("key", "last.*")
        if not late.isEmpty():
            older = older.unionByName(change.log("account_updates").join(late, "key", "left_semi"))
        change.append("account_updates", updates)
        change.merge(LATEST_SALES, _latest(updates))
        together = updates.withColumn("new", F.lit(True)).unionByName(older.withColumn("new", F.lit(False)))
        chained = change.keep(with_replaced(together, ["tombstone", "country", "amount", "new"], bucket_width=totals.bucket_width))
        exact, rest = signed_parts(F.col("amount"))
        deltas = signed_deltas(chained, "country", "amount", new="new").withColumnRenamed("group", "country")
        deltas = deltas.select("country", *POSITION, "seq", exact.cast("decimal(38,6)").alias("exact"), rest.alias("rest"))
        replaced = chained.where(~F.col("new") & F.col("_prev.new")).select(*RECORD_ORDER, F.lit(0).alias("seq"))
        totals.update(change, deltas, replaced)

    return follow_records(spark, source, folder, handle, **options)


def country_total() -> Column:
    """The total of a row of `COUNTRIES`."""
    return snap_zero(F.col("exact").cast("double") + F.col("rest")).alias("total")


# --------------------------------------------------------------- ordered folds


def fold_states(acc_type: T.DataType) -> Table:
    """Accumulators of a fold at the end of each bucket of offsets; those of the newest micro-batch count."""
    kind = acc_type.simpleString()
    return Table(
        "folds", ("key", "bucket"), {"state": "max_by(state, state.batch)"}, f"key string, bucket bigint, state struct<batch:bigint,acc:{kind}>"
    )


def run_fold(
    spark: SparkSession,
    source: str,
    folder: str,
    zero: Callable[[], object],
    step: Callable[[object, int], object],
    acc_type: T.DataType,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    **options,
) -> StreamingQuery:
    """Fold each key's integers in record order, whatever order they arrive in.

    The accumulator at the end of each bucket of offsets is saved.  A new
    record makes its key's fold start again from the last bucket before it.
    """
    states = fold_states(acc_type)

    def handle(records: DataFrame, change: Change) -> None:
        bucket = F.floor(F.col("src_offset") / F.lit(bucket_width)).cast("bigint")
        good = quarantine_bad(parsed(_keyed(records)), change).select("key", "n", *RECORD_ORDER, bucket.alias("bucket"))
        first = change.keep(good.groupBy("key").agg(F.min("bucket").alias("first")))
        lowest = first.agg(F.min("first")).first()[0]
        if lowest is None:
            return
        saved = change.table(states).join(first, "key").where(F.col("bucket") < F.col("first"))
        saved = saved.groupBy("key").agg(F.max_by("state.acc", "bucket").alias("acc"))
        values = good
        if states.name in change.tables:
            stored = change.log("values").where(F.col("bucket") >= lowest).join(first, "key")
            values = good.unionByName(stored.where(F.col("bucket") >= F.col("first")).drop("first"))
        folded = resumed_fold(values, saved, zero, step, acc_type, "n")
        change.append("values", good)
        batch = F.lit(change.number).cast("bigint").alias("batch")
        change.merge(states, folded.select("key", "bucket", F.struct(batch, "acc").alias("state")))

    return follow_records(spark, source, folder, handle, **options)


def folded(view: View, acc_type: T.DataType) -> DataFrame:
    """Each key's accumulator after all its records."""
    return view.table(fold_states(acc_type)).groupBy("key").agg(F.max_by("state.acc", "bucket").alias("acc"))

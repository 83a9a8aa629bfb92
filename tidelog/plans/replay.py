"""Decoding quarantined clicks again once the rules have changed, on top of outputs already written.

The first run and each replay are one commit of a `Store`: routed clicks, the
table of merchants and the quarantine always agree, also after a crash.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.payloads import CLICK
from tidelog.plans.common import decoded, new_run
from tidelog.plans.merchants import POSITION, clicks, route_clicks
from tidelog.sources.logs import unique_records
from tidelog.sources.store import Change, Store, Table

#: Log of routed clicks: route, key, value and position.
ROUTED = "routed"
#: Clicks per route and merchant, how many of them came from the quarantine, and the last one's position.
MERCHANTS = Table(
    "merchants",
    ("route", "key"),
    {"count": "sum(count)", "replayed": "sum(replayed)", "last": "max(last)"},
    "route string, key string, count long, replayed long, last struct<src_offset:long,src_partition:int>",
)
#: Clicks that can't be decoded; a repaired one leaves the table.
QUARANTINE = Table(
    "quarantine",
    ("src_partition", "src_offset"),
    {"key": "max(key)", "value": "max(value)", "error": "max(error)", "repaired": "bool_or(repaired)"},
    "src_partition int, src_offset long, key string, value string, error string, repaired boolean",
    present="NOT repaired",
)


class _Number(str):
    """A JSON number as it was written."""


def keep_members(text: str, names: set[str]) -> str:
    """A JSON object without the members not in `names`, whatever these hold; other text stays as it is.

    Repeated members all stay.  A kept object or array becomes `{}`.
    """

    def refuse(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def written(value: object) -> str:
        if isinstance(value, _Number):
            return value
        return "{}" if isinstance(value, list | tuple) else json.dumps(value)

    try:
        # Objects become tuples of pairs, which tells them from arrays.
        members = json.loads(text, object_pairs_hook=tuple, parse_int=_Number, parse_float=_Number, parse_constant=refuse)
    except (ValueError, RecursionError):
        return text
    if not isinstance(members, tuple):
        return text
    return "{" + ",".join(f"{json.dumps(name)}:{written(value)}" for name, value in members if name in names) + "}"


def without_unknown_fields(rows: DataFrame) -> DataFrame:
    """`rows` with an additional `known`: the payload reduced to the fields of a click."""
    names = {field.name for field in CLICK.fields}

    @F.pandas_udf("string")
    def known(values: pd.Series) -> pd.Series:
        return values.map(lambda text: keep_members(text, names), na_action="ignore")

    return rows.withColumn("known", known("value"))


def _add(change: Change, routed: DataFrame, replayed: bool) -> None:
    """Add routed clicks to the log and the table of merchants."""
    routed = change.keep(routed.select("route", "key", "value", *POSITION))
    change.append(ROUTED, routed)
    counts = routed.where(F.col("key").isNotNull()).groupBy("route", "key").agg(
        F.count(F.lit(1)).alias("count"),
        (F.count(F.lit(1)) * F.lit(int(replayed))).alias("replayed"),
        F.max(F.struct("src_offset", "src_partition")).alias("last"),
    )
    change.merge(MERCHANTS, counts)


def first_run(store: Store, decoded_clicks: DataFrame) -> None:
    """Route all clicks; those that can't be decoded go to the quarantine."""
    change = store.change(0)
    rows = change.keep(unique_records(decoded_clicks.select("key", "value", "tombstone", "place", "error", *POSITION)))
    _add(change, route_clicks(rows), replayed=False)
    change.merge(QUARANTINE, rows.where(F.col("error").isNotNull()).withColumn("repaired", F.lit(False)))
    change.commit()


def replay(store: Store) -> None:
    """Decode the quarantine again without unknown fields; what can be read now joins the outputs, each record once."""
    view = store.view()
    held = without_unknown_fields(view.table(QUARANTINE).select("key", "value", *POSITION))
    change = store.change(view.number + 1)
    again = change.keep(decoded(held.withColumnsRenamed({"value": "sent", "known": "value"}), CLICK))
    repaired = again.where(F.col("error").isNull()).drop("value").withColumnRenamed("sent", "value")
    _add(change, route_clicks(repaired), replayed=True)
    change.merge(QUARANTINE, repaired.withColumn("repaired", F.lit(True)))
    change.commit()


def merchants_table(store: Store) -> DataFrame:
    """Clicks per route and merchant as of the newest commit."""
    return store.view().table(MERCHANTS).select("route", "key", "count", "replayed", "last.src_partition", "last.src_offset")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the click log, then take back from quarantine the clicks whose only fault is an unknown field."""
    store = Store(spark, new_run(spark, "quarantine_replay"))
    first_run(store, clicks(spark, data_dir))
    replay(store)
    return merchants_table(store)

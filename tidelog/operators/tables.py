"""Latest-value tables with deletes, and aggregates that retract old values.

A table is read from a changelog of upserts: per key the last record in
record order wins, and a tombstone (absent value) deletes the key.  Tables can
be regrouped by a value-derived key; each upsert then retracts the key's old
contribution from its old group and adds the new one, so group aggregates
stay current (incremental view maintenance with an adder and a subtractor).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.operators.aggregates import latest_per_key
from tidelog.operators.running import DEFAULT_BUCKET_WIDTH, Measure, running_totals, with_previous
from tidelog.sources.logs import RECORD_ID, RECORD_ORDER

# Totals this close to zero are reported as exactly zero: retracting doubles
# in another order than they were added leaves rounding residue.
ZERO_TOLERANCE = 1e-6


def table_updates(decoded: DataFrame, key: str = "key") -> DataFrame:
    """Records that change a table: non-NULL key and a good or tombstone payload."""
    return decoded.where(F.col(key).isNotNull() & F.col("error").isNull())


def table_snapshot(
    updates: DataFrame,
    columns: Sequence[str],
    key: str = "key",
    deleted: str = "tombstone",
    keep_deleted: bool = False,
) -> DataFrame:
    """Per key the winning record's columns and position; deleted keys are
    dropped unless `keep_deleted`, in which case the `deleted` flag is kept."""
    latest = latest_per_key(updates, [*columns, deleted], key=key)
    if keep_deleted:
        return latest
    return latest.where(~F.col(deleted)).drop(deleted)


def compact_log(log: DataFrame, key: str = "key", purge_tombstones: bool = False) -> DataFrame:
    """Log compaction: each key's last record, unchanged; NULL keys dropped.

    A NULL value is the tombstone and is kept unless `purge_tombstones`.
    Compacting a compacted log changes nothing.
    """
    columns = [c for c in log.columns if c != key]
    out = latest_per_key(log.where(F.col(key).isNotNull()), columns, key=key).select(*log.columns)
    return out.where(F.col("value").isNotNull()) if purge_tombstones else out


def merge_upserts(
    stored: DataFrame,
    updates: DataFrame,
    columns: Sequence[str],
    key: str = "key",
    deleted: str = "tombstone",
) -> DataFrame:
    """Merge upserts and deletes into a stored table that keeps delete markers.

    The record later in record order wins whichever side it comes from, so a
    late, older upsert cannot resurrect a key deleted later.  Returns the new
    table with delete markers (filter `deleted` for the present keys).
    """
    cols = [key, *columns, deleted, *RECORD_ORDER]
    both = stored.select(*cols).unionByName(updates.select(*cols))
    return latest_per_key(both, [*columns, deleted], key=key)


def with_replaced(
    updates: DataFrame, columns: Sequence[str], key: str = "key", bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Add `_prev`: a struct of the named columns of the update that this one replaces, NULL for a key's first."""
    value = F.struct(*[F.col(c) for c in columns])
    return with_previous(
        updates, [key], list(RECORD_ORDER), value, name="_prev", bucket_width=bucket_width, dedupe_on=RECORD_ID
    )


def signed_deltas(
    chained: DataFrame,
    group: str,
    amount: str,
    deleted: str = "tombstone",
    new: str | None = None,
    position: Sequence[str] = RECORD_ID,
) -> DataFrame:
    """Retractions and additions of updates that know what they replace (see `with_replaced`).

    Each delta keeps the `position` columns of its update.  With `new`, the name of a boolean column, older updates only retract what a
    new one has put in between, which takes the place of their earlier retraction.
    """
    is_new, prev_new = (F.col(new), F.col(f"_prev.{new}")) if new else (F.lit(True), F.lit(True))

    def delta(seq: int, sign: int, source: str) -> Column:
        return F.struct(
            F.lit(seq).alias("seq"),
            F.lit(sign).alias("sign"),
            F.col(source + group).alias("group"),
            F.col(source + amount).cast("double").alias("amount"),
        )

    retract = F.when(F.col("_prev").isNotNull() & ~F.col(f"_prev.{deleted}") & (is_new | prev_new), delta(0, -1, "_prev."))
    add = F.when(~F.col(deleted) & is_new, delta(1, 1, ""))
    deltas = chained.select(*position, F.inline(F.filter(F.array(retract, add), lambda d: d.isNotNull())))
    return deltas.where(F.col("group").isNotNull() & F.col("amount").isNotNull())


def regroup_deltas(
    updates: DataFrame,
    group: Column,
    amount: Column,
    key: str = "key",
    deleted: str = "tombstone",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Signed deltas of a table regrouped by `group`.

    For each update in record order: if the key held a value, a retraction
    (seq 0, sign -1) of its old `(group, amount)`; then, unless the update is a
    delete, an addition (seq 1, sign +1) of the new one.  Identical upserts
    emit both rows.  Deltas whose group or amount is NULL are skipped.
    Returns `src_partition, src_offset, seq, sign, group, amount`.
    """
    updates = updates.withColumns({"_group": group, "_amount": amount})
    chained = with_replaced(updates, [deleted, "_group", "_amount"], key, bucket_width)
    return signed_deltas(chained, "_group", "_amount", deleted)


def snap_zero(total: Column) -> Column:
    """Report totals within `ZERO_TOLERANCE` of zero as 0.0."""
    return F.when(F.abs(total) < F.lit(ZERO_TOLERANCE), F.lit(0.0)).otherwise(total)


def signed_parts(amount: Column) -> tuple[Column, Column]:
    """The signed amount as a decimal and the double that it leaves over, mostly 0.0.

    Decimals add up exactly in any order, so a retraction cancels its addition
    to the last digit.  Amounts too large or too fine for the decimal leave a rest.
    """
    exact = F.coalesce(amount.try_cast("decimal(28,6)"), F.lit(0).cast("decimal(28,6)"))
    return F.col("sign") * exact, F.col("sign") * (amount - exact.cast("double"))


def retracting_sum(deltas: DataFrame, group: str = "group", name: str = "total") -> DataFrame:
    """Current total per group from signed deltas; emptied groups stay at 0.0."""
    exact, rest = signed_parts(F.col("amount"))
    total = F.sum(exact).cast("double") + F.sum(rest)
    return deltas.groupBy(group).agg(snap_zero(total).alias(name))


def retracting_sum_changelog(
    deltas: DataFrame,
    group: str = "group",
    name: str = "total",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """The group's total after each delta, in delta order `(offset, partition, seq)`."""
    exact, rest = signed_parts(F.col("amount"))
    out = running_totals(
        deltas,
        [group],
        ["src_offset", "src_partition", "seq"],
        {"_exact": Measure(exact), "_rest": Measure(rest)},
        bucket_width=bucket_width,
    )
    return out.withColumn(name, snap_zero(F.col("_exact").cast("double") + F.col("_rest"))).drop("_exact", "_rest")

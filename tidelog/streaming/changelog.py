"""Running totals of a live log, one row per record, right in any order of arrival.

Each key's records are cut into buckets of consecutive offsets.  A log holds
every record with the running total inside its bucket, a table the total of
each bucket; a reader adds up the buckets before.  New records at the end of a
bucket are just appended.  A record that arrives late, or replaces another,
makes only its own bucket be written again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.operators.running import DEFAULT_BUCKET_WIDTH
from tidelog.sources.logs import RECORD_ORDER
from tidelog.sources.store import Change, Store, Table, View


@dataclass(frozen=True)
class Changelog:
    """Running sums per key.  `sums` names the summed columns with their types, `order` starts with the offset."""

    name: str
    sums: dict[str, str]
    key: str = "key"
    order: tuple[str, ...] = RECORD_ORDER
    modulus: int | None = None  # sums are wanted modulo this
    bucket_width: int = DEFAULT_BUCKET_WIDTH
    order_types: dict[str, str] = field(default_factory=lambda: {"src_offset": "bigint", "src_partition": "int"})

    @property
    def totals(self) -> Table:
        """Per key and bucket: sums, number of records, the last one, and the micro-batch that last wrote all of it."""
        last = ",".join(f"{name}:{self.order_types.get(name, 'int')}" for name in self.order)
        sums = "".join(f", {name} {kind}" for name, kind in self.sums.items())
        return Table(
            f"{self.name}_totals",
            ("bucket", self.key),
            {name: f"cast(sum({name}) as {kind})" for name, kind in self.sums.items()}
            | {"records": "sum(records)", "last": "max(last)", "since": "max(since)"},
            f"bucket bigint, {self.key} string{sums}, records bigint, last struct<{last}>, since bigint",
        )

    def _bucket(self) -> Column:
        return F.floor(F.col(self.order[0]) / F.lit(self.bucket_width)).cast("bigint")

    def _valid(self, rows: DataFrame, totals: DataFrame) -> DataFrame:
        """Stored rows that no later micro-batch has written again, with their bucket's columns."""
        return rows.join(totals, ["bucket", self.key]).where(F.col("batch") >= F.coalesce("since", F.lit(-1)))

    def update(self, change: Change, rows: DataFrame, replaced: DataFrame | None = None) -> None:
        """Add `rows` (key, order columns, sums and others), and take out those at the places `replaced`."""
        keys, place = ["bucket", self.key], F.struct(*self.order)
        rows = rows.withColumn("bucket", self._bucket())
        effect = rows.select(*keys, *self.sums, F.lit(1).alias("records"), place.alias("place"))
        bounds = None if replaced is None else replaced.agg(F.min(self._bucket()), F.max(self._bucket())).first()
        gone = None
        if bounds is not None and bounds[0] is not None:
            stored = change.log(self.name).where(F.col("bucket").between(*bounds)).join(replaced, list(self.order), "left_semi")
            valid = self._valid(stored, change.table(self.totals, only=stored).select(*keys, "since"))
            gone = change.keep(valid.select(*keys, *self.order, *self.sums))
            undone = [(-F.col(name)).alias(name) for name in self.sums]
            effect = effect.unionByName(gone.select(*keys, *undone, F.lit(-1).alias("records"), F.lit(None).cast(effect.schema["place"].dataType).alias("place")))
        groups = effect.groupBy(*keys).agg(
            *[F.sum(name).cast(kind).alias(name) for name, kind in self.sums.items()],
            F.sum("records").alias("records"),
            F.min("place").alias("first"),
            F.max("place").alias("last"),
            F.bool_or(F.col("records") < 0).alias("shrunk"),
        )
        before = change.table(self.totals, only=groups).select(
            *keys, F.col("last").alias("end"), F.col("since").alias("was_since"), *[F.col(name).alias(f"before_{name}") for name in self.sums]
        )
        groups = groups.join(before, keys, "left").withColumn("again", F.coalesce(F.col("shrunk") | (F.col("first") < F.col("end")), F.lit(False)))
        groups = change.keep(groups)
        columns = [name for name in rows.columns if name not in keys]
        again = groups.where("again and end is not null").agg(F.min("bucket"), F.max("bucket")).first()
        if again[0] is not None:
            stored = change.log(self.name).where(F.col("bucket").between(*again))
            stored = self._valid(stored, groups.where("again").select(*keys, F.col("was_since").alias("since")))
            if gone is not None:
                stored = stored.join(gone.select(*self.order), list(self.order), "left_anti")
            rows = rows.unionByName(stored.select(*keys, *columns))
        so_far = Window.partitionBy(*keys).orderBy(*self.order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        start = {name: F.when(F.col("again"), F.lit(0)).otherwise(F.coalesce(f"before_{name}", F.lit(0))) for name in self.sums}
        starts = groups.select(*keys, *[start[name].cast(kind).alias(f"start_{name}") for name, kind in self.sums.items()])
        running = {f"running_{name}": (F.col(f"start_{name}") + F.sum(name).over(so_far)).cast(kind) for name, kind in self.sums.items()}
        out = rows.join(starts, keys).withColumns(running).withColumn("batch", F.lit(change.number).cast("bigint"))
        change.append(self.name, out.select(*keys, *columns, *running, "batch"))
        since = F.when(F.col("again"), F.lit(change.number).cast("bigint")).alias("since")
        change.merge(self.totals, groups.select(*keys, *self.sums, "records", "last", since))

    def merge_log(self, store: Store) -> list[str]:
        """Gather the log's many folders in one, without the rows of buckets that were written again since."""

        def valid(rows: DataFrame, view: View) -> DataFrame:
            totals = view.table(self.totals).select("bucket", self.key, "since")
            return self._valid(rows, totals).select(*rows.columns)

        return store.merge_log(self.name, valid)

    def _reduced(self, total: Column) -> Column:
        return F.pmod(total, F.lit(self.modulus)) if self.modulus else total

    def read(self, view: View) -> DataFrame:
        """Every record once, its sums replaced by the running totals of its key."""
        keys = ["bucket", self.key]
        earlier = Window.partitionBy(self.key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        before = {f"before_{name}": F.coalesce(F.sum(self._reduced(F.col(name))).over(earlier), F.lit(0)) for name in self.sums}
        totals = view.table(self.totals).withColumns(before).select(*keys, "since", *before)
        rows = self._valid(view.log(self.name), totals)
        sums = {name: self._reduced(F.col(f"before_{name}") + F.col(f"running_{name}")) for name in self.sums}
        return rows.withColumns(sums).drop("bucket", "batch", "since", *before, *[f"running_{name}" for name in self.sums])

    def current(self, view: View) -> DataFrame:
        """The newest totals, one row per key that has records."""
        totals = view.table(self.totals).groupBy(self.key).agg(
            *[self._reduced(F.sum(self._reduced(F.col(name)))).alias(name) for name in self.sums], F.sum("records").alias("records")
        )
        return totals.where("records > 0")

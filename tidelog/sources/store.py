"""Logs and tables of a live job, whose changes become visible together.

A micro-batch writes each of its outputs to a new folder, and last one small
commit file that names these folders.  Readers go by the commit files, so they
see all outputs of a micro-batch or none.  What a crashed attempt left behind is
never read.

    <folder>/commits/<number>.json
    <folder>/logs/<name>/written=<number>-<attempt>/
    <folder>/merged/<name>/<first number>.json
    <folder>/tables/<name>/<number>-<attempt>/part=<n>/
    <folder>/working/         intermediate rows of a micro-batch, removed after its commit

Logs only grow, by one folder per micro-batch.  `Store.merge_log` gathers the
rows of many commits in one folder with few files; readers then use that one.
Tables hold one row per key.  A micro-batch adds rows for the
keys that it changes, and equal keys are merged on reading by sums, maxima and
the like.  Tables are split by a hash of the key; a part that has gathered many
small files is merged into one.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.operators.transforms import count_passing

#: Layout of the commit files, for jobs that follow them as a stream.
COMMITS = "number long, logs map<string,struct<folder:string,schema:string,by:string>>"
#: A part of a table is merged when it is spread over so many folders.
MAX_FOLDERS = 8
#: Replaced folders stay for so many commits, for readers that have just opened the table.
KEPT_COMMITS = 2


@dataclass(frozen=True)
class Table:
    """A keyed table: how rows of equal keys merge, as SQL aggregates that may be applied in any order and grouping."""

    name: str
    keys: tuple[str, ...]
    merge: dict[str, str]
    schema: str
    present: str = "true"  # merged rows that don't meet this condition are gone
    parts: int = 16


class _Files:
    """Small files and folders, through the file systems that Spark knows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.jvm = spark.sparkContext._jvm
        self.system = self.path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(name)

    def names(self, folder: str) -> list[str]:
        if not self.system.exists(self.path(folder)):
            return []
        return [status.getPath().getName() for status in self.system.listStatus(self.path(folder))]

    def read(self, name: str) -> str:
        stream = self.system.open(self.path(name))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def remove(self, folder: str) -> None:
        self.system.delete(self.path(folder), True)

    def write(self, folder: str, name: str, text: str) -> None:
        """Write a file that appears only when it is complete."""
        hidden = self.path(f"{folder}/_{name}.{uuid.uuid4().hex[:8]}")
        stream = self.system.create(hidden, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        if not self.system.rename(hidden, self.path(f"{folder}/{name}")):
            raise RuntimeError(f"{folder}/{name} was written by another job")


class View:
    """Logs and tables as they stood after one commit."""

    def __init__(self, spark: SparkSession, folder: str, state: dict):
        self.spark, self.folder, self.state = spark, folder, state
        self.number: int = state["number"]
        self.tables: dict[str, dict[str, list[int]]] = state["tables"]

    @property
    def metrics(self) -> dict:
        """Counts observed while this commit's outputs were written."""
        return self.state.get("metrics", {})

    def log(self, name: str) -> DataFrame:
        """All committed rows of a log."""
        merged = self._merges(name)
        found = merged + self._appended(name, merged)
        if not found:
            raise ValueError(f"{self.folder} has no log {name}")
        return read_folders(self.spark, f"{self.folder}/logs/{name}", [entry["folder"] for entry in found], found[-1]["schema"])

    def _merges(self, name: str) -> list[dict]:
        """Merged stretches of a log that end before this view does, in order."""
        files, folder = _Files(self.spark, self.folder), f"{self.folder}/merged/{name}"
        merges = [json.loads(files.read(f"{folder}/{file}")) for file in files.names(folder) if file[0] not in "_."]
        return sorted((merge for merge in merges if merge["last"] <= self.number), key=lambda merge: merge["last"])

    def _appended(self, name: str, merged: list[dict]) -> list[dict]:
        """What single commits have added to a log after its merged stretches, in order."""
        numbers = _commit_numbers(_Files(self.spark, self.folder), self.folder)
        recent = [number for number in numbers if number <= self.number and (not merged or number > merged[-1]["last"])]
        if not recent:
            return []
        entry = F.col("logs")[name]
        commits = self.spark.read.schema(COMMITS).json([f"{self.folder}/commits/{number:09d}.json" for number in recent])
        found = commits.where(entry.isNotNull()).orderBy("number").select("number", entry["folder"], entry["schema"], entry["by"])
        return [dict(zip(("number", "folder", "schema", "by"), row, strict=True)) for row in found.collect()]

    def table(self, table: Table, only: DataFrame | None = None) -> DataFrame:
        """One merged row per key; with `only`, just for the keys among its rows."""
        rows = self._stored(table, self.tables.get(table.name, {}))
        if only is not None:
            rows = rows.join(only.select(*table.keys).distinct(), list(table.keys), "left_semi")
        return _merged(table, rows).where(table.present)

    def _stored(self, table: Table, folders: dict[str, list[int]]) -> DataFrame:
        paths = [f"{self.folder}/{folder}/part={part}" for folder, parts in folders.items() for part in parts]
        if not paths:
            return self.spark.createDataFrame([], table.schema)
        return self.spark.read.schema(table.schema).option("recursiveFileLookup", "true").parquet(*paths)


def _commit_numbers(files: _Files, folder: str) -> list[int]:
    return [int(name[:-5]) for name in files.names(f"{folder}/commits") if name[0] not in "_."]


def read_folders(spark: SparkSession, log: str, folders: list[str], schema: str) -> DataFrame:
    """Rows of some folders of the log stored in the folder `log`."""
    layout = T.StructType.fromJson(json.loads(schema))
    rows = spark.read.schema(layout).option("basePath", log).parquet(*[f"{log}/{folder}" for folder in folders])
    return rows.select(*layout.names)


def _merged(table: Table, rows: DataFrame) -> DataFrame:
    return rows.groupBy(*table.keys).agg(*[F.expr(rule).alias(name) for name, rule in table.merge.items()])


class Change(View):
    """Outputs of one micro-batch.  Nobody else sees them before `commit`; tables read here include them."""

    def __init__(self, store: Store, spark: SparkSession, number: int):
        before = store.state()
        tables = {name: dict(folders) for name, folders in before["tables"].items()}
        super().__init__(spark, store.folder, {"number": number, "logs": {}, "tables": tables, "metrics": {}})
        self.store, self.attempt = store, f"{number:09d}-{uuid.uuid4().hex[:8]}"
        self.kept: list[str] = []
        self.observed: dict[str, Observation] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Store `df` until the commit, because several outputs need it."""
        self.kept.append(f"{self.folder}/working/{self.attempt}-{len(self.kept)}")
        df.write.parquet(self.kept[-1])
        return self.spark.read.schema(df.schema).parquet(self.kept[-1])

    def observe(self, name: str, df: DataFrame, **counts: Column) -> DataFrame:
        """`df`, whose rows are counted on their way into the next output; the counts are committed with it."""
        df, self.observed[name] = count_passing(df, name, **counts)
        return df

    def append(self, name: str, df: DataFrame, by: str | None = None) -> None:
        """Add rows to a log, once per micro-batch; with `by`, one folder for each value of that column."""
        folder = f"written={self.attempt}"
        writer = df.write.partitionBy(by) if by else df.write
        writer.parquet(f"{self.folder}/logs/{name}/{folder}")
        self.state["logs"][name] = {"folder": folder, "schema": df.schema.json(), "by": by}

    def merge(self, table: Table, rows: DataFrame) -> None:
        """Merge rows into a table; only the parts that hold their keys get new files."""
        folders = self.tables.setdefault(table.name, {})
        spread = Counter(part for parts in folders.values() for part in parts)
        full = [part for part, count in spread.items() if count >= MAX_FOLDERS]
        part = F.pmod(F.xxhash64(*table.keys), F.lit(table.parts)).cast("int")
        rows = rows.select(*table.keys, *table.merge).withColumn("part", part)
        if full:
            old = self._stored(table, {folder: [k for k in parts if k in full] for folder, parts in folders.items()})
            whole = _merged(table, old.unionByName(rows.where(F.col("part").isin(full)).drop("part"))).where(table.present)
            rows = rows.where(~F.col("part").isin(full)).unionByName(whole.withColumn("part", part))
            for folder, parts in list(folders.items()):
                self.store.retire(self.number, [f"{folder}/part={k}" for k in parts if k in full])
                folders[folder] = [k for k in parts if k not in full]
        folder = f"tables/{table.name}/{self.attempt}-{len(folders)}"
        rows.repartition("part").sortWithinPartitions("part", *table.keys).write.partitionBy("part").parquet(f"{self.folder}/{folder}")
        self.store.made.add(folder)
        written = self.store.files.names(f"{self.folder}/{folder}")
        folders[folder] = sorted(int(name.removeprefix("part=")) for name in written if name.startswith("part="))
        self.tables[table.name] = {name: parts for name, parts in folders.items() if parts}

    def commit(self) -> None:
        """Make all outputs visible."""
        self.state["metrics"] = {name: observation.get for name, observation in self.observed.items()}
        self.store.commit(self.state)
        for folder in self.kept:
            self.store.files.remove(folder)


class Store:
    """The folder of one live job.  Its checkpoint lies there too, so that progress and outputs can't be mixed up."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.files = _Files(spark, self.folder)
        self.made: set[str] = set()  # table folders written by this object
        self.retired: list[tuple[int, str]] = []

    def last(self) -> int | None:
        """Number of the newest commit."""
        return max(_commit_numbers(self.files, self.folder), default=None)

    def state(self) -> dict:
        last = self.last()
        return {"number": None, "tables": {}} if last is None else json.loads(self.files.read(f"{self.folder}/commits/{last:09d}.json"))

    def view(self) -> View:
        """Everything as of the newest commit; later commits don't change the view."""
        state = self.state()
        if state["number"] is None:
            raise ValueError(f"nothing has been committed to {self.folder} yet")
        return View(self.spark, self.folder, state)

    def change(self, number: int, spark: SparkSession | None = None) -> Change:
        """Start the outputs of micro-batch `number`."""
        return Change(self, spark or self.spark, number)

    def merge_log(self, name: str, keep: Callable[[DataFrame, View], DataFrame] | None = None) -> list[str]:
        """Gather what single commits have added to a log in one folder with files of even size.

        The job that writes the log, and its readers, can go on meanwhile.  Each
        row is merged once, not again with every call.  `keep(rows, view)` can
        leave out rows that no view from now on needs.  Returns the folders that
        new views no longer read.  They stay: delete them when no older view is
        in use and all linked jobs have read them.  If two merges of one log run
        at once, the later one raises an error and changes nothing.
        """
        view = self.view()
        found = view._appended(name, view._merges(name))
        if len(found) < 2:
            return []
        log, schema, by = f"{self.folder}/logs/{name}", found[-1]["schema"], found[-1]["by"]
        rows = read_folders(self.spark, log, [entry["folder"] for entry in found], schema)
        rows = keep(rows, view) if keep else rows
        folder = f"written=merged-{view.number:09d}-{uuid.uuid4().hex[:8]}"
        writer = rows.hint("rebalance", *([by] if by else [])).write
        (writer.partitionBy(by) if by else writer).parquet(f"{log}/{folder}")
        merge = {"last": view.number, "folder": folder, "schema": schema}
        self.files.write(f"{self.folder}/merged/{name}", f"{found[0]['number']:09d}.json", json.dumps(merge))
        return [f"{log}/{entry['folder']}" for entry in found]

    def retire(self, number: int, folders: list[str]) -> None:
        """Note folders that commit `number` replaces."""
        self.retired += [(number, folder) for folder in folders]

    def commit(self, state: dict) -> None:
        self.files.write(f"{self.folder}/commits", f"{state['number']:09d}.json", json.dumps(state))
        due = [entry for entry in self.retired if entry[0] + KEPT_COMMITS <= state["number"]]
        self.retired = [entry for entry in self.retired if entry not in due]
        for _, folder in due:
            if folder.rsplit("/", 1)[0] in self.made:  # what an earlier run wrote is left to its owner
                self.files.remove(f"{self.folder}/{folder}")

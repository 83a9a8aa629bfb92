"""Stateless record operators: flat-map, branch, peek, foreach.

Filters and maps are plain `where` and `withColumns`.  All take and return DataFrames and work unchanged on batch and streaming
input.  User logic is passed as `Column` expressions so that Catalyst can push
filters down and keep the work inside whole-stage code generation; Python
callbacks are accepted where a column cannot express the logic.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def flat_map_values(
    df: DataFrame, pieces: Column, value_name: str = "value", pos_name: str = "pos"
) -> DataFrame:
    """Emit one record per element of the array `pieces`, in order.

    The element's 0-based position goes to `pos_name`; a NULL array emits no
    records.  Other columns (key, position in the log) are kept.
    """
    others = [c for c in df.columns if c not in (value_name, pos_name)]
    return df.select(*others, F.posexplode(pieces).alias(pos_name, value_name))


def branch(
    df: DataFrame,
    routes: Sequence[tuple[str, Column]],
    default: str | None = None,
    route_col: str = "route",
) -> DataFrame:
    """Tag each record with the first route whose predicate holds.

    A NULL predicate counts as false.  Records matching none go to `default`,
    or are dropped when `default` is None.  Routes are disjoint by
    construction; write them with one partitioned write, or filter per route.
    """
    if not routes:
        raise ValueError("branch needs at least one route")
    expr = None
    for name, predicate in routes:
        cond = F.coalesce(predicate, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = expr.otherwise(F.lit(default)) if default is not None else expr
    tagged = df.withColumn(route_col, expr)
    return tagged if default is not None else tagged.where(F.col(route_col).isNotNull())


def count_passing(df: DataFrame, name: str, **counts: Column) -> tuple[DataFrame, Observation]:
    """`df`, and an observation of how many of its rows meet each condition.

    The rows are counted on their way into the next output, without another
    pass; afterwards the observation's `get` has the counts.
    """
    observation = Observation(name)
    return df.observe(observation, *[F.count_if(condition).alias(count) for count, condition in counts.items()]), observation


#: Opened once per task; gives the function that sees each Arrow batch of the task.
SideAction = Callable[[], AbstractContextManager[Callable[[pa.RecordBatch], None]]]


def peek(df: DataFrame, action: SideAction) -> DataFrame:
    """Pass records through unchanged while `action` sees every Arrow batch.

    The action runs on executors and may run again when a task is retried,
    so side effects are at-least-once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with action() as see:
            for batch in batches:
                see(batch)
                yield batch

    return df.mapInArrow(run, df.schema)


def for_each(df: DataFrame, action: SideAction) -> None:
    """Terminal action: run `action` on every Arrow batch of the records."""
    seen = peek(df, action)
    seen.write.format("noop").mode("overwrite").save()


def _text(arr: pa.Array) -> pa.Array:
    return pc.fill_null(arr.cast(pa.string()), "null")


def record_lines(batch: pa.RecordBatch, key: str = "key", value: str = "value") -> pa.Array:
    """`key=<key>, value=<value>` for each row of an Arrow batch; NULL prints `null`."""
    k = _text(batch.column(batch.schema.get_field_index(key)))
    v = _text(batch.column(batch.schema.get_field_index(value)))
    return pc.binary_join_element_wise("key=", k, ", value=", v, "")


def append_lines_to(folder: str, lines_of: Callable[[pa.RecordBatch], pa.Array] = record_lines) -> SideAction:
    """An action that writes the lines of each task to a new file in `folder`.

    Lines go to Parquet files with one `line` column, so line breaks inside a
    value survive.  Each task writes its own uniquely named file, so concurrent
    tasks and retries never clash; a retry adds lines again (at-least-once).
    The folder may be local or any file system that pyarrow can open by URI.
    """

    @contextmanager
    def action() -> Iterator[Callable[[pa.RecordBatch], None]]:
        schema = pa.schema([("line", pa.string())])
        with ExitStack() as opened:
            writers = []

            def see(batch: pa.RecordBatch) -> None:
                if batch.num_rows == 0:
                    return
                if not writers:  # tasks without rows leave no file
                    uri = folder if "://" in folder else "file://" + folder.removeprefix("file:")
                    filesystem, base = fs.FileSystem.from_uri(uri)
                    filesystem.create_dir(base, recursive=True)
                    path = f"{base}/lines-{uuid.uuid4().hex}.parquet"
                    writers.append(opened.enter_context(pq.ParquetWriter(path, schema, filesystem=filesystem)))
                writers[0].write_table(pa.table([lines_of(batch).cast(pa.string())], schema=schema))

            yield see

    return action

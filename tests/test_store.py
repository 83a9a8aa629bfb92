"""The folder of a live job: what readers see, and how tables are kept small."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from tidelog.sources.store import MAX_FOLDERS, Store, Table

TOTALS = Table("totals", ("key",), {"n": "sum(n)"}, "key string, n bigint", present="n <> 0", parts=4)


def _add(spark, store, number, rows):
    change = store.change(number)
    change.append("log", spark.createDataFrame(rows, "key string, n bigint"))
    change.merge(TOTALS, spark.createDataFrame(rows, "key string, n bigint"))
    return change


def test_readers_see_whole_commits(spark, scratch):
    store = Store(spark, scratch)
    with pytest.raises(ValueError, match="nothing has been committed"):
        store.view()
    _add(spark, store, 0, [("a", 1), ("b", 2)]).commit()
    before = store.view()
    change = _add(spark, store, 1, [("a", 4)])
    assert sorted(map(tuple, store.view().table(TOTALS).collect())) == [("a", 1), ("b", 2)]
    assert sorted(map(tuple, change.table(TOTALS).collect())) == [("a", 5), ("b", 2)]
    change.commit()
    assert store.view().log("log").count() == 3
    assert before.log("log").count() == 2 and sorted(map(tuple, before.table(TOTALS).collect())) == [("a", 1), ("b", 2)]
    with pytest.raises(ValueError, match="no log other"):
        store.view().log("other")


def test_only_touched_parts_are_merged_and_old_files_go(spark, scratch):
    store = Store(spark, scratch)
    _add(spark, store, 0, [(f"k{k}", 1) for k in range(100)]).commit()
    (first,) = store.view().tables["totals"]
    assert store.view().tables["totals"][first] == [0, 1, 2, 3]
    for number in range(1, MAX_FOLDERS + 4):
        _add(spark, store, number, [("k1", 1)]).commit()
    folders = store.view().tables["totals"]
    assert len(folders[first]) == 3  # the part of k1 was merged, the others still have their first files
    assert len(folders) < MAX_FOLDERS
    on_disk = {path.name for path in (Path(scratch) / first).glob("part=*")}
    assert on_disk == {f"part={part}" for part in folders[first]}
    totals = dict(map(tuple, store.view().table(TOTALS).collect()))
    assert totals.pop("k1") == MAX_FOLDERS + 4 and set(totals.values()) == {1} and len(totals) == 99


def test_rows_that_are_gone_leave_the_table(spark, scratch):
    store = Store(spark, scratch)
    _add(spark, store, 0, [("a", 3), ("b", 1)]).commit()
    _add(spark, store, 1, [("a", -3)]).commit()
    assert [tuple(row) for row in store.view().table(TOTALS).collect()] == [("b", 1)]


def _numbers(view, log="log"):
    return sorted(row.n for row in view.log(log).collect())


def test_merged_logs_read_the_same(spark, scratch):
    store = Store(spark, scratch)
    _add(spark, store, -1, [("start", 0)]).commit()
    assert store.merge_log("log") == []
    _add(spark, store, 0, [("a", 1), ("b", 2)]).commit()
    early = store.view()
    _add(spark, store, 1, [("a", 3)]).commit()
    pending = _add(spark, store, 2, [("c", 4)])  # a micro-batch under way
    replaced = store.merge_log("log")
    assert len(replaced) == 3 and all(Path(folder).is_dir() for folder in replaced)
    pending.commit()
    for folder in replaced:
        shutil.move(folder, f"{scratch}/away-{Path(folder).name}")  # new views must not need it
    assert _numbers(store.view()) == [0, 1, 2, 3, 4]
    for folder in replaced:
        shutil.move(f"{scratch}/away-{Path(folder).name}", folder)
    assert _numbers(early) == [0, 1, 2]
    _add(spark, store, 3, [("d", 5)]).commit()
    assert [Path(folder).name[:17] for folder in store.merge_log("log")] == ["written=000000002", "written=000000003"]
    assert store.merge_log("log") == []
    assert _numbers(store.view()) == [0, 1, 2, 3, 4, 5]


def test_merging_keeps_the_folders_of_routes(spark, scratch):
    store = Store(spark, scratch)
    for number in range(3):
        change = store.change(number)
        change.append("log", spark.createDataFrame([("x", number), (None, 10 + number)], "key string, n bigint"), by="key")
        change.commit()
    store.merge_log("log")
    assert _numbers(store.view()) == [0, 1, 2, 10, 11, 12]
    assert store.view().log("log").where("key = 'x'").count() == 3
    (merged,) = Path(scratch).glob("logs/log/written=merged-*")
    assert len(list(merged.glob("key=*/*.parquet"))) == 2


def test_only_one_of_two_merges_counts(spark, scratch):
    store, other = Store(spark, scratch), Store(spark, scratch)
    for number in range(2):
        _add(spark, store, number, [("a", number)]).commit()

    def slowly(rows, view):
        other.merge_log("log")
        return rows

    with pytest.raises(Exception):
        store.merge_log("log", slowly)
    assert _numbers(store.view()) == [0, 1]


def test_two_jobs_cannot_share_a_folder(spark, scratch):
    store = Store(spark, scratch)
    one, other = (_add(spark, Store(spark, scratch), 0, [("a", 1)]) for _ in range(2))
    one.commit()
    with pytest.raises(Exception):
        other.commit()
    assert store.view().log("log").count() == 1

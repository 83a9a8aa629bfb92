"""Operators run where Python workers can't import the library."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", sys.argv[3]).getOrCreate())

def importable(batches):
    import importlib.util
    import pyarrow as pa
    for _ in batches:
        yield pa.RecordBatch.from_pydict({"found": [importlib.util.find_spec("tidelog") is not None]})

assert not any(row.found for row in spark.range(1).mapInArrow(importable, "found boolean").collect())
sys.path.insert(0, sys.argv[1])
import corpus_pipeline
from tidelog.llm import jobs
for job in (corpus_pipeline.run, jobs.documents_without_repeats, jobs.spelling_groups, jobs.quality_scores, jobs.document_manifest):
    assert job(spark, sys.argv[2]).count() > 0, job
print("all ran")
"""


def test_jobs_run_without_the_package_on_workers(scratch, data_root):
    root = Path(__file__).resolve().parents[2]
    environment = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", SCRIPT, str(root), str(data_root / "sf0.001"), f"{scratch}/shared"]
    done = subprocess.run(command, cwd=scratch, env=environment, capture_output=True, text=True, timeout=600)
    assert done.stdout.strip().endswith("all ran"), done.stderr[-3000:]

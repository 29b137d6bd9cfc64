"""Tests for memory cleanup after tasks finish in Spark's Python workers."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from skyledger.llm.tasks import map_batches

PROC_STATUS_PATH = Path("/proc/self/status")


def get_resident_memory_mb() -> int:
    return int(re.search(r"RssAnon:\s+(\d+)", PROC_STATUS_PATH.read_text())[1]) // 1024


@pytest.mark.skipif(
    not PROC_STATUS_PATH.exists(),
    reason="Only Linux tells a process's resident memory this way.",
)
def test_completed_task_releases_memory(spark):
    def allocate_arrays(batches):
        arrays = [pa.repeat(value, 2**17) for value in range(200)]
        yield pa.record_batch(
            {"arrays": [len(arrays)], "peak": [get_resident_memory_mb()]}
        )

    stub_df = SimpleNamespace(
        sparkSession=spark, mapInArrow=lambda task, _: list(task(iter(())))
    )
    (result,) = map_batches(stub_df, allocate_arrays, "arrays long, peak long")
    assert get_resident_memory_mb() < result["peak"][0].as_py() - 150

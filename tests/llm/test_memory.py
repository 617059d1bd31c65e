"""Tests for Python worker memory usage during and after tasks."""

from __future__ import annotations

import platform
import re
import tracemalloc
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
import pytest

from tallyloom.llm import jaccard
from tallyloom.llm.memory import release_free_memory


def test_peak_memory_per_shard_step_is_below_three_times_shingle_bytes():
    n_texts, n_words = 1000, 1000
    texts = [" ".join(f"{n}w{i}" for i in range(n_words)) for n in range(n_texts)]
    shard = pa.table({"bucket": [0] * n_texts, "doc_id": range(n_texts), "text": texts})
    join_tasks = jaccard._JaccardJoinTasks(5, Fraction(4, 5), n_shards=1)
    peak_bytes = []

    def run_traced(step, *tables):
        tracemalloc.start()
        try:
            return step(*tables)
        finally:
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()

    frequency_levels = run_traced(
        jaccard._compute_frequency_levels, run_traced(join_tasks.count_shingles, shard)
    )
    assert (
        run_traced(join_tasks.profile, shard, frequency_levels)[
            "n_shingles"
        ].to_pylist()
        == [n_words - 4] * n_texts
    )
    assert max(peak_bytes) < 3 * 8 * n_texts * n_words


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="Only glibc's heap is trimmed"
)
def test_releases_fragmented_free_memory_to_os():
    def get_rss_kb() -> int:
        return int(
            re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
        )

    live_buffers = [bytearray(b"x") * 50_000 for _ in range(2000)][9::10]
    initial_rss_kb = get_rss_kb()
    assert release_free_memory(live_buffers) is live_buffers
    assert get_rss_kb() < initial_rss_kb - 50_000

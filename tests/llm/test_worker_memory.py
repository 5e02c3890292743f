"""Tests for Python worker memory usage outside the executor heap."""

import mmap
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import SparkContext

from tests.llm.corpus import create_test_df, generate_text
from tests.support import values
from wardlake.llm import bpe, mixing
from wardlake.llm.queries import BPE_FILE, get_tokenizer_path
from wardlake.llm.rows import map_batches

MB = 1 << 20


def test_worker_releases_memory_between_batches(spark):
    def measure_and_allocate(batch):
        rss_bytes = int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE
        arrays = [pa.repeat(1, MB // 8) for _ in range(200)]
        return [[rss_bytes], [sum(array.nbytes for array in arrays)]]

    docs = create_test_df(spark, [(i, "some text", "a") for i in range(3)]).repartition(
        1
    )
    fields = "resident bigint, allocated bigint"
    rows = map_batches(
        docs, lambda: measure_and_allocate, fields, batch_size=1
    ).collect()
    assert [row.allocated for row in rows] == [200 * MB] * 3
    assert rows[-1].resident - rows[0].resident < 50 * MB


def test_encoding_does_not_retain_python_objects_per_distinct_word():
    codec = bpe.BytePairCodec(Path(get_tokenizer_path(BPE_FILE)).read_text("utf-8"))
    texts = [generate_text(seed, 1000) for seed in range(100)]
    tracemalloc.start()
    try:
        codec.encode(texts)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < MB


def test_mix_sources_builds_source_table_without_python_workers(spark, monkeypatch):
    docs = create_test_df(
        spark, [(1, generate_text(1, 256), "a"), (2, generate_text(2, 256), None)]
    )
    monkeypatch.setattr(
        SparkContext, "parallelize", lambda *_: pytest.fail("Rows from Python")
    )
    assert values(mixing.mix_sources(docs, [1]).report(), "taken") == [256, 256]

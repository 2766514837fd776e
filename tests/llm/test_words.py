"""Splitting texts into words. All texts are made up for the tests."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from aqpanel.llm.storage import use_small_batches
from aqpanel.llm.words import TextReader, shingle_sets


def test_a_batch_of_texts_takes_little_memory():
    texts = pa.array([f"word{i} " * 300 for i in range(1500)])
    tracemalloc.start()
    try:
        assert sum(len(s) for s in shingle_sets(TextReader(lower=True), texts, 5)) == 1500
        assert tracemalloc.get_traced_memory()[1] < 25 * (1 << 20)
    finally:
        tracemalloc.stop()


def test_block_size_changes_no_hash():
    texts = pa.array(["one two three", None, "", "two three one two " * 50, "three"])
    words = lambda size: np.concatenate([reader.words(b) for b in reader.blocks(texts, size)])
    reader = TextReader()
    assert (words(1) == words(1 << 20)).all()


def test_texts_are_read_in_small_batches_unless_the_session_says_otherwise(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1m")
    use_small_batches(session)
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "1m"
    assert session.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "512"

"""Tests for Arrow batch size limits and memory release in Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from stationbook.llm import memory
from stationbook.llm.corpus import spread


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    texts = (
        spark.newSession()
        .range(0, 300, 1, 1)
        .select(F.rpad("id", 100_000, "a").alias("text"))
    )
    batch_sizes = (
        spread(texts).mapInArrow(measure_batches, "rows bigint, bytes bigint").collect()
    )
    assert sum(size.rows for size in batch_sizes) == 300
    assert max(size.bytes for size in batch_sizes) < 1.1 * memory.BATCH_BYTES


def test_default_batch_size_does_not_override_session_conf(spark):
    session = spark.newSession()
    session.conf.set(memory.BATCH_BYTES_SETTING, "32m")
    memory.set_default_arrow_batch_size(session)
    assert session.conf.get(memory.BATCH_BYTES_SETTING) == "32m"


def test_memory_is_released_once_after_the_last_batch(monkeypatch):
    events = []
    monkeypatch.setattr(memory, "release_memory", lambda: events.append("released"))
    for batch in memory.releasing(iter)(["first", "last"]):
        events.append(batch)
    assert events == ["first", "last", "released"]

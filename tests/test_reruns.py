"""Tests that rerunning a query on the same store leaves its result and stored row counts unchanged."""

import pytest

from stationbook.plans import ingest, stations, streams, topics
from stationbook.sources.store import Store
from tests.support.compare import assert_same_rows, collect_rows

QUERIES = [
    ingest.ingest_upsert,
    stations.stations_clustered_write,
    topics.topic_publish_json,
    topics.topic_replay,
    streams.stream_lookups,
    streams.stream_ingest_rate,
]


def count_stored_rows(spark, path):
    datasets = Store.open(spark, path).parts
    return {name: sum(part.rows for part in parts) for name, parts in datasets.items()}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_is_idempotent(spark, awkward_dir, store, query):
    first_result = collect_rows(query(spark, awkward_dir, store_path=store.root))
    row_counts = count_stored_rows(spark, store.root)
    assert_same_rows(query(spark, awkward_dir, store_path=store.root), first_result)
    assert (
        any(row_counts.values()) and count_stored_rows(spark, store.root) == row_counts
    )

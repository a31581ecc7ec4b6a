"""Streaming jobs that serve maximum-temperature lookups and score incoming readings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationbook.jobs.ingest import SEEN_SEQS, filter_unseen
from stationbook.models.examples import filter_usable_rows
from stationbook.models.trees import Tree, predict
from stationbook.operators.lookups import answer_requests, compute_station_maxima
from stationbook.operators.readings import to_observations
from stationbook.operators.repeats import deduplicate_by_seq
from stationbook.sources.store import Dataset, Store
from stationbook.streaming.runner import StreamJob

ANSWERS = Dataset(
    "answers", "request_id bigint, station_id string, status string, max_temp double"
)
SCORED_READINGS = Dataset(
    "scored_readings",
    "seq bigint, id string, date date, tmax double, prediction double",
    sort_by=("seq",),
)


def build_lookup_job(requests: DataFrame, stations: DataFrame, root: str) -> StreamJob:
    """Build a job that appends an answer per request. Maxima are computed once, not per batch."""
    station_maxima = compute_station_maxima(stations)

    def process_batch(store: Store, batch: DataFrame) -> None:
        store.append(
            {ANSWERS: answer_requests(batch, station_maxima.narrowed_to(batch))}
        ).commit()

    return StreamJob(requests, root, process_batch)


def build_scoring_job(readings: DataFrame, tree: Tree | None, root: str) -> StreamJob:
    """Build a job that appends the tree's prediction for each distinct, valid, non-NaN reading."""

    def process_batch(store: Store, batch: DataFrame) -> None:
        unseen = filter_unseen(store, batch)
        scored = predict(
            tree, deduplicate_by_seq(filter_usable_rows(to_observations(unseen.rows)))
        )
        store.append({SCORED_READINGS: scored, SEEN_SEQS: unseen.masks.rows}).commit()

    return StreamJob(readings, root, process_batch)

"""Fault injection for verifying a streaming job's crash recovery on real input."""

import dataclasses

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from stationbook.sources.store import Store
from stationbook.streaming.runner import StreamJob

_CRASH_MESSAGE = "planned stop of the restart drill"


def crash_after_batch(job: StreamJob, batch_id: int) -> Store:
    """Run a job, inject a failure right after ``batch_id`` is written, and return the store.

    This is the worst case: the batch is written but not committed to Spark's checkpoint, so it is
    replayed on restart. A stream with fewer batches finishes normally.
    """

    def apply_then_fail(store: Store, batch_df: DataFrame) -> None:
        job.apply(store, batch_df)
        if store.marks["batch"] == batch_id:
            raise InterruptedError(_CRASH_MESSAGE)

    try:
        dataclasses.replace(job, apply=apply_then_fail).drain()
    except StreamingQueryException as error:
        if _CRASH_MESSAGE not in str(error):
            raise
    return job.store()

"""Write a stream to a store with exactly-once semantics for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stationbook.session import temporary_conf_defaults, overriding
from stationbook.sources.store import Store


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that calls ``apply`` to commit each micro-batch to the store at ``root``.

    Spark checkpoints a batch as complete only after it is written, so a crash in between replays
    the batch. The batch ID is committed with its rows so that replays can be detected.
    """

    stream: DataFrame
    root: str
    apply: Callable[[Store, DataFrame], object]
    output_mode: str = "append"
    # Spark conf for this query only. Existing session values take precedence over the defaults.
    settings: Mapping[str, str] = field(default_factory=dict)
    default_settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or using ``availableNow`` if omitted.

        The query can be stopped safely at any time because each batch is committed atomically.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
        )
        spark = self.stream.sparkSession
        with temporary_conf_defaults(spark, self.default_settings), overriding(
            spark, self.settings
        ):
            return writer.start()

    def drain(self) -> Store:
        """Process all available input and return the updated store."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.store()

    def store(self) -> Store:
        """Open the job's output store as of the last committed batch."""
        return Store.open(self.stream.sparkSession, self.root)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = Store.open(spark, self.root)
        # A new checkpoint restarts batch IDs at 0 under a new query ID, so compare both.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if (store.marks.get("query"), store.marks.get("batch")) == (query_id, batch_id):
            # A replayed batch must still run so that upstream stateful operators save their state.
            batch.write.format("noop").mode("append").save()
        else:
            self.apply(store.mark(query=query_id, batch=batch_id), batch)

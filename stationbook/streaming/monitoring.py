"""Streaming monitoring jobs: hourly ingest counts and record-high temperature alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationbook.functions.dates import utc_hour
from stationbook.functions.validity import is_not_missing
from stationbook.jobs.ingest import SEEN_SEQS, filter_unseen
from stationbook.operators.keyed_join import KeyedTable
from stationbook.operators.readings import is_valid_reading, to_observations
from stationbook.operators.repeats import deduplicate_by_seq
from stationbook.sources.store import Dataset, Store
from stationbook.streaming.runner import StreamJob

HOURLY_COUNTS = Dataset(
    "hourly_counts",
    "hour_start timestamp, delivered bigint, stored bigint, rejected bigint",
)
ALERTS = Dataset(
    "alerts", "seq bigint, id string, date date, degrees double, stored_max double"
)


def build_ingest_rate_job(readings: DataFrame, root: str) -> StreamJob:
    """Build a job that counts delivered, stored and rejected rows per UTC hour of arrival.

    Counts are published after each micro-batch, and duplicates count as delivered only. There is
    no watermark, so late rows are counted too.
    """

    def process_batch(store: Store, batch: DataFrame) -> None:
        unseen = filter_unseen(store, batch)
        first_arrivals = deduplicate_by_seq(_select_arrivals(unseen.rows))
        counts = _update_hourly_counts(
            store.read(HOURLY_COUNTS), _select_arrivals(batch), first_arrivals
        )
        store.emptied(HOURLY_COUNTS).append(
            {HOURLY_COUNTS: counts, SEEN_SEQS: unseen.masks.rows}
        ).commit()

    return StreamJob(readings, root, process_batch)


def build_record_alerts_job(
    readings: DataFrame, stations: DataFrame, root: str
) -> StreamJob:
    """Build a job that appends one alert per reading above its station's max in ``stations``."""
    station_maxima = KeyedTable.compute(
        stations.filter(is_not_missing(F.col("tmax")))
        .groupBy("id")
        .agg(F.max("tmax").alias("stored_max")),
        "id",
    )

    def process_batch(store: Store, batch: DataFrame) -> None:
        unseen = filter_unseen(store, batch)
        observations = to_observations(unseen.rows)
        degrees = F.col("degrees")
        alerts = (
            station_maxima.narrowed_to(observations)
            .join(observations, "inner")
            .withColumnRenamed("tmax", "degrees")
            .filter(is_not_missing(degrees) & (degrees > F.col("stored_max")))
        )
        store.append(
            {ALERTS: deduplicate_by_seq(alerts), SEEN_SEQS: unseen.masks.rows}
        ).commit()

    return StreamJob(readings, root, process_batch)


def _select_arrivals(readings: DataFrame) -> DataFrame:
    hour_start = utc_hour(F.col("received_at")).alias("hour_start")
    return readings.select("seq", hour_start, is_valid_reading().alias("valid"))


def _update_hourly_counts(
    counts: DataFrame, arrivals: DataFrame, first_arrivals: DataFrame
) -> DataFrame:
    """Add all arrivals to ``counts`` as delivered, and first arrivals as stored or rejected."""
    valid_flag = F.col("valid").cast("int")
    delivered = arrivals.select("hour_start", F.lit(1).alias("delivered"))
    outcomes = first_arrivals.select(
        "hour_start", valid_flag.alias("stored"), (1 - valid_flag).alias("rejected")
    )
    sum_exprs = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("delivered", "stored", "rejected")
    )
    return (
        counts.unionByName(delivered, allowMissingColumns=True)
        .unionByName(outcomes, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(*sum_exprs)
    )

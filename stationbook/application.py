"""Application layer behind the CLI: runs the configured ingest, processing and lookups."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationbook.backends import open_backend
from stationbook.config import Config, ConfigError
from stationbook.jobs.ingest import IngestRun
from stationbook.jobs.process import ProcessRun, process
from stationbook.operators.feed import validate_max_records
from stationbook.operators.lookups import validate_station_id, highest_temperature
from stationbook.operators.statistics import (
    REPORT_STATIONS,
    sort_by_record_count,
    preview,
)
from stationbook.session import checkpoint_dataframe, is_cluster
from stationbook.sources import files
from stationbook.sources.report_files import ReportFiles
from stationbook.sources.store import Store
from stationbook.streaming.runner import StreamJob

# Console output truncates values to this many characters, which is enough for any double.
_COLUMN_WIDTH = 24


class StationMaxResult(NamedTuple):
    """A station's maximum temperature (None if it has none) and whether it was a cache hit."""

    max_temp: float | None
    cached: bool


@dataclasses.dataclass(frozen=True)
class RunPlan:
    """The steps of one run, in execution order. Values are validated before any work starts."""

    ingest: bool = False
    max_records: int | None = None
    resume: bool = False
    compact: bool = False
    unused: bool = False
    preview: bool = False
    process: bool = False
    lookups: Sequence[str] = ()

    def __post_init__(self) -> None:
        validate_max_records(self.max_records)
        for station_id in self.lookups:
            validate_station_id(station_id)


class Application:
    """Runs jobs against the configured source, topic, table and model."""

    def __init__(self, spark: SparkSession, config: Config) -> None:
        for section in ("store", "model"):
            _validate_shared_path(spark, section, config[section]["path"])
        self._spark = spark
        self._config = config
        self._source = ReportFiles(config["source"]["path"], config["source"]["format"])
        self._backend = open_backend(spark, config)
        self._remembered_maximum = lru_cache(config["cache"]["capacity"])(self._maximum)

    def ingest(self, max_records: int | None = None, resume: bool = False) -> IngestRun:
        """Ingest the source's readings, stopping once ``max_records`` of them are stored."""
        return self._ingest(
            self._store(), self._source.read(self._spark), max_records, resume
        )

    def follow(self) -> StreamingQuery:
        """Start a streaming query that ingests existing and new source files until stopped."""
        readings = self._source.stream(
            self._spark, self._config["source"]["files_per_batch"]
        )
        job = StreamJob(readings, self._config["store"]["path"], self._ingest)
        return job.start(self._config["source"]["poll"])

    def compact(self) -> None:
        """Compact all ingested changes into the table for cheaper reads. Safe during ingest."""
        self._backend.compact(self._store())

    def stations(self) -> DataFrame:
        """Return the station table: ``id, date, tmax, tmin``."""
        return self._backend.newest(self._store())

    def history(self, station_id: str) -> DataFrame:
        """Return one station's rows ordered by date, without a full table scan."""
        validate_station_id(station_id)
        return self._backend.station(self._store(), station_id).orderBy("date")

    def process(self) -> ProcessRun:
        """Compute station statistics, compare trees of several depths and save one of them."""
        model_config = self._config["model"]
        stations = self._backend.snapshot(self._store())
        return process(
            stations,
            model_config["path"],
            model_config["depths"],
            model_config["saved_depth"],
        )

    def highest_temperature(self, station_id: str) -> StationMaxResult:
        """Look up a station's maximum. Recent results are cached until the next ingest commit."""
        validate_station_id(station_id)
        hits_before = self._remembered_maximum.cache_info().hits
        max_temp = self._remembered_maximum(station_id, self._store().version)
        return StationMaxResult(
            max_temp, cached=self._remembered_maximum.cache_info().hits > hits_before
        )

    def run(self, plan: RunPlan) -> ProcessRun | None:
        """Run the planned steps and print their results. Return the processing summary, if any."""
        if plan.ingest:
            ingest_run = self.ingest(plan.max_records, plan.resume)
            print(
                f"Stored {ingest_run.stored} readings and rejected {ingest_run.rejected}."
            )
        if plan.compact:
            self.compact()
        if plan.unused:
            print(*self._store().unused_folders(), sep="\n")
        if plan.preview:
            preview(self.stations()).show(truncate=_COLUMN_WIDTH)
        summary = _print_summary(self.process()) if plan.process else None
        for station_id in plan.lookups:
            print(f"{station_id}: {self.highest_temperature(station_id).max_temp}")
        return summary

    def _ingest(
        self,
        store: Store,
        records: DataFrame,
        max_records: int | None = None,
        resume: bool = False,
    ) -> IngestRun:
        with self._source.parsed_once(records) as readings:
            return self._backend.ingest(store, readings, max_records, resume)

    def _maximum(self, station_id: str, version: int) -> float | None:
        stations = self._backend.station(self._store(version), station_id)
        return highest_temperature(stations, station_id).first().max_temp

    def _store(self, version: int | None = None) -> Store:
        return Store.open(self._spark, self._config["store"]["path"], version)


def _validate_shared_path(spark: SparkSession, section: str, path: str) -> None:
    if is_cluster(spark) and files.is_relative_local(spark, path):
        raise ConfigError(
            f"{section}.path must be one that all executors share, not {path!r}"
        )


def _print_summary(process_run: ProcessRun) -> ProcessRun:
    """Print the top stations by record count and one line per depth, and return that summary."""
    top_stations = checkpoint_dataframe(
        sort_by_record_count(process_run.statistics).limit(REPORT_STATIONS)
    )
    top_stations.show(REPORT_STATIONS, truncate=_COLUMN_WIDTH)
    for trial in process_run.trials:
        print(f"{trial.name}: {'failed' if trial.error else trial.rmse}")
    return dataclasses.replace(process_run, statistics=top_stations)

"""Processing job: compute station statistics, sweep tree depths and save a model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationbook.jobs.training import prepare_random_split
from stationbook.models.sweep import DEPTHS, Trial, sweep_depths, get_tree_by_depth
from stationbook.models.trees import SAVED_DEPTH, save_tree
from stationbook.operators.statistics import summarise
from stationbook.session import create_small_dataframe

# Name of the temporary SQL view registered for the input table.
STATIONS_VIEW = "weather_data"


@dataclass(frozen=True)
class ProcessRun:
    """Result of a processing run: statistics for some or all stations and one trial per depth."""

    statistics: DataFrame
    trials: Sequence[Trial]

    def report(self) -> DataFrame:
        """Union the statistics and trials, with ``kind`` set to ``station`` or ``model``."""
        stations_df = self.statistics.select(
            F.lit("station").alias("kind"),
            F.col("id").alias("name"),
            "record_count",
            "avg_temp",
            "max_temp",
        )
        scores = [("model", trial.name, trial.rmse) for trial in self.trials]
        models_df = create_small_dataframe(
            stations_df.sparkSession, scores, "kind string, name string, rmse double"
        )
        return stations_df.unionByName(models_df, allowMissingColumns=True)


def process(
    stations_df: DataFrame,
    model_path: str,
    depths: Sequence[int] = DEPTHS,
    saved_depth: int = SAVED_DEPTH,
) -> ProcessRun:
    """Summarise the table, evaluate one tree per depth on a random split and save one of them.

    ``stations_df`` is scanned several times and must not change between scans, which is guaranteed
    for a table read from a store. An empty table produces no statistics or trials and leaves the
    saved model unchanged.
    """
    stations_df.createOrReplaceTempView(STATIONS_VIEW)
    trials = sweep_depths(prepare_random_split(stations_df), depths)
    save_tree(
        stations_df.sparkSession, get_tree_by_depth(trials, saved_depth), model_path
    )
    return ProcessRun(summarise(stations_df), trials)

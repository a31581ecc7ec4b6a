"""Feature preparation, train/test splits, and regression tree training and evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationbook.jobs import training
from stationbook.models import metrics
from stationbook.models.exact_tree import grow_exact_tree
from stationbook.models.examples import (
    SAME_DAY,
    Task,
    random_split,
    stable_split,
    filter_usable_rows,
    with_features,
)
from stationbook.models.sweep import DEPTHS
from stationbook.models.trees import (
    SAVED_DEPTH,
    Tree,
    predict,
    train_tree,
    read_tree_nodes,
)
from stationbook.operators.readings import get_latest_observations
from stationbook.operators.upsert import upsert_readings
from stationbook.plans import shared_sql
from stationbook.plans.stores import resolve_model_path, open_output_store
from stationbook.sources.store import Dataset
from stationbook.sources.tables import read_table

PREDICTIONS = Dataset(
    "predictions", "id string, date date, tmax double, prediction double"
)
FORECASTS = Dataset(
    "forecasts",
    "id string, forecast_date date, last_tmax double, last_tmin double, forecast double",
)


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and label of every usable station-day."""
    examples = with_features(read_table(spark, data_dir, "stations"))
    return examples.select("id", "date", "features", "label")


FEATURES_SQL = f"""
WITH {shared_sql.USABLE_CTE} SELECT id, date, [tmax, tmin] AS features, tmax AS label FROM usable
"""


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable station-day to train or test with a seeded random 80/20 split."""
    return random_split(_read_usable_rows(spark, data_dir)).select(
        "id", "date", "is_train"
    )


def split_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable station-day to train or test with a stable, hash-based 80/20 split."""
    return stable_split(_read_usable_rows(spark, data_dir)).select(
        "id", "date", "bucket", "is_train"
    )


STABLE_SPLIT_SQL = f"""
WITH {shared_sql.USABLE_CTE} SELECT id, date, bucket, bucket < 8 AS is_train FROM usable
"""


def rmse_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test RMSE of predicting the training mean, a baseline any tree should beat."""
    return metrics.evaluate_mean_baseline(
        stable_split(_read_usable_rows(spark, data_dir))
    )


MEAN_BASELINE_SQL = f"""
WITH {shared_sql.USABLE_CTE},
compared AS (SELECT *, avg(tmax) FILTER (bucket < 8) OVER () AS mean FROM usable)
SELECT count(*) FILTER (bucket < 8) AS train_rows, count(*) FILTER (bucket >= 8) AS test_rows,
       any_value(mean) AS train_mean, sqrt(avg(pow(tmax - mean, 2)) FILTER (bucket >= 8)) AS rmse
FROM compared
"""


def depth_sweep(
    spark: SparkSession,
    data_dir: str,
    task: Task = SAME_DAY,
    depths: Sequence[int] = DEPTHS,
    model_path: str | None = None,
) -> DataFrame:
    """Return the test error per tree depth on the stable split and save the depth-10 tree."""
    stations = read_table(spark, data_dir, "stations")
    return training.compare_depths(
        stations, resolve_model_path(spark, model_path), task, depths
    )


def best_depth_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the test error per tree depth and save the tree with the lowest error."""
    stations = read_table(spark, data_dir, "stations")
    return training.select_best_depth(stations, resolve_model_path(spark, model_path))


def tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every usable station-day in the training and test sets with the depth-10 tree."""
    usable_rows = _read_usable_rows(spark, data_dir)
    predictions = predict(
        train_tree(training.prepare_stable_split(usable_rows)),
        stable_split(usable_rows),
    )
    return predictions.select("id", "date", "tmax", "is_train", "prediction")


def station_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depth-10 tree's test error per station, to identify where it fits poorly."""
    usable_rows = _read_usable_rows(spark, data_dir)
    examples = training.prepare_stable_split(usable_rows)
    predictions = predict(
        train_tree(examples), stable_split(usable_rows).filter(~F.col("is_train"))
    )
    return metrics.compute_station_errors(predictions, examples.train_mean)


def saved_tree_nodes(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train, save and reload the depth-10 tree, and return its nodes for inspection."""
    tree = train_tree(
        training.prepare_stable_split(read_table(spark, data_dir, "stations"))
    )
    return read_tree_nodes(
        spark,
        training.save_and_reload(spark, tree, resolve_model_path(spark, model_path)),
    )


def model_export(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Export a depth-1 and a depth-10 tree to one path and report what external consumers load."""
    stations = read_table(spark, data_dir, "stations")
    return training.export_trees(
        stations, resolve_model_path(spark, model_path), (1, SAVED_DEPTH)
    )


def scoring_tree(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> Tree | None:
    """Train and save the depth-10 tree as a processing run does, then reload it for scoring."""
    tree = train_tree(
        training.prepare_random_split(read_table(spark, data_dir, "stations"))
    )
    return training.save_and_reload(spark, tree, resolve_model_path(spark, model_path))


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Score newly ingested station-days with the saved tree and write the predictions table."""
    tree = scoring_tree(spark, data_dir, model_path)
    new_rows = filter_usable_rows(
        get_latest_observations(read_table(spark, data_dir, "readings"))
    )
    return open_output_store(spark, store_path).publish(
        PREDICTIONS, predict(tree, new_rows)
    )


def model_retrain(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compare trees trained before and after an ingest run on the same test set."""
    stations, readings = (
        read_table(spark, data_dir, name) for name in ("stations", "readings")
    )
    return training.retrain(
        stations,
        upsert_readings(stations, readings),
        resolve_model_path(spark, model_path),
    )


def next_day_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the depth sweep without label leakage by predicting each high from the previous day."""
    return training.compare_next_day_depths(read_table(spark, data_dir, "stations"))


def next_day_forecast(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Forecast each station's high for the day after its latest usable row and write the table."""
    forecasts = training.forecast_next_day(read_table(spark, data_dir, "stations"))
    return open_output_store(spark, store_path).publish(FORECASTS, forecasts)


def unbinned_tree_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of a depth-5 tree trained on all split thresholds instead of 32 bins."""
    return grow_exact_tree(_read_usable_rows(spark, data_dir))


def _read_usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_rows(read_table(spark, data_dir, "stations"))

"""Jobs that train and evaluate decision trees on the station table.

The reports use the stable split, so errors stay comparable across runs as the table grows.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationbook.models.binning import BinnedExamples
from stationbook.models.examples import (
    NEXT_DAY,
    SAME_DAY,
    Task,
    random_split,
    stable_split,
    filter_usable_rows,
)
from stationbook.models.metrics import rmse
from stationbook.models.sweep import (
    DEPTHS,
    select_best_trial,
    sweep_depths,
    get_tree_by_depth,
)
from stationbook.models.trees import (
    SAVED_DEPTH,
    Tree,
    load_tree,
    predict,
    save_tree,
    train_tree,
)
from stationbook.operators.series import with_previous_day
from stationbook.session import cached, map_concurrently, create_small_dataframe


def prepare_random_split(stations_df: DataFrame) -> BinnedExamples:
    """Apply the seeded random train/test split to the usable rows and bin them for training."""
    return BinnedExamples.of(random_split(filter_usable_rows(stations_df)))


def prepare_stable_split(
    stations_df: DataFrame, task: Task = SAME_DAY
) -> BinnedExamples:
    """Apply the stable train/test split to the usable rows and bin them for training."""
    with _cached_split(stations_df, task) as split_df:
        return BinnedExamples.of(split_df, task)


def save_and_reload(
    spark: SparkSession, tree: Tree | None, model_path: str
) -> Tree | None:
    """Save a tree and return the reloaded model, or None if ``tree`` is None."""
    save_tree(spark, tree, model_path)
    return load_tree(spark, model_path) if tree else None


def compare_depths(
    stations_df: DataFrame,
    model_path: str,
    task: Task = SAME_DAY,
    depths: Sequence[int] = DEPTHS,
) -> DataFrame:
    """Return one row per depth with its ``rmse`` or an ``error``, and save the depth-10 tree."""
    spark = stations_df.sparkSession
    examples = prepare_stable_split(stations_df, task)
    trials = sweep_depths(examples, depths)
    save_tree(spark, get_tree_by_depth(trials, SAVED_DEPTH), model_path)
    shared_metrics = (examples.train_rows, examples.test_rows, examples.baseline_rmse())
    return create_small_dataframe(
        spark,
        [(trial.depth, *shared_metrics, trial.rmse, trial.error) for trial in trials],
        "depth int, train_rows bigint, test_rows bigint, "
        "baseline_rmse double, rmse double, error string",
    )


def select_best_depth(
    stations_df: DataFrame,
    model_path: str,
    task: Task = SAME_DAY,
    depths: Sequence[int] = DEPTHS,
) -> DataFrame:
    """Return one row per depth and save the best tree; ``saved_rmse`` is its RMSE once reloaded."""
    spark = stations_df.sparkSession
    examples = prepare_stable_split(stations_df, task)
    trials = sweep_depths(examples, depths)
    best_trial = select_best_trial(trials)
    saved_rmse = (
        save_and_reload(spark, best_trial.tree, model_path).test_rmse(examples)
        if best_trial
        else None
    )
    return create_small_dataframe(
        spark,
        [
            (
                t.depth,
                examples.test_rows,
                t.rmse,
                t is best_trial,
                saved_rmse if t is best_trial else None,
            )
            for t in trials
        ],
        "depth int, test_rows bigint, rmse double, is_best boolean, saved_rmse double",
    )


def retrain(before_df: DataFrame, after_df: DataFrame, model_path: str) -> DataFrame:
    """Train and save a tree on each of two table snapshots, and evaluate both on the later one.

    The split is stable, so no training row of the earlier snapshot leaks into the later test set.
    """
    spark = before_df.sparkSession
    with _cached_split(before_df) as old_split_df, _cached_split(
        after_df
    ) as new_split_df:
        old_examples, new_examples = map_concurrently(
            spark, BinnedExamples.of, [old_split_df, new_split_df]
        )
        old_tree, new_tree = map_concurrently(
            spark, train_tree, [old_examples, new_examples]
        )
        loaded_tree = save_and_reload(spark, old_tree, model_path)
        # The old tree uses different bins, so evaluate it on raw rows instead of binned examples.
        predictions_df = predict(loaded_tree, new_split_df.filter(~F.col("is_train")))
        old_rmse = predictions_df.agg(rmse(F.col("prediction"), F.col("tmax"))).first()[
            0
        ]
    save_tree(spark, new_tree, model_path)
    rows = [
        ("before", old_examples.train_rows, new_examples.test_rows, old_rmse),
        (
            "after",
            new_examples.train_rows,
            new_examples.test_rows,
            new_tree.test_rmse(new_examples) if new_tree else None,
        ),
    ]
    schema = "model string, train_rows bigint, test_rows bigint, rmse double"
    return create_small_dataframe(spark, rows, schema)


def export_trees(
    stations_df: DataFrame, model_path: str, depths: Sequence[int]
) -> DataFrame:
    """Export a tree of each depth to the same path in turn, reloading each with plain Spark ML.

    Each row describes the model an external consumer would load: its size, its RMSE on all usable
    rows, and the number of predictions that differ from those made before saving.
    """
    spark = stations_df.sparkSession
    examples = prepare_random_split(stations_df)
    rows = []
    for export_number, depth in enumerate(
        depths if examples.train_rows else (), start=1
    ):
        tree = train_tree(examples, depth)
        save_tree(spark, tree, model_path)
        loaded_model = DecisionTreeRegressionModel.load(model_path)
        predictions_df = predict(
            tree, filter_usable_rows(stations_df)
        ).withColumnRenamed("prediction", "before")
        metrics_df = predict(Tree(loaded_model, tree.task), predictions_df).agg(
            F.count("*"),
            F.count_if(~F.equal_null("prediction", "before")),
            rmse(F.col("prediction"), F.col("tmax")),
        )
        rows.append(
            (
                export_number,
                loaded_model.getMaxDepth(),
                loaded_model.numNodes,
                *metrics_df.first(),
            )
        )
    metrics_schema = "scored_rows bigint, changed_rows bigint, rmse double"
    return create_small_dataframe(
        spark, rows, f"export int, depth int, nodes int, {metrics_schema}"
    )


def compare_next_day_depths(
    stations_df: DataFrame, depths: Sequence[int] = DEPTHS
) -> DataFrame:
    """Return one row per depth comparing next-day ``tmax`` RMSE with a persistence baseline."""
    with _cached_split(
        with_previous_day(filter_usable_rows(stations_df)), NEXT_DAY
    ) as lagged_df:
        examples = BinnedExamples.of(lagged_df, NEXT_DAY)
        test_df = lagged_df.filter(~F.col("is_train"))
        persistence_rmse = test_df.agg(rmse(F.col("last_tmax"), F.col("tmax"))).first()[
            0
        ]
    shared_metrics = (examples.train_rows, examples.test_rows, persistence_rmse)
    return create_small_dataframe(
        stations_df.sparkSession,
        [
            (trial.depth, *shared_metrics, trial.rmse)
            for trial in sweep_depths(examples, depths)
        ],
        "depth int, train_rows bigint, test_rows bigint, persistence_rmse double, rmse double",
    )


def forecast_next_day(stations_df: DataFrame) -> DataFrame:
    """Forecast each station's ``tmax`` for the day after its latest usable row.

    The tree is trained on all pairs of consecutive days.
    """
    usable_df = filter_usable_rows(stations_df)
    with cached(with_previous_day(usable_df).select(*NEXT_DAY.columns)) as lagged_df:
        tree = train_tree(
            BinnedExamples.of(lagged_df.withColumn("is_train", F.lit(True)), NEXT_DAY)
        )
    latest_df = usable_df.groupBy("id").agg(
        F.date_add(F.max("date"), 1).alias("forecast_date"),
        F.max_by("tmax", "date").alias("last_tmax"),
        F.max_by("tmin", "date").alias("last_tmin"),
    )
    return predict(tree, latest_df).withColumnRenamed("prediction", "forecast")


def _cached_split(
    daily_df: DataFrame, task: Task = SAME_DAY
) -> AbstractContextManager[DataFrame]:
    """Cache the task's columns and ``is_train``, since the stable split's hashing is expensive."""
    return cached(
        stable_split(filter_usable_rows(daily_df, task)).select(
            "is_train", *task.columns
        )
    )

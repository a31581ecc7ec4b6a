"""Root mean squared error (RMSE) metrics."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationbook.functions.validity import is_finite


def rmse(prediction: Column, label: Column) -> Column:
    """Return an aggregate expression for the RMSE, which is null for empty input."""
    error = prediction - label
    return F.sqrt(F.avg(error * error))


def evaluate_mean_baseline(examples_df: DataFrame, label: str = "tmax") -> DataFrame:
    """Return one row with the train and test row counts, the training mean and its test RMSE.

    The RMSE decomposes into the standard deviation of the test labels and the difference between
    the train and test means, so it can be computed in one pass.
    """
    is_train = F.col("is_train")
    train_label = F.when(is_train, F.col(label))
    test_label = F.when(~is_train, F.col(label))
    error = F.hypot(F.stddev_pop(test_label), F.avg(test_label) - F.avg(train_label))
    # Infinite test labels have a NaN standard deviation, but an infinite error from a finite mean.
    error = F.when(
        is_finite(F.avg(train_label)), F.nanvl(error, F.lit(math.inf))
    ).otherwise(error)
    return examples_df.agg(
        F.count(train_label).alias("train_rows"),
        F.count(test_label).alias("test_rows"),
        F.avg(train_label).alias("train_mean"),
        error.alias("rmse"),
    )


def compute_station_errors(
    predictions_df: DataFrame, baseline: float, label: str = "tmax"
) -> DataFrame:
    """Compute per-station RMSE and bias of ``prediction``, and the RMSE of a constant baseline."""
    prediction = F.col("prediction")
    actual = F.col(label)
    return predictions_df.groupBy("id").agg(
        F.count("*").alias("test_rows"),
        rmse(F.lit(baseline).cast("double"), actual).alias("baseline_rmse"),
        rmse(prediction, actual).alias("rmse"),
        F.avg(prediction - actual).alias("bias"),
    )

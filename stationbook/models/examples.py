"""Choosing the rows to learn from, and dividing them into training and test rows."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationbook.functions.validity import is_not_missing

# The share of rows that trains, in tenths, and the seed of the random split and of the trees.
TRAIN_TENTHS = 8
SEED = 41


@dataclass(frozen=True)
class Task:
    """Which column a model learns from which."""

    features: tuple[str, ...]
    label: str

    @property
    def columns(self) -> tuple[str, ...]:
        """The features and the label, each once."""
        return tuple(dict.fromkeys([*self.features, self.label]))

    def feature_array(self) -> Column:
        """The features of a row, in order."""
        return F.array(*self.features).cast("array<double>")


# The label is one of the features here, so the error shows how finely a tree can quantise it and
# says nothing about the weather. ``NEXT_DAY`` is the task without that leak.
SAME_DAY = Task(features=("tmax", "tmin"), label="tmax")
NEXT_DAY = Task(features=("last_tmax", "last_tmin"), label="tmax")


def filter_usable_rows(rows: DataFrame, task: Task = SAME_DAY) -> DataFrame:
    """The rows whose features and label are all neither null nor NaN."""
    return rows.filter(
        reduce(and_, (is_not_missing(F.col(name)) for name in task.columns))
    )


def with_features(rows: DataFrame, task: Task = SAME_DAY) -> DataFrame:
    """The usable rows with a ``features`` array and a ``label``."""
    added = {
        "features": task.feature_array(),
        "label": F.col(task.label).cast("double"),
    }
    return filter_usable_rows(rows, task).withColumns(added)


def stable_split(rows: DataFrame) -> DataFrame:
    """Add ``bucket`` and ``is_train`` by the MD5 of ``id|date``, which any system can repeat."""
    digest = F.md5(F.concat_ws("|", "id", F.col("date").cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 10
    bucketed = rows.withColumn("bucket", bucket.cast("int"))
    return bucketed.withColumn("is_train", F.col("bucket") < TRAIN_TENTHS)


def random_split(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``is_train`` by an independent draw per row. Each seed gives another split.

    The generator is keyed by the seed and the row's identity, where ``rand`` and ``randomSplit``
    go by its position. A task that is run again after losing an executor thus draws the same, and
    no row can end up on both sides.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "id", "date"), 10)
    return rows.withColumn("is_train", draw < TRAIN_TENTHS)

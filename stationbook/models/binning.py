"""Aggregate examples into the sufficient statistics for binned regression trees.

A tree with 32 bins cannot distinguish rows that fall in the same bin for every feature, and under
squared error it needs only their count and mean label. Trees are therefore trained and evaluated
on one weighted row per bin combination, or *cell*. This takes two passes over the examples for any
number of trees, whereas training on raw rows takes one pass per level of every tree.

Each bin is represented by a training value, its center, and extends halfway to the adjacent
centers. These midpoints are exactly the split thresholds that Spark ML derives from the cells, so
the trained model can be applied to raw rows and routes each to the same leaf as its cell.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stationbook.functions.validity import is_finite
from stationbook.models.examples import SAME_DAY, Task
from stationbook.session import checkpoint_dataframe

BINS = 32

# Bin centers are chosen from this many quantiles, so binning is invariant to offset and scale.
_QUANTILES = 1024


@dataclass(frozen=True)
class BinnedExamples:
    """Examples aggregated by train/test split and feature bins.

    ``cells`` has ``is_train``, ``features``, the count ``rows``, the mean ``label`` and its
    ``variance``. Rows with infinite labels get separate cells, with the label in ``infinity``.
    """

    task: Task
    bins: int
    cells: DataFrame
    train_rows: int
    test_rows: int
    train_mean: float | None
    infinite_train_rows: int

    @classmethod
    def of(
        cls, examples: DataFrame, task: Task = SAME_DAY, bins: int = BINS
    ) -> BinnedExamples:
        """Bin valid examples with an ``is_train`` column. Bins are fitted on training rows only."""
        bin_centers = compute_bin_centers(
            examples.filter("is_train"), task.features, bins
        )
        bin_columns = {
            f"bin_{i}": quantize_feature(name, bin_centers[i])
            for i, name in enumerate(task.features)
        }
        label = F.col(task.label).cast("double")
        cells = (
            examples.withColumns(bin_columns)
            .groupBy(
                "is_train",
                F.when(~is_finite(label), label).alias("infinity"),
                *bin_columns,
            )
            .agg(
                array_to_vector(F.array(*bin_columns)).alias("features"),
                F.count("*").alias("rows"),
                F.avg(label).alias("label"),
                F.var_pop(label).alias("variance"),
            )
        )
        train_rows = F.when(F.col("is_train"), F.col("rows"))
        totals = Observation()
        observed = cells.observe(
            totals,
            F.zeroifnull(F.sum(train_rows)).alias("train_rows"),
            F.zeroifnull(F.sum(F.when(~F.col("is_train"), F.col("rows")))).alias(
                "test_rows"
            ),
            (F.sum(train_rows * F.col("label")) / F.sum(train_rows)).alias(
                "train_mean"
            ),
            F.zeroifnull(F.sum(F.when(F.isnotnull("infinity"), train_rows))).alias(
                "infinite_train_rows"
            ),
        )
        return cls(task, bins, checkpoint_dataframe(observed), **totals.get)

    def training_cells(self) -> DataFrame:
        """Return the cells in the training split."""
        return self.cells.filter("is_train")

    def test_cells(self) -> DataFrame:
        """Return the cells in the test split."""
        return self.cells.filter(~F.col("is_train"))

    def baseline_rmse(self) -> float | None:
        """Return the test RMSE of a baseline that always predicts the training mean."""
        return compute_cell_rmse(
            self.test_cells(), F.lit(self.train_mean).cast("double")
        )


def compute_cell_rmse(cells: DataFrame, prediction: Column) -> float | None:
    """Compute the RMSE over the rows aggregated into ``cells``. Return None if there are none."""
    residual = prediction - F.col("label")
    cell_mse = (
        F.when(F.isnull("infinity"), F.col("variance")).otherwise(0)
        + residual * residual
    )
    return cells.agg(F.sqrt(F.sum(F.col("rows") * cell_mse) / F.sum("rows"))).first()[0]


def compute_bin_centers(
    df: DataFrame, features: Sequence[str], bins: int
) -> list[list[float]]:
    """Return up to ``bins`` finite values per feature, evenly spaced by rank."""
    probabilities = F.expr(
        f"array({', '.join(f'{n / _QUANTILES}D' for n in range(_QUANTILES + 1))})"
    )
    values = (F.col(name).cast("double") for name in features)
    quantiles = df.agg(
        *(F.percentile_approx(F.when(is_finite(v), v), probabilities) for v in values)
    )
    return [
        _select_bin_centers(feature_quantiles or [], bins)
        for feature_quantiles in quantiles.first()
    ]


def quantize_feature(feature: str, bin_centers: Sequence[float]) -> Column:
    """Map a feature value to the nearest bin center, choosing the lower one on a tie."""
    column = "`" + feature.replace("`", "``") + "`"

    def build_search_sql(centers: Sequence[float]) -> str:
        if len(centers) == 1:
            return f"{centers[0]!r}D"
        half = len(centers) // 2
        midpoint = centers[half - 1] / 2 + centers[half] / 2
        return f"IF({column} <= {midpoint!r}D, {build_search_sql(centers[:half])}, {build_search_sql(centers[half:])})"

    return F.expr(build_search_sql(bin_centers or [0.0]))


def _select_bin_centers(quantiles: Sequence[float], bins: int) -> list[float]:
    """Select the centers of equal-frequency bins. Each distinct value fills at most one bin."""
    values, counts = np.unique(quantiles, return_counts=True)
    if len(values) <= bins:
        return values.tolist()
    # The n most frequent values get their own bins, and the rest share the remaining bins.
    remaining_rows = np.cumsum(np.sort(counts))[::-1][:bins]
    cumulative_counts = np.cumsum(
        np.minimum(counts, np.min(remaining_rows / np.arange(bins, 0, -1)))
    )
    center_ranks = (np.arange(bins) + 0.5) / bins * cumulative_counts[-1]
    return values[np.unique(np.searchsorted(cumulative_counts, center_ranks))].tolist()

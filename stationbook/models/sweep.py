"""Hyperparameter sweep over tree depth, scored by test RMSE."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from stationbook.models.binning import BinnedExamples
from stationbook.models.trees import Tree, train_tree
from stationbook.session import JOB_ERRORS, map_concurrently

log = logging.getLogger(__name__)

# The depths that a processing run compares.
DEPTHS = (1, 5, 10, 15, 20)

# Relative tolerance within which two RMSE values count as equal.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Trial:
    """The result for one depth: a tree and its test RMSE, or an error message on failure."""

    depth: int
    tree: Tree | None = None
    rmse: float | None = None
    error: str | None = None

    @property
    def name(self) -> str:
        """The display name used in reports."""
        return f"depth={self.depth}"


def sweep_depths(
    examples: BinnedExamples, depths: Sequence[int] = DEPTHS
) -> list[Trial]:
    """Run one trial per depth. A failed trial does not stop the others.

    Return an empty list if the training or test set is empty.
    """
    if examples.train_rows == 0 or examples.test_rows == 0:
        return []

    def run_trial(depth: int) -> Trial:
        try:
            tree = train_tree(examples, depth)
            return Trial(depth, tree, tree.test_rmse(examples))
        except JOB_ERRORS as error:
            log.error("the tree of depth %s failed: %s", depth, error)
            return Trial(depth, error=str(error))

    return map_concurrently(examples.cells.sparkSession, run_trial, depths)


def get_tree_by_depth(trials: Sequence[Trial], depth: int) -> Tree | None:
    """Return the tree trained for the given depth, if any."""
    return next((trial.tree for trial in trials if trial.depth == depth), None)


def select_best_trial(trials: Sequence[Trial]) -> Trial | None:
    """Return the trial with the lowest RMSE, or None if none succeeded.

    Ties go to the smallest depth. A NaN RMSE, which infinite labels can cause, counts as infinite.
    """
    scored = [
        (t, math.inf if math.isnan(t.rmse) else t.rmse)
        for t in trials
        if t.rmse is not None
    ]
    min_rmse = min((rmse for _, rmse in scored), default=0.0)
    best_trials = (
        trial for trial, rmse in scored if rmse <= min_rmse * (1 + _TIE_TOLERANCE)
    )
    return min(best_trials, key=lambda trial: trial.depth, default=None)

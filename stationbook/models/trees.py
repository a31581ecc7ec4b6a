"""Training, scoring, persistence and inspection of a regression tree."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationbook.models.binning import BinnedExamples, compute_cell_rmse
from stationbook.models.examples import SEED, Task
from stationbook.models.tree_files import export_model, recompute_node_statistics
from stationbook.session import create_small_dataframe
from stationbook.sources.store import Store

log = logging.getLogger(__name__)

# The depth of the tree that is saved for scoring.
SAVED_DEPTH = 10

NODES_SCHEMA = (
    "node int, feature string, threshold double, train_rows bigint, prediction double"
)
_MODEL = "model"


@dataclass(frozen=True)
class Tree:
    """A Spark ML tree and the columns it was trained on. ``path`` is set when it is loaded."""

    model: DecisionTreeRegressionModel
    task: Task
    path: str | None = None

    def test_rmse(self, examples: BinnedExamples) -> float | None:
        """Return the RMSE on the test split of the dataset used to train this tree."""
        return compute_cell_rmse(
            self.model.transform(examples.test_cells()), F.col("prediction")
        )


def train_tree(examples: BinnedExamples, depth: int = SAVED_DEPTH) -> Tree | None:
    """Fit a least-squares tree of at most ``depth``, or return None if the training set is empty.

    Squared error cannot be minimised for infinite labels, so only finite labels determine the
    splits. Each node's count and predicted mean still include all training rows that reach it.
    """
    if examples.train_rows == 0:
        return None
    regressor = DecisionTreeRegressor(
        maxDepth=depth, maxBins=examples.bins, weightCol="rows", seed=SEED
    )
    cells_df = examples.training_cells()
    if examples.infinite_train_rows == 0:
        return Tree(regressor.fit(cells_df), examples.task)
    if examples.infinite_train_rows == examples.train_rows:
        finite_df = cells_df.withColumn("label", F.lit(0.0))
    else:
        finite_df = cells_df.filter(F.isnull("infinity"))
    return Tree(
        recompute_node_statistics(regressor.fit(finite_df), cells_df), examples.task
    )


def predict(tree: Tree | None, df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column. The input must have no missing features.

    Return an empty DataFrame if ``tree`` is None.
    """
    if tree is None:
        return df.withColumn("prediction", F.lit(None).cast("double")).filter(
            F.lit(False)
        )
    features_df = df.withColumn("features", array_to_vector(tree.task.feature_array()))
    return tree.model.transform(features_df).drop("features")


def save_tree(spark: SparkSession, tree: Tree | None, model_path: str) -> None:
    """Save a tree to ``model_path``, replacing any existing one. Do nothing if ``tree`` is None.

    ``DecisionTreeRegressionModel.load`` can read the path directly. ``load_tree`` reads a separate
    copy that is replaced by a commit, so a concurrent reader gets either the old or the new tree.
    """
    if tree is not None:
        store = Store.open(spark, model_path).replace_folder(_MODEL, tree.model.save)
        export_model(spark, store.folder(_MODEL), store.root)
        store.mark(features=tree.task.features, label=tree.task.label).commit()
        log.info(
            "saved the tree of depth %d at %s", tree.model.getMaxDepth(), model_path
        )


def load_tree(spark: SparkSession, model_path: str) -> Tree | None:
    """Load the latest tree saved at ``model_path``, or return None if there is none."""
    store = Store.open(spark, model_path)
    path = store.folder(_MODEL)
    if path is None:
        return None
    task = Task(tuple(store.marks["features"]), store.marks["label"])
    return Tree(DecisionTreeRegressionModel.load(path), task, path)


def read_tree_nodes(spark: SparkSession, tree: Tree | None) -> DataFrame:
    """Read the decision rules of a loaded tree from the node table saved by Spark ML.

    The root is node 1. Rows whose ``feature`` is at most ``threshold`` go from node ``k`` to
    ``2k`` and the others to ``2k + 1``. Both columns are null for leaves.
    """
    if tree is None:
        return create_small_dataframe(spark, [], NODES_SCHEMA)
    nodes_by_id = {
        node.id: node for node in spark.read.parquet(f"{tree.path}/data").collect()
    }
    rows, stack = [], [(1, nodes_by_id[0])]
    while stack:
        node_number, node = stack.pop()
        feature = threshold = None
        if node.leftChild >= 0:
            feature = tree.task.features[node.split.featureIndex]
            (threshold,) = node.split.leftCategoriesOrThreshold
            stack.append((2 * node_number, nodes_by_id[node.leftChild]))
            stack.append((2 * node_number + 1, nodes_by_id[node.rightChild]))
        total_weight = node.impurityStats[0]
        rows.append(
            (node_number, feature, threshold, round(total_weight), node.prediction)
        )
    return create_small_dataframe(spark, sorted(rows), NODES_SCHEMA)

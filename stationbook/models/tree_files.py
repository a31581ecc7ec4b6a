"""Utilities for Spark ML's saved tree format: a ``metadata`` directory and a node table."""

from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationbook.session import get_scratch_dir, create_small_dataframe
from stationbook.sources import files

_CHILD_COLUMNS = ("leftChild", "rightChild")


def export_model(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Copy a saved model to ``target_dir``, overwriting any existing model."""
    for subdir in ("data", "metadata"):
        _copy_data_files(spark, f"{source_dir}/{subdir}", f"{target_dir}/{subdir}")


def recompute_node_statistics(
    model: DecisionTreeRegressionModel, cells_df: DataFrame
) -> DecisionTreeRegressionModel:
    """Return a model with the same splits, recomputing node counts and means from ``cells_df``."""
    spark = cells_df.sparkSession
    routed_df = model.copy().setLeafCol("leaf").transform(cells_df)
    sums_df = routed_df.groupBy("leaf").agg(
        F.sum("rows"), F.sum(F.col("rows") * F.col("label"))
    )
    leaf_stats = [totals for _, *totals in sorted(sums_df.collect())]
    with files.temporary_folder(spark, f"{get_scratch_dir(spark)}/tree") as temp_dir:
        model.save(f"{temp_dir}/before")
        nodes_df = spark.read.parquet(f"{temp_dir}/before/data")
        # Nodes and leaves are both numbered in preorder, so reverse order visits children first.
        nodes = sorted(nodes_df.toArrow().to_pylist(), key=lambda node: node["id"])
        for node in reversed(nodes):
            if node["leftChild"] < 0:
                count, label_sum = leaf_stats.pop()
            else:
                left, right = (
                    nodes[node[side]]["impurityStats"] for side in _CHILD_COLUMNS
                )
                count, label_sum = left[0] + right[0], left[1] + right[1]
            node["impurityStats"][:2], node["prediction"] = (
                float(count),
                label_sum,
            ), label_sum / count
        updated_df = create_small_dataframe(
            spark, [tuple(node.values()) for node in nodes], nodes_df.schema.toDDL()
        )
        updated_df.coalesce(1).write.parquet(f"{temp_dir}/after/data")
        _copy_data_files(
            spark, f"{temp_dir}/before/metadata", f"{temp_dir}/after/metadata"
        )
        return DecisionTreeRegressionModel.load(f"{temp_dir}/after")


def _copy_data_files(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Copy data files, reusing the target's existing file names so that nothing needs deleting."""
    source_names, existing_names = (
        sorted(
            name for name in files.list_names(spark, directory) if name[0] not in "._"
        )
        for directory in (source_dir, target_dir)
    )
    if len(existing_names) > len(source_names):
        raise FileExistsError(
            f"{target_dir} holds files that are not those of a tree like this one"
        )
    for name, target_name in zip(
        source_names, existing_names + source_names[len(existing_names) :], strict=True
    ):
        files.copy(spark, f"{source_dir}/{name}", f"{target_dir}/{target_name}")

"""Package boosted trees as a standard MLlib model that is saved, loaded and scored in the JVM."""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stationload.model.splits import NODE_DTYPE
from stationload.sources import files
from stationload.sources.scratch import make_scratch_path

_SAVED_NODE_SQL = """struct(
    int(id) AS id, prediction, variance AS impurity, sums AS impurityStats,
    bigint(sums[0]) AS rawCount, gain, int(`left`) AS leftChild,
    int(if(input < 0, -1, `left` + 1)) AS rightChild,
    struct(int(input) AS featureIndex,
           if(input < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
           -1 AS numCategories) AS split) AS nodeData"""


class Forest(NamedTuple):
    """A tree ensemble whose weighted outputs are added to the base prediction `start`."""

    start: float
    model: GBTRegressionModel

    @property
    def n_trees(self) -> int:
        """The number of trees in the ensemble."""
        return self.model.getNumTrees

    def with_output(self, df: DataFrame, inputs: Column) -> DataFrame:
        """Score the `inputs` array and add the result as `prediction`."""
        scored_df = self.model.transform(with_feature_vector(df, inputs)).drop(
            "features"
        )
        return scored_df.withColumn("prediction", self.start + col("prediction"))


def with_feature_vector(df: DataFrame, inputs: Column) -> DataFrame:
    """Add the `inputs` array as an MLlib `features` vector."""
    return df.withColumn("features", array_to_vector(inputs))


def chain(
    spark: SparkSession, trees: Sequence[DecisionTreeRegressionModel], weight: float
) -> GBTRegressionModel:
    """Combine trees into a GBT model using a public JVM constructor that PySpark does not wrap."""
    gateway = spark.sparkContext._gateway
    regression = gateway.jvm.org.apache.spark.ml.regression
    java_trees = gateway.new_array(regression.DecisionTreeRegressionModel, len(trees))
    java_weights = gateway.new_array(gateway.jvm.double, len(trees))
    for i, tree in enumerate(trees):
        java_trees[i], java_weights[i] = tree._java_obj, float(weight)
    uid = f"trees_{uuid.uuid4().hex}"
    return GBTRegressionModel(
        regression.GBTRegressionModel(uid, java_trees, java_weights)
    )


def build_model_from_nodes(
    spark: SparkSession, trees: Sequence[np.ndarray], weight: float, n_inputs: int
) -> GBTRegressionModel:
    """Build a GBT model from node arrays by saving them in MLlib's format and loading the result."""
    scratch_path = make_scratch_path(spark, "trees")
    write_nodes(spark, trees, weight, n_inputs, scratch_path)
    try:
        return GBTRegressionModel.load(scratch_path)
    finally:
        files.remove_own(spark, scratch_path)


def write_nodes(
    spark: SparkSession,
    trees: Sequence[np.ndarray],
    weight: float,
    n_inputs: int,
    path: str,
) -> None:
    """Write node arrays in MLlib's saved model format."""

    def build_metadata(class_name: str, **extra_fields) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "sparkVersion": spark.version,
        }
        defaults = {
            "timestamp": 0,
            "paramMap": {"impurity": "variance"},
            "defaultParamMap": {},
        }
        return json.dumps(
            header | defaults | {"uid": f"trees_{uuid.uuid4().hex}"} | extra_fields
        )

    nodes = np.concatenate(trees)
    sizes = list(map(len, trees))
    columns = {name: nodes[name].tolist() for name in NODE_DTYPE.names} | {
        "treeID": np.repeat(np.arange(len(trees), dtype=np.int32), sizes),
        "id": np.concatenate([np.arange(size) for size in sizes]),
    }
    tree_metadata_df = spark.range(len(trees), numPartitions=1).select(
        col("id").cast("int").alias("treeID"),
        lit(build_metadata("DecisionTreeRegressionModel")).alias("metadata"),
        lit(float(weight)).alias("weights"),
    )
    nodes_df = spark.createDataFrame(pa.table(columns)).selectExpr(
        "treeID", _SAVED_NODE_SQL
    )
    nodes_df.write.parquet(f"{path}/data")
    tree_metadata_df.write.parquet(f"{path}/treesMetadata")
    model_metadata = build_metadata(
        "GBTRegressionModel", numFeatures=n_inputs, numTrees=len(trees)
    )
    files.create_text_file(spark, f"{path}/metadata/part-00000", model_metadata)


def read_nodes(spark: SparkSession, path: str) -> list[np.ndarray]:
    """Read a saved model as one node array per tree."""
    rows = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    nodes_by_id = {(row.treeID, row.id): row for row in rows}
    trees = []
    for tree_id in sorted({row.treeID for row in rows}):
        queue, nodes = [(0, 0)], []
        for node_id, depth in queue:
            node = nodes_by_id[tree_id, node_id]
            split = (-1, -1, -1)
            if node.leftChild >= 0:
                split = (
                    node.split.featureIndex,
                    len(queue),
                    *node.split.leftCategoriesOrThreshold,
                )
                queue += (node.leftChild, depth + 1), (node.rightChild, depth + 1)
            stats = node.gain, node.prediction, node.impurity, node.impurityStats
            nodes.append((depth, *split, *stats))
        trees.append(np.array(nodes, NODE_DTYPE))
    return trees

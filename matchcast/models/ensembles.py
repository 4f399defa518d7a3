"""Boosted trees as Spark ML models for batch and streaming inference in the JVM."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import JavaMLWritable
from pyspark.ml.wrapper import JavaPredictionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, exp, greatest

from matchcast.models.batch_scoring import Chain, PlainTree, predict_chains
from matchcast.operators.frames import create_local_dataframe
from matchcast.session import run_concurrently
from matchcast.sources import storage
from matchcast.sources.workspace import new_scratch_folder, scratch_scope

_FEATURES = "_tree_features"
_OUTPUT = "_tree_output"

# Spark ML's persistence format for tree ensembles. Newer Spark versions can read older formats.
_FORMAT_VERSION = "4.0.0"
_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id:int, prediction:double, impurity:double, "
    "impurityStats:array<double>, rawCount:bigint, gain:double, leftChild:int, rightChild:int, "
    "split:struct<featureIndex:int, leftCategoriesOrThreshold:array<double>, numCategories:int>>"
)
# toDebugString prints each tree's weight, then its nodes in depth-first order at full precision.
_DEBUG_TREE_PATTERN = re.compile(r"Tree \d+ \(weight (\S+)\):")
_DEBUG_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Ensemble(JavaPredictionModel, JavaMLWritable):
    """Thin ``GBTRegressionModel`` wrapper; PySpark's own takes seconds to wrap all the trees."""

    @classmethod
    def load(cls, folder: str) -> Ensemble:
        regression = SparkSession.active()._jvm.org.apache.spark.ml.regression
        java_model = regression.GBTRegressionModel.load(folder)
        if (java_model.getFeaturesCol(), java_model.getPredictionCol()) != (
            _FEATURES,
            _OUTPUT,
        ):
            raise ValueError(f"the trees in {folder} read or write other columns")
        return cls(java_model)

    def plain_trees(self) -> list[PlainTree]:
        """Extract the weighted trees from the JVM model, padded to a common depth."""
        _, *tokens = _DEBUG_TREE_PATTERN.split(self._call_java("toDebugString"))
        trees = [
            _parse_tree_nodes(float(weight), nodes)
            for weight, nodes in batched(tokens, 2)
        ]
        depth = (max(max(leaves) for _, leaves in trees) + 1).bit_length() - 1
        return [
            _pad_tree_to_depth(splits, leaves, max(depth, 1))
            for splits, leaves in trees
        ]


@dataclass(frozen=True)
class BoostedTrees:
    """A boosted model with one ensemble for regression, or one per class margin for classification.

    ``gains`` holds the total loss reduction from each feature's splits. If ``in_batches`` is set,
    scoring runs on Arrow batches in Python workers, which is several times faster on large tables.
    Both modes give the same outputs up to floating-point rounding.
    """

    ensembles: tuple[Ensemble, ...]
    gains: tuple[float, ...]
    in_batches: bool = False

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        chains: Sequence[Sequence[PlainTree]],
        gains: Sequence[float],
    ) -> BoostedTrees:
        """Build a model in which each output is the sum of one sequence of trees in ``chains``."""
        build_jobs = (
            partial(_as_spark_model, spark, trees, len(gains)) for trees in chains
        )
        return cls(tuple(run_concurrently(spark, *build_jobs)), tuple(gains))

    @property
    def outputs(self) -> int:
        return len(self.ensembles)

    def predict(
        self, df: DataFrame, features: Sequence[Column], names: Sequence[str]
    ) -> DataFrame:
        """Add the prediction columns ``names``. Classifiers output the softmax of their margins."""
        add_margins = (
            self._margins_by_batch if self.in_batches else self._margins_by_row
        )
        scored_df = add_margins(df.drop(*names), array(*features), names)
        if self.outputs > 1:
            exps = {name: exp(col(name) - greatest(*names)) for name in names}
            scored_df = scored_df.withColumns(
                {name: exps[name] / sum(exps.values()) for name in names}
            )
        return scored_df

    def _margins_by_row(
        self, df: DataFrame, features: Column, names: Sequence[str]
    ) -> DataFrame:
        scored_df = df.withColumn(_FEATURES, array_to_vector(features))
        for name, ensemble in zip(names, self.ensembles, strict=True):
            scored_df = ensemble.transform(scored_df).withColumnRenamed(_OUTPUT, name)
        return scored_df.drop(_FEATURES)

    def _margins_by_batch(
        self, df: DataFrame, features: Column, names: Sequence[str]
    ) -> DataFrame:
        chains = [
            Chain.of(model.plain_trees(), model.numFeatures) for model in self.ensembles
        ]

        def predict_margins(batch: pa.Array) -> pa.Array:
            return predict_chains(chains, batch)

        # Use a unique name so Spark does not deduplicate equal UDFs, e.g. of a model and its copy.
        predict_margins.__name__ = f"tree_margins_{uuid.uuid4().hex[:12]}"
        margins = arrow_udf(predict_margins, "array<double>")(
            features.cast("array<double>")
        )
        output_indices = zip(names, range(self.outputs), strict=True)
        output_cols = {name: col(_OUTPUT)[i] for name, i in output_indices}
        return df.withColumn(_OUTPUT, margins).withColumns(output_cols).drop(_OUTPUT)

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of the total gain, or all zeros if there are no splits."""
        return np.array(self.gains) / (sum(self.gains) or 1)

    def save(self, folder: str) -> dict:
        """Save the ensembles and return the parameters required by ``load``."""
        for index, ensemble in enumerate(self.ensembles):
            ensemble.save(f"{folder}/ensemble-{index}")
        return {"outputs": self.outputs, "gains": list(self.gains)}

    @classmethod
    def load(cls, folder: str, parameters: dict, features: int) -> BoostedTrees:
        paths = [f"{folder}/ensemble-{index}" for index in range(parameters["outputs"])]
        ensembles = tuple(map(Ensemble.load, paths))
        gains = tuple(parameters["gains"])
        if {len(gains), *(ensemble.numFeatures for ensemble in ensembles)} != {
            features
        }:
            raise ValueError(f"the trees were not fitted on {features} features")
        return cls(ensembles, gains)


@scratch_scope()
def _as_spark_model(
    spark: SparkSession, trees: Sequence[PlainTree], features: int
) -> Ensemble:
    """Convert trees to a Spark ML ensemble by writing them in its persistence format and loading it.

    Spark ML has no Python constructor for an ensemble.
    """
    folder = new_scratch_folder(spark)
    tree_metadata = json.dumps(_build_metadata("DecisionTreeRegressionModel"))
    weights = [(tree_id, tree_metadata, 1.0) for tree_id in range(len(trees))]
    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _iter_reachable_nodes(tree)
    ]
    create_local_dataframe(spark, weights, _TREE_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/treesMetadata"
    )
    create_local_dataframe(spark, nodes, _NODE_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/data"
    )
    metadata = {
        **_build_metadata("GBTRegressionModel"),
        "numFeatures": features,
        "numTrees": len(trees),
    }
    storage.write_json(spark, f"{folder}/metadata/part-00000", metadata, indent=None)
    return Ensemble.load(folder)


def _build_metadata(kind: str) -> dict:
    return {
        "class": f"org.apache.spark.ml.regression.{kind}",
        "timestamp": 0,
        "sparkVersion": _FORMAT_VERSION,
        "uid": f"{kind}_{uuid.uuid4().hex[:12]}",
        "paramMap": {"featuresCol": _FEATURES, "predictionCol": _OUTPUT},
        "defaultParamMap": {"impurity": "variance"},
    }


def _parse_tree_nodes(
    weight: float, debug_string: str
) -> tuple[dict[int, tuple], dict[int, float]]:
    """Parse one tree's debug string into splits and weighted leaf values, keyed by heap index."""
    splits, leaves, stack = {}, {}, [0]
    for feature, threshold, value in _DEBUG_NODE_PATTERN.findall(debug_string):
        node = stack.pop()
        if value:
            leaves[node] = weight * float(value)
        else:
            splits[node] = int(feature), float(threshold)
            stack += [2 * node + 2, 2 * node + 1]
    return splits, leaves


def _pad_tree_to_depth(
    splits: dict[int, tuple], leaves: dict[int, float], depth: int
) -> PlainTree:
    """Pad a tree to ``depth``, propagating each shallower leaf's value to its descendants."""
    num_internal = 2**depth - 1
    values = [leaves.get(0)]
    for node in range(1, 2 * num_internal + 1):
        values.append(leaves.get(node, values[(node - 1) // 2]))
    features, thresholds = zip(
        *(splits.get(node, (0, np.inf)) for node in range(num_internal))
    )
    return PlainTree(features, thresholds, values[num_internal:])


def _iter_reachable_nodes(tree: PlainTree) -> Iterator[tuple]:
    """Yield reachable nodes in breadth-first order, skipping internal nodes that do not split."""
    num_internal = len(tree.features)
    empty_stats = (0.0, [0.0, 0.0, 0.0], 0, 0.0)
    queue = [0]
    for node_id, node in enumerate(queue):
        while node < num_internal and tree.thresholds[node] == np.inf:
            node = 2 * node + 1
        if node < num_internal:
            split = (tree.features[node], [tree.thresholds[node]], -1)
            yield node_id, 0.0, *empty_stats, len(queue), len(queue) + 1, split
            queue += [2 * node + 1, 2 * node + 2]
        else:
            yield node_id, tree.leaves[node - num_internal], *empty_stats, -1, -1, (
                -1,
                [],
                -1,
            )

"""A random forest trained with Spark ML and evaluated as a native column expression.

An expression can score array elements in place. ``model.transform`` needs one row per element, and
regrouping the exploded rows would shuffle the documents.
"""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array_repeat, col, lit, when

from tieout.llm.corpus import nested_literal, once
from tieout.sources.scratch import create_work_dir

_NODE_SCHEMA = (
    "struct<feature: int, threshold: double, low: int, high: int, share: double>"
)


@dataclass(frozen=True)
class Forest:
    """A flattened list of all tree nodes, with the index of each tree's root.

    A node branches to ``low`` if its feature is at most its threshold, otherwise to ``high``. A leaf
    points to itself, and its ``share`` is the fraction of its training examples with label 1.
    """

    nodes: list[dict]
    roots: list[int]
    depth: int

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 for an array of doubles, averaged over all trees."""
        nodes = nested_literal(self.nodes, f"array<{_NODE_SCHEMA}>")
        roots = nested_literal(
            [self.nodes[root] for root in self.roots], f"array<{_NODE_SCHEMA}>"
        )

        def average_trees(values: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                is_low = values[node["feature"]] <= node["threshold"]
                return nodes[when(is_low, node["low"]).otherwise(node["high"])]

            def add_tree_score(acc: Column, root: Column) -> Column:
                steps = array_repeat(lit(0), self.depth)
                return acc + aggregate(steps, root, descend)["share"]

            return aggregate(roots, lit(0.0), add_tree_score) / len(self.roots)

        return once(features, average_trees)


def train_forest(train_df: DataFrame, n_trees: int, depth: int, seed: int) -> Forest:
    """Train on a non-empty DataFrame of ``features`` (array of doubles) and ``label`` (boolean)."""
    spark = train_df.sparkSession
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    label = col("label").cast("double").alias("label", metadata=label_metadata)
    classifier = RandomForestClassifier(numTrees=n_trees, maxDepth=depth, seed=seed)
    model = classifier.fit(
        train_df.select(array_to_vector("features").alias("features"), label)
    )

    # Saving the model is the only public way to access its tree nodes.
    model_dir = create_work_dir(spark, "forest") / "model"
    model.save(model_dir.path)
    rows = (
        spark.read.parquet((model_dir / "data").path)
        .select("treeID", "nodeData.*")
        .collect()
    )
    rows.sort(key=lambda node: (node.treeID, node.id))
    node_indices = {(node.treeID, node.id): idx for idx, node in enumerate(rows)}
    nodes = [
        {
            "feature": max(node.split.featureIndex, 0),
            "threshold": next(iter(node.split.leftCategoriesOrThreshold), 0.0),
            "low": node_indices.get((node.treeID, node.leftChild), idx),
            "high": node_indices.get((node.treeID, node.rightChild), idx),
            "share": node.impurityStats[1] / (sum(node.impurityStats) or 1),
        }
        for idx, node in enumerate(rows)
    ]
    return Forest(
        nodes, [node_indices[tree_id, 0] for tree_id in range(n_trees)], depth
    )

"""A random forest trained with Spark ML and evaluated as a plain SQL expression."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches a node in `toDebugString`. Nodes are in pre-order: parent, "if" branch, "else" branch.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Forest:
    """A random forest stored as one SQL expression per tree, mapping feature columns to 1 or 0."""

    trees: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        n_trees: int = 40,
        max_depth: int = 9,
        seed: int = 0,
    ) -> Forest:
        """Train on non-null numeric or boolean `feature_cols` to predict a boolean `label_col`."""
        vector = array_to_vector(
            F.array(*(F.col(name).cast("double") for name in feature_cols))
        )
        train_df = examples.select(
            vector.alias("features"), F.col(label_col).cast("double").alias("label")
        )
        model = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, seed=seed
        ).fit(train_df)
        nodes = _NODE_PATTERN.finditer(model.toDebugString)
        return cls(tuple(_tree_to_sql(nodes, feature_cols) for _ in range(n_trees)))

    def vote_share(self) -> Column:
        """Return the fraction of trees that predict the positive class."""
        votes = F.array(*map(F.expr, self.trees))
        return F.aggregate(votes, F.lit(0), lambda acc, vote: acc + vote) / len(
            self.trees
        )


def _tree_to_sql(nodes: Iterator[re.Match], feature_cols: Sequence[str]) -> str:
    feature_index, threshold, prediction = next(nodes).groups()
    if prediction is not None:
        return str(int(float(prediction)))
    left = _tree_to_sql(nodes, feature_cols)
    right = _tree_to_sql(nodes, feature_cols)
    return f"if(double(`{feature_cols[int(feature_index)]}`) <= {float(threshold)!r}D, {left}, {right})"

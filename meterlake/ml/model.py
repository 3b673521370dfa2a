"""The trained tip model."""

from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.ml.trees import (
    Tree,
    rebatch_by_rows,
    build_split_columns,
    sum_tree_predictions,
    to_bins,
)
from meterlake.schemas import FEATURES

# With Spark's default batches of 10,000 rows, per-split call overhead would exceed the actual computation.
_BATCH_ROWS = 131_072


def model_inputs() -> list[Column]:
    """Return the feature columns as 32-bit floats, so values are binned identically in training and scoring."""
    return [F.col(name).cast("float") for name in FEATURES]


class BoostedTrees(Transformer):
    """Adds a ``prediction`` column computed from the feature columns, treating null and NaN as missing."""

    def __init__(
        self, base: float, edges: Sequence[Sequence[float]], trees: Sequence[Tree]
    ) -> None:
        super().__init__()
        self.base = base
        self.edges = edges
        self.trees = trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        base = self.base
        edges = self.edges
        trees = self.trees
        batch_size = _BATCH_ROWS

        @F.arrow_udf("double")
        def predicted_tip(features: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in rebatch_by_rows(
                map(pa.RecordBatch.from_struct_array, features), batch_size
            ):
                yield pa.array(
                    base
                    + sum_tree_predictions(
                        trees, build_split_columns(to_bins(batch.columns, edges))
                    )
                )

        return dataset.withColumn(
            "prediction", predicted_tip(F.struct(*model_inputs()))
        )

    def to_document(self) -> dict[str, Any]:
        """Serialize the model to a JSON-compatible dict. Unlike a pickle, it is safe to load from any source."""
        trees = [
            {"splits": tree.splits, "values": tree.values.tolist()}
            for tree in self.trees
        ]
        return {"base": self.base, "edges": self.edges, "trees": trees}

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> "BoostedTrees":
        """Deserialize a model from the output of :meth:`to_document`."""
        trees = [
            Tree(tree["splits"], np.array(tree["values"], float))
            for tree in document["trees"]
        ]
        return cls(document["base"], document["edges"], trees)

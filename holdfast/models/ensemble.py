"""Score merchants and compute SHAP values using models stored in a node table.

Trees are shipped to the tasks, so neither step requires a shuffle. A model that is too large to ship at once is
applied in slices; see `slicing`.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from holdfast.functions.columns import explode_rows, alias_columns
from holdfast.models import shapley
from holdfast.models.settings import BOOSTED, FOREST
from holdfast.models.slicing import (
    Kernel,
    SliceProcessor,
    map_over_slices,
    slice_model,
    sum_over_slices,
)
from holdfast.models.trees import (
    Trees,
    build_trees,
    predict_raw_outputs,
    to_matrix,
    to_vectors,
)
from holdfast.operators.features import FEATURES, feature_vector
from holdfast.session import SLICE_NODES, run_concurrently
from holdfast.sources.scratch import materialize, create_small_dataframe
from holdfast.sources.tables import SchemaError

log = logging.getLogger(__name__)

PROBABILITY_DECIMALS = 9

# Expected output of one tree, aggregated over its nodes. Children split their parent's cover, so the max is the root's.
TREE_EXPECTATION = "coalesce(sum(tree_weight * leaf_value * cover) / max(cover), 0D)"

_BATCHES_PER_AGGREGATION = 8
_EMPTY_MERCHANT_BATCH = pa.record_batch(
    {"label": pa.array([], pa.int32()), "vector": pa.array([], pa.list_(pa.float64()))}
)

_IS_INCOMPLETE = """leaf_value IS NULL
    AND (feature IS NULL OR threshold IS NULL OR left_id IS NULL OR right_id IS NULL)"""


def probability(raw_output: Column, is_forest: Column | bool) -> Column:
    """Convert raw output to a probability: clip to [0, 1] for a forest, or apply the sigmoid to boosted log-odds."""
    forest_probability = F.least(F.greatest(raw_output, F.lit(0.0)), F.lit(1.0))
    return F.when(F.lit(is_forest), forest_probability).otherwise(
        1 / (1 + F.exp(-raw_output))
    )


class Model:
    """A tree ensemble loaded from a node table. `trees` provides one summary row per tree."""

    def __init__(self, name: str, nodes: DataFrame, trees: Sequence[Row]):
        self.name = name
        self.nodes = nodes.where(nodes.model_name == name)
        self.tree_ids = sorted(tree.tree_id for tree in trees)
        self.base_value = sum(tree.expected for tree in trees)
        self.size = sum(tree.size for tree in trees)
        self.broken_nodes = sum(tree.incomplete for tree in trees)
        if self.broken_nodes:
            log.warning(
                "Model %r has %d incomplete nodes; do not trust its scores",
                name,
                self.broken_nodes,
            )
        self._whole = self._slices = None
        if self.size <= (max_nodes := SLICE_NODES.of(nodes.sparkSession)):
            self._whole = build_trees(self.nodes.toArrow())
        else:
            self._slices = slice_model(
                self.nodes, {tree.tree_id: tree.size for tree in trees}, max_nodes
            )

    def apply(self, features: DataFrame, kernel: Kernel, name: str) -> DataFrame:
        """Add the array column `name` with each merchant's `kernel` output for the full model."""
        return self.apply_all(features, kernel, {name: self})

    @staticmethod
    def apply_all(
        features: DataFrame, kernel: Kernel, models: Mapping[str, Model]
    ) -> DataFrame:
        """Like `apply`, but add one array column per model, named by its key in `models`.

        Unsliced models share one projection. Applied sequentially, each would need its own Python worker per task.
        """
        slices_by_name = {
            name: model._slices
            for name, model in models.items()
            if model._whole is None
        }
        unsliced_columns = {
            name: _apply_tree_kernel(model._whole, kernel)
            for name, model in models.items()
            if name not in slices_by_name
        }
        result = features.withColumns(unsliced_columns)
        for name, slices in slices_by_name.items():
            result = sum_over_slices(result, slices, kernel, name)
        return result

    def tally(
        self, features: DataFrame, processor: SliceProcessor, schema: str
    ) -> DataFrame:
        """Run `processor` on the `label` and `vector` columns of each merchant block. It runs at least once."""
        merchants = features.select("label", feature_vector().alias("vector"))
        full_model = self._whole
        if full_model is None:
            return map_over_slices(
                materialize(merchants), self._slices, processor, schema
            )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            while block := list(islice(batches, _BATCHES_PER_AGGREGATION)):
                yield from processor(pa.concat_batches(block), [full_model])

        zero_totals = features.sparkSession.createDataFrame(
            pa.Table.from_batches(processor(_EMPTY_MERCHANT_BATCH, [full_model]))
        )
        return merchants.mapInArrow(process_partition, schema).union(zero_totals)

    def check(self) -> DataFrame:
        """Return a one-row summary to publish with the scores, which are unreliable if `broken_nodes` is nonzero."""
        stats = {
            "trees": len(self.tree_ids),
            "nodes": self.size,
            "broken_nodes": self.broken_nodes,
        }
        schema = "model_name string, trees bigint, nodes bigint, broken_nodes bigint"
        return create_small_dataframe(
            self.nodes.sparkSession, [{"model_name": self.name, **stats}], schema
        )


def load_models(nodes: DataFrame) -> list[Model]:
    """Load every model in a node table, after computing tree sizes and validating model and feature names."""
    is_unknown_feature = ~nodes.feature.isin(*FEATURES)
    aggregates = alias_columns(
        size=F.count("*"),
        expected=F.expr(TREE_EXPECTATION),
        unknown=F.count_if(is_unknown_feature),
        incomplete=F.count_if(F.expr(_IS_INCOMPLETE)),
    )
    trees_by_model: dict[str, list[Row]] = {}
    for tree in sorted(
        nodes.groupBy("model_name", "tree_id").agg(*aggregates).collect()
    ):
        if tree.model_name not in (FOREST, BOOSTED):
            raise SchemaError(
                f"Model {tree.model_name!r} is neither {FOREST!r} nor {BOOSTED!r}"
            )
        if tree.unknown:
            node = nodes.where(is_unknown_feature).first()
            raise SchemaError(
                f"Model {node.model_name!r} tests {node.feature!r}, which is not a feature"
            )
        trees_by_model.setdefault(tree.model_name, []).append(tree)
    loaders = [
        partial(Model, name, nodes, trees) for name, trees in trees_by_model.items()
    ]
    return list(run_concurrently(nodes.sparkSession, *loaders))


def load_model(nodes: DataFrame, name: str) -> Model:
    """Load the named model from a node table."""
    models = load_models(nodes.where(nodes.model_name == name))
    if not models:
        raise SchemaError(f"The node table has no model {name!r}")
    return models[0]


def score(features: DataFrame, *models: Model, **columns: Model) -> DataFrame:
    """Return one row per merchant and model, adding `model_name`, `raw_output` and `churn_probability`.

    A model passed by keyword adds a probability column with that name instead of adding rows.
    """
    return _apply_models(features, models, columns, explained=False)


def explain(features: DataFrame, *models: Model) -> DataFrame:
    """Like `score`, but also add `base_value` and `contributions` (SHAP values in feature order).

    The base value and contributions sum to `raw_output`.
    """
    return _apply_models(features, models, {}, explained=True)


def _predict_raw(trees: Trees, values: np.ndarray) -> np.ndarray:
    return predict_raw_outputs(trees, values)[:, None]


def _predict_with_contributions(trees: Trees, values: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [predict_raw_outputs(trees, values), shapley.shap_values(trees, values)]
    )


def _apply_tree_kernel(trees: Trees, kernel: Kernel) -> Column:
    def apply_trees(vectors: pa.Array) -> pa.Array:
        return to_vectors(kernel(trees, to_matrix(vectors)))

    # Marked nondeterministic only to stop Spark from inlining the UDF into a filter and evaluating it twice.
    return F.arrow_udf(apply_trees, "array<double>").asNondeterministic()(
        feature_vector()
    )


def _rounded_probability(raw_output: Column, model: Model) -> Column:
    return F.round(probability(raw_output, model.name == FOREST), PROBABILITY_DECIMALS)


def _apply_models(
    features: DataFrame,
    models: Sequence[Model],
    columns: dict[str, Model],
    explained: bool,
) -> DataFrame:
    models_by_column = {f"outputs_{index}": model for index, model in enumerate(models)}
    scored = Model.apply_all(
        features,
        _predict_with_contributions if explained else _predict_raw,
        models_by_column | columns,
    )
    if columns:
        scored = scored.withColumns(
            {
                name: _rounded_probability(F.col(name)[0], model)
                for name, model in columns.items()
            }
        )
        if not models:
            return scored
    results = []
    for name, model in models_by_column.items():
        output = F.col(name)[0]
        contributions = F.slice(name, 2, len(FEATURES))
        result = {
            "model_name": F.lit(model.name),
            "raw_output": output,
            "churn_probability": _rounded_probability(output, model),
        }
        if explained:
            result |= {
                "base_value": F.lit(model.base_value),
                "contributions": contributions,
            }
        results.append(result)
    passthrough_columns = [
        name
        for name in scored.columns
        if name not in models_by_column and name not in results[0]
    ]
    return scored.select(
        *passthrough_columns,
        *(
            alias_columns(**results[0])
            if len(results) == 1
            else [explode_rows(*results)]
        ),
    )

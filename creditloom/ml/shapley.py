"""Exact SHAP values of a boosted model's log-odds, used to give applicants adverse action reasons.

The value of a feature subset is the expected log-odds when splits on those features follow the row and all other
splits average their branches by training weight (Lundberg et al., "From Local Explanations to Global Understanding
with Explainable AI for Trees", 2020).

This expectation is a sum over leaves. Each leaf contributes its value times one factor per feature on its path:
an *indicator* that the row satisfies the feature's splits if it is in the subset, and their *cover* fraction if not.
A feature's Shapley value in this product is its own ``indicator - cover``, times the integral from 0 to 1 of the
product of the other features' ``cover + t * (indicator - cover)``. The integrand is a polynomial, so
Gauss-Legendre quadrature is exact with only a few points.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.ml.risk_model import RiskModel
from creditloom.ml.second_order import SecondOrderModel
from creditloom.ml.trees import ROOT_NODE_ID, Tree, log_odds_trees
from creditloom.operators.encoding import get_name_at_position

DEFAULT_NUM_REASONS = 4
EXPLANATION_COLUMNS = ("base_value", "contributions", "reasons")

# Per feature on a path: lower bound, upper bound, whether missing values follow the path, and the cover fraction.
_DecisionPath = dict[int, tuple[float, float, bool, float]]


def explain(
    model: RiskModel, features_df: DataFrame, num_reasons: int = DEFAULT_NUM_REASONS
) -> DataFrame:
    """Score like ``model.score``, adding a ``base_value`` and ``contributions`` that sum to the log-odds of target 1.

    Contributions follow the order of ``model.features``. The ``reasons`` column lists up to ``num_reasons`` features
    that increase risk the most, with ties broken by feature order. Rows are explained without a shuffle.
    """
    if num_reasons < 0:
        raise ValueError(
            f"The number of reasons must not be negative, got {num_reasons}"
        )
    leaves = [
        leaf
        for tree in _extract_trees(model)
        for leaf in _iter_leaf_paths(tree, ROOT_NODE_ID, {})
    ]
    base_value = math.fsum(
        value * math.prod(cover for *_, cover in path.values())
        for value, path in leaves
    )

    assembler, classifier, probability_stage = model.pipeline.stages
    contributions = _compute_shap_values(
        leaves, len(model.features), vector_to_array(F.col("features"))
    )
    assembled_df = assembler.transform(features_df)
    explained_df = assembled_df.withColumns(
        {"base_value": F.lit(base_value), "contributions": contributions}
    )

    ranked = F.expr(
        "sort_array(transform(contributions, (value, at) -> struct(-value AS rank, at)))"
    )
    top_adverse = F.slice(
        F.filter(ranked, lambda entry: entry["rank"] < 0), 1, num_reasons
    )
    reason_names = F.transform(
        top_adverse, lambda entry: get_name_at_position(entry["at"], model.features)
    )
    return probability_stage.transform(classifier.transform(explained_df)).withColumn(
        "reasons", reason_names
    )


def _extract_trees(model: RiskModel) -> list[Tree]:
    match model.classifier:
        case SecondOrderModel():
            return [tree.nodes for tree in model.classifier.trees]
        case GBTClassificationModel():
            return log_odds_trees(model.classifier)
    raise ValueError(
        f"Only boosted trees can be explained, and this is a {type(model.classifier).__name__}"
    )


def _iter_leaf_paths(
    tree: Tree, node_id: int, path: _DecisionPath
) -> Iterator[tuple[float, _DecisionPath]]:
    node = tree[node_id]
    if node.feature is None:
        yield node.value, path
        return
    low, high, allows_missing, cover = path.get(
        node.feature, (-math.inf, math.inf, True, 1.0)
    )
    left = low, min(high, node.threshold), allows_missing and node.missing_left
    right = max(low, node.threshold), high, allows_missing and not node.missing_left
    for child_id, condition in enumerate((left, right), start=2 * node_id):
        yield from _iter_leaf_paths(
            tree,
            child_id,
            path
            | {node.feature: (*condition, cover * tree[child_id].weight / node.weight)},
        )


def _compute_shap_values(
    leaves: Sequence[tuple[float, _DecisionPath]],
    num_features: int,
    feature_array: Column,
) -> Column:
    leaf_terms = [
        (value, list(path), np.array(list(path.values())).T[..., None])
        for value, path in leaves
        if path
    ]
    quadrature_rules = {
        size: np.polynomial.legendre.leggauss((size + 1) // 2)
        for size in {len(term[1]) for term in leaf_terms}
    }

    # Defined as a closure so that executors do not need this package installed.
    def compute_contributions(arrays: pa.Array) -> pa.Array:
        values = np.ascontiguousarray(
            arrays.flatten().to_numpy().reshape(len(arrays), num_features).T
        )
        contributions = np.zeros(values.shape)
        for leaf_value, features, (low, high, allows_missing, cover) in leaf_terms:
            path_values = values[features]
            deltas = (
                np.where(
                    np.isnan(path_values),
                    allows_missing,
                    (low <= path_values) & (path_values < high),
                )
                - cover
            )
            for point, weight in zip(*quadrature_rules[len(features)]):
                factors = cover + (point + 1) / 2 * deltas
                contributions[features] += (
                    leaf_value * weight / 2 * factors.prod(axis=0) * deltas / factors
                )
        return pa.ListArray.from_arrays(
            np.arange(len(arrays) + 1, dtype=np.int32) * num_features,
            contributions.T.ravel(),
        )

    return F.arrow_udf(compute_contributions, "array<double>")(feature_array)

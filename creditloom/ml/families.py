"""Model families and their parameter grids. An instance of a family is a *config*: a full set of hyperparameters."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import ClassVar

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.ml.adaboost import ALGORITHMS, AdaBoostClassifier, AdaBoostModel
from creditloom.ml.forests import SubforestSpec, ForestClassifier
from creditloom.ml.gradient_boosting import fit_boosted_models
from creditloom.ml.second_order import SecondOrderBoosting, SecondOrderModel
from creditloom.operators.sampling import DEFAULT_SEED, balanced_weight, ratio_weight

# The maximum tree depth that MLlib supports.
MAX_DEPTH = 30

WEIGHTINGS = ("balanced", "balanced_subsample")

_COLUMN_PARAMS = {"featuresCol": "features", "labelCol": "target"}


@dataclass(frozen=True)
class RandomForest:
    """A random forest in which both classes have the same total weight.

    Attributes:
        min_leaf: Minimum number of rows in a leaf.
        min_split: Minimum number of rows required to split a node.
        split_features: Number of features considered at each split: ``sqrt``, a count or a fraction.
        bins: Number of quantile bins per feature, which determine the candidate thresholds.
        weighting: ``balanced`` computes class weights over all training rows. ``balanced_subsample`` computes
            them over each tree's bootstrap sample, which requires one fit per tree.
    """

    family: ClassVar[str] = "random_forest"

    trees: int = 100
    depth: int = 10
    min_split: int = 2
    min_leaf: int = 1
    bootstrap: bool = True
    split_features: str = "sqrt"
    bins: int = 32
    weighting: str = "balanced"
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.weighting not in WEIGHTINGS:
            raise ValueError(
                f"Unknown weighting {self.weighting!r}; choose from {', '.join(WEIGHTINGS)}"
            )

    def as_fitted(self) -> "RandomForest":
        """Return the effective config that MLlib fits and reports show. Equal effective configs give the same model."""
        return replace(self, depth=min(self.depth, MAX_DEPTH))

    @property
    def cut(self) -> SubforestSpec:
        """The spec for extracting this config's model from a larger forest."""
        return SubforestSpec(self.trees, self.depth, self.min_split)

    @property
    def is_rebalanced(self) -> bool:
        """Whether class weights are computed per tree. Without bootstrapping, every tree is trained on all rows."""
        return self.bootstrap and self.weighting == "balanced_subsample"

    def weight(self, negatives: int, positives: int) -> Column:
        """Return the sample weight column, given the class counts of the training data."""
        return balanced_weight(negatives, positives)

    def estimator(self) -> Estimator:
        """Create an estimator with this config."""
        config = self.as_fitted()
        return ForestClassifier(
            min_split=config.min_split,
            rebalanced=config.is_rebalanced,
            numTrees=config.trees,
            maxDepth=config.depth,
            minInstancesPerNode=config.min_leaf,
            bootstrap=config.bootstrap,
            featureSubsetStrategy=str(config.split_features),
            maxBins=config.bins,
            seed=config.seed,
            # Without this, every pass ships all the trees grown so far to every task.
            cacheNodeIds=True,
            weightCol="weight",
            **_COLUMN_PARAMS,
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with logistic loss and a positive class weight of ``negatives / positives``.

    Attributes:
        row_share: Fraction of rows sampled for each tree.
        feature_share: Fraction of features considered at each split.
    """

    family: ClassVar[str] = "boosted_trees"

    trees: int = 100
    learning_rate: float = 0.1
    depth: int = 3
    row_share: float = 1.0
    feature_share: float = 1.0
    seed: int = DEFAULT_SEED

    def as_fitted(self) -> "BoostedTrees":
        """Return the effective config, with the depth capped at MLlib's limit."""
        return replace(self, depth=min(self.depth, MAX_DEPTH))

    def start_of(self, full_model: GBTClassificationModel) -> GBTClassificationModel:
        """Truncate a model with more boosting rounds to this config's number of trees."""
        # Only the Java API can construct an ensemble from existing trees.
        model_class = (
            SparkSession.active()._jvm.org.apache.spark.ml.classification.GBTClassificationModel
        )
        java_model = full_model._java_obj
        return _BoostedModel(
            model_class(
                full_model.uid,
                java_model.trees()[: self.trees],
                java_model.treeWeights()[: self.trees],
            )
        )

    def weight(self, negatives: int, positives: int) -> Column:
        """Return the sample weight column, given the class counts of the training data."""
        return ratio_weight(negatives, positives) if negatives else F.lit(1.0)

    def fit_values(self, train_df: DataFrame) -> GBTClassificationModel:
        """Fit the estimator's model, without subsampling, from ``values`` (an array), ``target`` and ``weight``."""
        return self.fit_rates(train_df, [self.learning_rate])[0]

    def fit_rates(
        self, train_df: DataFrame, learning_rates: Sequence[float]
    ) -> list[GBTClassificationModel]:
        """Like ``fit_values``, but fit one model per given learning rate, sharing the passes over the data."""
        if self.row_share != 1 or self.feature_share != 1:
            raise ValueError(f"Only the estimator draws rows and features: {self}")
        return list(
            map(
                _BoostedModel,
                fit_boosted_models(
                    train_df,
                    self.trees,
                    learning_rates,
                    self.as_fitted().depth,
                    self.seed,
                ),
            )
        )

    def estimator(self) -> Estimator:
        """Create an estimator with this config."""
        return _BoostedClassifier(
            maxIter=self.trees,
            stepSize=self.learning_rate,
            maxDepth=self.as_fitted().depth,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=(
                "all" if self.feature_share == 1 else str(self.feature_share)
            ),
            seed=self.seed,
            weightCol="weight",
            **_COLUMN_PARAMS,
        )


@dataclass(frozen=True)
class SecondOrderTrees(SecondOrderBoosting):
    """Second-order boosting with per-tree feature sampling, null-aware splits and ``BoostedTrees`` class weights."""

    family: ClassVar[str] = "second_order_trees"

    def as_fitted(self) -> "SecondOrderTrees":
        """Return this config unchanged, since every parameter is used as given."""
        return self

    def start_of(self, full_model: SecondOrderModel) -> SecondOrderModel:
        """Truncate a model with more boosting rounds to this config's number of trees."""
        return full_model.with_trees(full_model.trees[: self.trees])

    weight = BoostedTrees.weight

    def estimator(self) -> SecondOrderBoosting:
        """Return this config, which is its own estimator."""
        return self


@dataclass(frozen=True)
class BoostedStumps:
    """AdaBoost on decision stumps, starting from equal weights."""

    family: ClassVar[str] = "adaboost"

    stumps: int = 50
    learning_rate: float = 1.0
    algorithm: str = "discrete"

    def as_fitted(self) -> "BoostedStumps":
        """Return this config unchanged, since every parameter is used as given."""
        return self

    def start_of(self, full_model: AdaBoostModel) -> AdaBoostModel:
        """Truncate a model with more boosting rounds to this config's number of stumps."""
        return full_model.with_stumps(full_model.stumps[: self.stumps])

    def weight(self, negatives: int, positives: int) -> Column:
        """Return a uniform sample weight column."""
        return F.lit(1.0)

    def estimator(self) -> Estimator:
        """Create an estimator with this config."""
        return AdaBoostClassifier(
            maxIter=self.stumps,
            stepSize=self.learning_rate,
            algorithm=self.algorithm,
            **_COLUMN_PARAMS,
        )


ModelConfig = RandomForest | BoostedTrees | SecondOrderTrees | BoostedStumps
MODEL_FAMILIES = {
    family.family: family
    for family in (RandomForest, BoostedTrees, SecondOrderTrees, BoostedStumps)
}


def build_param_grid(family: type[ModelConfig], **choices) -> tuple[ModelConfig, ...]:
    """Return a config for every combination of the given values; the last parameter varies fastest."""
    return tuple(
        family(**dict(zip(choices, values))) for values in product(*choices.values())
    )


def group_by_shared_fit(configs: Iterable[ModelConfig]) -> list[list[ModelConfig]]:
    """Deduplicate the effective configs and group those whose models can be derived from a single fit.

    Boosting never changes an earlier round, so configs that differ only in the number of rounds share
    the fit with the most rounds, which is last in its group. Forests that differ only in their ``cut``
    share the forest from ``get_covering_forest``.
    """
    groups = defaultdict(dict)
    for config in (config.as_fitted() for config in configs):
        match config:
            case BoostedTrees() | SecondOrderTrees():
                groups[replace(config, trees=0)][config.trees] = config
            case BoostedStumps():
                groups[replace(config, stumps=0)][config.stumps] = config
            case RandomForest():
                group_key = replace(
                    config,
                    trees=0,
                    depth=0,
                    min_split=0,
                    weighting=WEIGHTINGS[config.is_rebalanced],
                )
                groups[group_key][config.cut, config.weighting] = config
    return [
        [group[sort_key] for sort_key in sorted(group)] for group in groups.values()
    ]


def get_covering_forest(configs: Sequence[RandomForest]) -> RandomForest:
    """Return the config of the smallest forest that contains every forest in a shared-fit group as a subforest."""
    tree_counts, depths, min_splits = zip(*(config.cut for config in configs))
    return replace(
        configs[0], trees=max(tree_counts), depth=max(depths), min_split=min(min_splits)
    )


TRAINING_GRID = build_param_grid(BoostedTrees, learning_rate=(0.05, 0.1))

COMPARISON_GRID = (
    *build_param_grid(RandomForest, min_leaf=(1, 4)),
    *TRAINING_GRID,
    *build_param_grid(BoostedStumps, algorithm=ALGORITHMS),
)

# All 36 models are subforests of a single fitted forest.
PRUNING_GRID = build_param_grid(
    RandomForest, trees=(25, 50, 100, 200), depth=(5, 10, 20), min_split=(2, 5, 10)
)

# Exhaustive grid search: 576 forest, 576 boosted-tree and 40 boosted-stump configs.
FULL_GRID = (
    *build_param_grid(
        RandomForest,
        trees=(100, 200, 500, 1000),
        depth=(10, 20, 30, 100),
        min_split=(2, 5, 10),
        min_leaf=(1, 2, 4),
        bootstrap=(True, False),
        weighting=("balanced", "balanced_subsample"),
    ),
    *build_param_grid(
        SecondOrderTrees,
        trees=(100, 200, 500, 1000),
        learning_rate=(0.01, 0.05, 0.1, 0.2),
        depth=(3, 6, 10, 15),
        row_share=(0.5, 0.7, 1.0),
        feature_share=(0.5, 0.7, 1.0),
    ),
    *build_param_grid(
        BoostedStumps,
        stumps=(50, 100, 200, 500),
        learning_rate=(0.01, 0.05, 0.1, 0.3, 1.0),
        algorithm=ALGORITHMS,
    ),
)


# PySpark wraps every tree of a newly fitted ensemble in a Python object, at about 60 JVM calls each,
# because it evaluates cached properties while listing parameters. A plain property defers that work.


class _BoostedModel(GBTClassificationModel):
    @property
    def trees(self):
        return super().trees


class _BoostedClassifier(GBTClassifier):
    def _create_model(self, java_model) -> _BoostedModel:
        return _BoostedModel(java_model)

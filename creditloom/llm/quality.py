"""A quality classifier built from a small set of interpretable rules over text statistics.

Uses RuleFit (Friedman and Popescu, 2008): every path in a shallow random forest is a candidate rule, and
a lasso logistic regression selects a sparse subset. The selected rules compile to one column expression.
"""

import json
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.documents import select_texts, unique_column_name
from creditloom.llm.text_statistics import STATISTIC_NAMES, text_statistics
from creditloom.llm.workspace import Workspace, prepare_python_tasks
from creditloom.validation import require_columns

DEFAULT_CUTOFF = 0.7

_ROWS_PER_PARTITION = 100_000
_TREE_BRANCH_PATTERN = re.compile(r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


class Condition(NamedTuple):
    """A comparison of one statistic with a threshold: ``>`` if ``is_above``, otherwise ``<=``."""

    statistic: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold!r}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of good quality are the ``intercept`` plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, stats_col: str) -> Column:
        """Return the probability of good quality, given the name of a ``text_statistics`` column."""
        terms = [
            F.when(_rule_to_predicate(rule, stats_col), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        probability = 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))
        return F.when(F.col(stats_col)["words"] > 0, probability).otherwise(0.0)

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with the probability that each full ``text`` is of good quality.

        The score depends only on the text, so duplicate rows score the same. Null, empty and blank texts score 0
        because they have no training value, even though they violate no rule. Empty input produces empty output.
        """
        require_columns(docs, ["text"])
        prepare_python_tasks(docs.sparkSession)
        return docs.withColumn(output_col, text_statistics(F.col("text"))).withColumn(
            output_col, self.probability(output_col)
        )

    def keep_good(self, docs: DataFrame, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
        """Return the rows that score at least ``cutoff``, with their columns unchanged."""
        score_col = unique_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .filter(F.col(score_col) >= cutoff)
            .drop(score_col)
        )

    def to_json(self) -> str:
        """Serialize the model to a JSON string that ``from_json`` can load."""
        return json.dumps(
            {"intercept": self.intercept, "rules": list(self.weights.items())}
        )

    @classmethod
    def from_json(cls, json_str: str) -> "RuleEnsemble":
        """Load a model serialized by ``to_json``."""
        payload = json.loads(json_str)
        weights = {
            tuple(Condition(*condition) for condition in rule): weight
            for rule, weight in payload["rules"]
        }
        return cls(payload["intercept"], weights)


@dataclass(frozen=True)
class RuleLearner:
    """An estimator that fits a ``RuleEnsemble``.

    Attributes:
        depth: Maximum number of conditions per rule.
        penalty: L1 regularization strength, relative to the mean log loss. Higher values select fewer rules.
        max_rows: Maximum number of labels to train on, sampled by a hash of their ids.
    """

    trees: int = 30
    depth: int = 3
    penalty: float = 0.002
    max_rows: int = 50_000
    seed: int = 42

    def fit(
        self, docs: DataFrame, labels: DataFrame, label_col: str = "quality"
    ) -> RuleEnsemble:
        """Train on the documents whose ``label_col`` is 0 or 1. Other labels and null ids are ignored.

        Rows are deduplicated, and a document with both labels counts toward both classes. If either class is
        missing, the model has no rules and scores every non-blank text with the smoothed positive rate.
        """
        require_columns(labels, ["doc_id", label_col])
        prepare_python_tasks(docs.sparkSession)
        with Workspace(docs.sparkSession, "quality") as workspace:
            examples = workspace.store(
                self._examples(select_texts(docs), labels, label_col)
            )
            n_bad, n_good = examples.agg(
                F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
            ).first()
            rules = (
                self._candidate_rules(examples, n_bad + n_good)
                if n_bad and n_good
                else []
            )
            return (
                self._weigh(rules, examples)
                if rules
                else RuleEnsemble(math.log((n_good + 1) / (n_bad + 1)), {})
            )

    def _examples(
        self, texts: DataFrame, labels: DataFrame, label_col: str
    ) -> DataFrame:
        valid_labels = labels.select(
            "doc_id", F.col(label_col).cast("double").alias("label")
        ).filter("label IN (0, 1)")
        matched_labels = valid_labels.join(texts, "doc_id", "left_semi").distinct()
        sampled_labels = matched_labels.orderBy(
            F.xxhash64("doc_id", F.lit(self.seed)), "label"
        ).limit(self.max_rows)
        labelled = texts.join(
            F.broadcast(sampled_labels), "doc_id"
        )  # broadcasts at most max_rows rows
        return labelled.select(
            "doc_id", "label", text_statistics(F.col("text")).alias("statistics")
        ).distinct()

    def _candidate_rules(self, examples: DataFrame, n_rows: int) -> list[Rule]:
        # MLlib sampling depends on partitioning and row order, so both must be determined by the data alone.
        partitioned = examples.repartition(
            math.ceil(n_rows / _ROWS_PER_PARTITION)
        ).sortWithinPartitions(*examples.columns)
        features = array_to_vector(
            F.array(*(F.col("statistics")[name] for name in STATISTIC_NAMES))
        )
        forest = RandomForestClassifier(
            numTrees=self.trees, maxDepth=self.depth, maxBins=256, seed=self.seed
        )
        return sorted(
            set(
                _extract_rules(
                    forest.fit(
                        partitioned.withColumn("features", features)
                    ).toDebugString
                )
            )
        )

    def _weigh(self, rules: Sequence[Rule], examples: DataFrame) -> RuleEnsemble:
        """Fit the rule weights, merging examples with the same label and matches to shrink the solver's input."""
        rule_matches = F.array(
            *(_rule_to_predicate(rule, "statistics") for rule in rules)
        )
        pattern_counts = examples.groupBy(
            "label", rule_matches.alias("holding")
        ).count()
        train_df = pattern_counts.withColumn(
            "features", array_to_vector(F.col("holding").cast("array<double>"))
        )
        lasso = LogisticRegression(
            regParam=self.penalty,
            elasticNetParam=1.0,
            standardization=False,
            weightCol="count",
            tol=1e-5,
        )
        model = lasso.fit(
            train_df.repartition(1).sortWithinPartitions("label", "holding")
        )  # at most max_rows rows
        weights = zip(rules, model.coefficients.toArray().tolist())
        return RuleEnsemble(
            model.intercept, {rule: weight for rule, weight in weights if weight}
        )


def _extract_rules(debug_string: str) -> Iterator[Rule]:
    """Yield the path to each node in a forest's debug string as a rule, dropping conditions a later one tightens."""
    path: list[tuple[int, Condition]] = []
    for indent, feature, comparison, threshold in _TREE_BRANCH_PATTERN.findall(
        debug_string
    ):
        path = [entry for entry in path if entry[0] < len(indent)]
        path.append(
            (
                len(indent),
                Condition(
                    STATISTIC_NAMES[int(feature)], comparison == ">", float(threshold)
                ),
            )
        )
        yield tuple(
            sorted(
                {
                    (condition.statistic, condition.is_above): condition
                    for _, condition in path
                }.values()
            )
        )


def _rule_to_predicate(rule: Rule, stats_col: str) -> Column:
    return F.expr(" AND ".join(f"`{stats_col}`.{condition}D" for condition in rule))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms as a balanced tree, so the expression stays shallow even with many terms."""
    if len(terms) <= 2:
        return reduce(lambda left, right: left + right, terms)
    return _balanced_sum(terms[::2]) + _balanced_sum(terms[1::2])

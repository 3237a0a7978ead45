"""A sparse ensemble of interpretable rules (Friedman and Popescu, "Predictive learning via rule ensembles").

Shallow boosted trees are fitted on a sample. The path to each node is a candidate rule, a conjunction of
threshold conditions, and lasso logistic regression selects and weights a small subset. The model compiles
to a single Spark column expression, so scoring needs no model object or Python on the executors.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]

_LEARNING_RATE = 0.3
_MIN_LEAF_FRACTION = 0.002
_LASSO_ROUNDS, _LASSO_SWEEPS = 12, 20


@dataclass(frozen=True, order=True)
class Condition:
    feature: str
    is_above: bool
    threshold: float

    def holds(self, value: np.ndarray | Column) -> np.ndarray | Column:
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log-odds for label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self) -> Column:
        """Return the probability of label 1 as a column expression. Column names must match feature names."""
        terms = (
            F.when(
                reduce(and_, (cond.holds(F.col(cond.feature)) for cond in rule)), weight
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        ]
        return "\n".join([f"{self.intercept:+.2f} always", *lines])


def fit_rule_ensemble(
    features: Features,
    labels: np.ndarray,
    n_trees: int = 24,
    max_depth: int = 3,
    penalty: float = 5e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 ``labels``. A higher ``penalty`` selects fewer rules.

    If either class is missing, the model predicts a constant: 0.01 if all labels are 0,
    and 0.99 if all labels are 1 or the input is empty.
    """
    if labels.all() or not labels.any():
        return RuleEnsemble(float(np.log(99 if labels.all() else 1 / 99)), {})
    labels = labels.astype(float)
    # Deduplicate rules that match the same training rows, keeping the shortest.
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(
        _generate_candidate_rules(
            features, labels, n_trees, max_depth, np.random.default_rng(seed)
        ),
        key=len,
    ):
        rules_by_mask.setdefault(_evaluate_rule(rule, features).tobytes(), rule)
    rule_masks = np.stack(
        [np.frombuffer(mask, bool) for mask in (b"\1" * len(labels), *rules_by_mask)]
    )
    intercept, *weights = _fit_lasso_logistic(rule_masks, labels, penalty).tolist()
    return RuleEnsemble(
        intercept,
        {
            rule: weight
            for rule, weight in zip(rules_by_mask.values(), weights)
            if weight
        },
    )


def _evaluate_rule(rule: Rule, features: Features) -> np.ndarray:
    return reduce(and_, (cond.holds(features[cond.feature]) for cond in rule))


def _generate_candidate_rules(
    features: Features,
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Fit boosted regression trees, each on a random half of the features, and yield each node's path as a rule."""
    residuals = labels - labels.mean()
    min_leaf = max(1, round(_MIN_LEAF_FRACTION * len(labels)))

    def grow_tree(
        path: Rule, rows: np.ndarray, feature_names: list[str]
    ) -> Iterator[Rule]:
        candidates = feature_names if len(path) < max_depth else []
        splits = [
            (*_find_best_split(features[name][rows], residuals[rows], min_leaf), name)
            for name in candidates
        ]
        gain, threshold, name = max(splits, default=(0, 0, ""))
        if gain < 1e-9:
            residuals[rows] -= _LEARNING_RATE * residuals[rows].mean()
            return
        for cond in (
            Condition(name, False, threshold),
            Condition(name, True, threshold),
        ):
            # Keep only the last condition per feature and direction, since it is the tightest bound.
            yield tuple(
                sorted(
                    {
                        (bound.feature, bound.is_above): bound
                        for bound in (*path, cond)
                    }.values()
                )
            )
            yield from grow_tree(
                (*path, cond), rows[cond.holds(features[name][rows])], feature_names
            )

    for _ in range(n_trees):
        feature_names = rng.choice(
            sorted(features), (len(features) + 1) // 2, replace=False
        ).tolist()
        yield from grow_tree((), np.arange(len(labels)), feature_names)


def _find_best_split(
    values: np.ndarray, targets: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return ``(gain, threshold)`` for the split that most reduces squared error."""
    order = np.argsort(values, kind="stable")
    values, n_left = values[order], np.arange(1, len(values))
    is_valid_split = (values[1:] > values[:-1]) & (
        np.minimum(n_left, n_left[::-1]) >= min_leaf
    )
    if not is_valid_split.any():
        return 0.0, 0.0
    left_sums = np.cumsum(targets[order] - targets.mean())[:-1]
    gains = np.where(
        is_valid_split, left_sums**2 * len(values) / (n_left * n_left[::-1]), -1
    )
    best_idx = gains.argmax()
    return float(gains[best_idx]), float(values[best_idx : best_idx + 2].mean())


def _fit_lasso_logistic(
    rule_masks: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit one weight per row of ``rule_masks``. The first row is the unpenalised intercept.

    Each round minimises a quadratic approximation of the log-loss by coordinate descent.
    Examples that match the same set of rules are first merged into one weighted example.
    """
    _, unique_idx, inverse = np.unique(
        np.packbits(rule_masks, axis=0), axis=1, return_index=True, return_inverse=True
    )
    design = rule_masks[:, unique_idx].astype(float)
    sample_weight, positive_weight = (
        np.bincount(inverse, weights) / len(labels) for weights in (None, labels)
    )
    weights = np.zeros(len(design))
    for _ in range(_LASSO_ROUNDS):
        predicted = 1 / (1 + np.exp(-weights @ design))
        gradient = design @ (sample_weight * predicted - positive_weight)
        hessian = (
            design * sample_weight * np.maximum(predicted * (1 - predicted), 1e-3)
        ) @ design.T
        for j in list(range(len(weights))) * _LASSO_SWEEPS:
            rho = hessian[j, j] * weights[j] - gradient[j]
            new_weight = (
                np.sign(rho) * max(abs(rho) - (penalty if j else 0), 0) / hessian[j, j]
            )
            if new_weight != weights[j]:
                gradient += hessian[j] * (new_weight - weights[j])
                weights[j] = new_weight
    return weights

"""A sparse ensemble of interpretable rules, evaluated in Spark as a single column expression.

Candidate rules come from shallow boosted trees: the path to each node is a conjunction of threshold
conditions. Lasso logistic regression then fits the rule weights and shrinks most to zero (Friedman
and Popescu, "Predictive Learning via Rule Ensembles", 2008).
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

LEARNING_RATE = 0.15
# Fraction of features sampled per tree, so the rules do not all depend on the same few features.
FEATURE_FRACTION = 0.6
MIN_LEAF_SIZE = 3
# Floor on the noise estimate. Keeps the weights finite even if the trees fit the labels perfectly.
MIN_NOISE = 0.1
NEWTON_STEPS = 25
SWEEPS_PER_STEP = 20
TOLERANCE = 1e-6

# (feature name, True for `>` or False for `<=`, threshold)
Condition = tuple[str, bool, float]
Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds are `intercept` plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the predicted probability as an expression over a struct of features."""
        terms = [F.lit(self.intercept)]
        for rule, weight in self.weights.items():
            conditions = (
                statistics[name] > threshold if above else statistics[name] <= threshold
                for name, above, threshold in rule
            )
            terms.append(F.when(reduce(and_, conditions), weight).otherwise(0.0))
        return 1 / (1 + F.exp(-_balanced_sum(terms)))

    def to_json(self) -> str:
        return json.dumps(
            {"intercept": self.intercept, "rules": list(self.weights.items())}
        )

    @classmethod
    def from_json(cls, text: str) -> RuleEnsemble:
        payload = json.loads(text)
        weights = {tuple(map(tuple, rule)): weight for rule, weight in payload["rules"]}
        return cls(payload["intercept"], weights)

    def __str__(self) -> str:
        lines = [f"{self.intercept:+.2f} always"]
        for rule, weight in sorted(
            self.weights.items(), key=lambda item: -abs(item[1])
        ):
            conditions = (
                f"{name} {'>' if above else '<='} {threshold:.4g}"
                for name, above, threshold in rule
            )
            lines.append(f"{weight:+.2f} if {' and '.join(conditions)}")
        return "\n".join(lines)


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    *,
    trees: int = 30,
    depth: int = 3,
    sparsity: float = 1.0,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels, or return the smoothed positive rate if a class is missing.

    The lasso penalty is `sparsity` times the standard error of the trees' residuals. At 1, few
    spurious rules get a nonzero weight, regardless of the noise level and the number of rows.
    """
    positives = labels.sum()
    log_odds = float(np.log((positives + 0.5) / (len(labels) - positives + 0.5)))
    if positives in (0, len(labels)):
        return RuleEnsemble(log_odds, {})
    rules, residual_std = _generate_candidate_rules(
        features, labels, trees, depth, np.random.default_rng(seed)
    )
    if not rules:
        return RuleEnsemble(log_odds, {})
    rule_matrix = np.array(list(rules.values()), np.float32)
    penalty = sparsity * max(residual_std, MIN_NOISE) / len(labels) ** 0.5
    intercept, weights = _fit_lasso_logistic(rule_matrix, labels, log_odds, penalty)
    nonzero_weights = {
        rule: float(weight) for rule, weight in zip(rules, weights) if weight
    }
    return RuleEnsemble(float(intercept), nonzero_weights)


def _generate_candidate_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    trees: int,
    depth: int,
    rng: np.random.Generator,
) -> tuple[dict[Rule, np.ndarray], float]:
    """Fit boosted regression trees and return each rule's row mask and the residual std dev."""
    sort_indices = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    residuals = labels - labels.mean()

    def grow_tree(
        rule: Rule, mask: np.ndarray, feature_names: Sequence[str]
    ) -> Iterator[tuple]:
        splits = []
        for name in feature_names if len(rule) < depth else ():
            order = sort_indices[name][mask[sort_indices[name]]]
            splits.append(
                (*_find_best_split(features[name][order], residuals[order]), name)
            )
        gain, threshold, name = max(splits, default=(0, None, None))
        if gain <= TOLERANCE:
            residuals[mask] -= LEARNING_RATE * residuals[mask].mean()
            return
        for above in (False, True):
            child = (*rule, (name, above, threshold)), mask & (
                (features[name] > threshold) == above
            )
            yield child
            yield from grow_tree(*child, feature_names)

    rules_by_mask: dict[bytes, tuple] = {}
    for _ in range(trees):
        feature_names = rng.permutation(list(features))[
            : int(np.ceil(FEATURE_FRACTION * len(features)))
        ]
        for rule, mask in grow_tree(
            (), np.ones(len(labels), bool), feature_names.tolist()
        ):
            rules_by_mask.setdefault(np.packbits(mask).tobytes(), (rule, mask))
    return dict(rules_by_mask.values()), float(residuals.std())


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the best split's squared-error reduction and threshold, given ascending `values`."""
    count = len(values)
    left_sizes = np.arange(MIN_LEAF_SIZE, count - MIN_LEAF_SIZE + 1)
    left_sizes = left_sizes[values[left_sizes - 1] < values[left_sizes]]
    if not len(left_sizes):
        return 0.0, 0.0
    left_sums = np.cumsum(residuals - residuals.mean())[left_sizes - 1]
    gains = left_sums**2 * count / (left_sizes * (count - left_sizes))
    split_index = left_sizes[gains.argmax()]
    return float(gains.max()), float(values[split_index - 1] + values[split_index]) / 2


def _fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, intercept: float, penalty: float
) -> tuple[float, np.ndarray]:
    """Minimize mean log loss plus an L1 `penalty` on the weights with proximal Newton steps."""

    def evaluate(intercept: float, weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = intercept + weights[weights != 0] @ rule_matrix[weights != 0]
        loss = np.mean(np.logaddexp(0, logits) - labels * logits)
        return loss + penalty * np.abs(weights).sum(), np.exp(-np.logaddexp(0, -logits))

    weights = np.zeros(len(rule_matrix))
    loss, probabilities = evaluate(intercept, weights)
    for _ in range(NEWTON_STEPS):
        curvature = (probabilities * (1 - probabilities) / len(labels)).astype(
            np.float32
        )
        errors = ((labels - probabilities) / len(labels)).astype(np.float32)
        # Centre the rule indicators to eliminate the unpenalized intercept from the subproblem.
        means = (rule_matrix @ curvature / curvature.sum()).astype(float)
        gram_matrix = np.array(
            [rule_matrix @ (curvature * rule) for rule in rule_matrix], float
        )
        hessian = gram_matrix - np.outer(means, means) * curvature.sum()
        step = _coordinate_descent(
            hessian, rule_matrix @ errors - means * errors.sum(), weights, penalty
        )
        intercept_step = float(errors.sum() / curvature.sum()) - means @ step
        for step_size in 0.5 ** np.arange(10):
            trial = intercept + step_size * intercept_step, weights + step_size * step
            trial_loss, probabilities = evaluate(*trial)
            if trial_loss < loss:
                break
        if trial_loss > loss - TOLERANCE:
            break
        (intercept, weights), loss = trial, trial_loss
    return intercept, weights


def _coordinate_descent(
    hessian: np.ndarray,
    neg_gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return the weight update from soft-thresholded coordinate descent on a quadratic model."""
    weights = initial_weights.copy()
    neg_gradient = neg_gradient.copy()
    for _ in range(SWEEPS_PER_STEP):
        for i in np.flatnonzero((weights != 0) | (np.abs(neg_gradient) > penalty)):
            scale = max(hessian[i, i], TOLERANCE)
            unpenalized = scale * weights[i] + neg_gradient[i]
            new_weight = (
                np.sign(unpenalized) * max(abs(unpenalized) - penalty, 0) / scale
            )
            neg_gradient -= hessian[i] * (new_weight - weights[i])
            weights[i] = new_weight
    return weights - initial_weights


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum `terms` as a balanced tree, since chained additions would nest one level per rule."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]

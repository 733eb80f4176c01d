"""An interpretable classifier built from a few weighted rules, which Spark can evaluate as a single expression.

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold conditions. Lasso
logistic regression then shrinks most rule weights to zero (Friedman and Popescu, "Predictive Learning via Rule
Ensembles", 2008).
"""

import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_NUM_BINS = 128
_LEARNING_RATE = 0.3
_NEWTON_STEPS, _SWEEPS, _TOLERANCE = 12, 60, 1e-3


class Condition(NamedTuple):
    statistic: str
    is_above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on `features`, either a struct column or a mapping of arrays."""
        value = features[self.statistic]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as an expression over a struct of features."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        rule_lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *rule_lines])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 5e-4,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 `labels`. `penalty` is the L1 strength relative to the mean log loss.

    A higher penalty yields fewer rules. If all labels are the same, the model has no rules and predicts the smoothed
    positive rate, which is 0.5 when there are no labels.
    """
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    rules = (
        _generate_candidate_rules(features, labels, prior, num_trees, max_depth)
        if 0 < labels.sum() < len(labels)
        else []
    )
    if not rules:
        return RuleEnsemble(prior, {})
    # Deduplicate rules that match the same rows, keeping the shortest.
    rules_by_mask = {
        np.packbits(_evaluate_rule(rule, features)).tobytes(): rule
        for rule in sorted(rules, key=len, reverse=True)
    }
    rules = list(rules_by_mask.values())
    design = np.column_stack(
        [
            np.ones(len(labels), dtype=bool),
            *(_evaluate_rule(rule, features) for rule in rules),
        ]
    )
    intercept, *weights = _fit_lasso_logistic(design, labels, prior, penalty).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _evaluate_rule(rule: Rule, features):
    return functools.reduce(
        operator.and_, (condition.holds(features) for condition in rule)
    )


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum `terms` as a balanced expression tree to limit recursion depth in Spark's analyser."""
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _generate_candidate_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    max_depth: int,
) -> list[Rule]:
    """Return the decision paths of gradient-boosted trees, each grown on a random half of the features."""
    thresholds = {
        name: _compute_split_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    rng = np.random.default_rng(0)
    margin = np.full(len(labels), prior)
    rules = []
    for _ in range(num_trees):
        probs = _sigmoid(margin)
        residuals, hessians = labels - probs, probs * (1 - probs)
        sampled_features = rng.permutation(list(features))[
            : -(-len(features) // 2)
        ].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            splits = (
                (
                    *_find_best_split(
                        bins[name][rows], residuals[rows], hessians[rows]
                    ),
                    name,
                )
                for name in sampled_features
            )
            gain, split_bin, name = max(splits) if len(path) < max_depth else (0, 0, "")
            if gain <= 0:
                margin[rows] += (
                    _LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            for is_above in (False, True):
                # A later threshold on the same feature and direction is tighter, so it replaces the earlier one.
                other_conditions = (
                    condition for condition in path if condition[:2] != (name, is_above)
                )
                rule = tuple(
                    sorted(
                        [
                            *other_conditions,
                            Condition(
                                name, is_above, float(thresholds[name][split_bin])
                            ),
                        ]
                    )
                )
                rules.append(rule)
                nodes.append((rule, rows[(bins[name][rows] > split_bin) == is_above]))
    return rules


def _compute_split_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values at quantiles and in the widest gaps, where classes tend to separate."""
    distinct = np.unique(values)
    quantile_indices = np.searchsorted(
        distinct, np.quantile(values, np.arange(_NUM_BINS) / _NUM_BINS, method="lower")
    )
    indices = np.union1d(
        quantile_indices[quantile_indices < len(distinct) - 1],
        np.argsort(np.diff(distinct))[-_NUM_BINS:],
    )
    return (distinct[indices] + distinct[indices + 1]) / 2


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the maximum second-order gain and the bin to split after, choosing the middle bin among ties."""
    cum_residuals = np.cumsum(np.bincount(bins, residuals))
    cum_hessians = np.cumsum(np.bincount(bins, hessians))
    scores = cum_residuals**2 / (cum_hessians + 1) + (
        cum_residuals[-1] - cum_residuals
    ) ** 2 / (cum_hessians[-1] - cum_hessians + 1)
    best_bins = np.flatnonzero(scores == scores.max())
    return scores.max() - scores[-1], int(best_bins[len(best_bins) // 2])


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, prior: float, penalty: float
) -> np.ndarray:
    """Fit with proximal Newton steps, each solved by coordinate descent. Column 0 is the unpenalised intercept."""
    # Collapse rows that match the same rules into one weighted row.
    _, first_indices, group_ids = np.unique(
        np.packbits(design, axis=1), axis=0, return_index=True, return_inverse=True
    )
    row_weights = np.bincount(group_ids.ravel()) / len(labels)
    positive_weights = np.bincount(group_ids.ravel(), labels) / len(labels)
    design = design[first_indices].astype(np.float32)
    weights, penalties = np.zeros(design.shape[1]), np.full(design.shape[1], penalty)
    weights[0], penalties[0] = prior, 0

    def loss(candidate: np.ndarray) -> float:
        margin = design @ candidate.astype(np.float32)
        return (
            row_weights @ np.logaddexp(0, margin)
            - positive_weights @ margin
            + penalties @ np.abs(candidate)
        )

    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ weights.astype(np.float32))
        hessian_weights = (row_weights * np.maximum(probs * (1 - probs), 1e-5)).astype(
            np.float32
        )
        gradient = design.T @ (row_weights * probs - positive_weights).astype(
            np.float32
        )
        step = (
            _run_coordinate_descent(
                design.T @ (design * hessian_weights[:, None]),
                gradient,
                weights,
                penalties,
            )
            - weights
        )
        weights = min(
            (weights + step_size * step for step_size in (1, 0.5, 0.25, 0.05, 0)),
            key=loss,
        )
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _run_coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the weights that minimise a quadratic approximation of the loss around `weights`, plus L1 penalties."""
    weights = weights.copy()
    gradient = gradient.astype(np.float64)
    for _ in range(_SWEEPS):
        previous_weights = weights.copy()
        for j in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            rho = weights[j] * hessian[j, j] - gradient[j]
            new_weight = np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
            gradient += hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return weights

"""Sparse rule ensembles (Friedman and Popescu, 2008) that compile into column expressions.

Shallow boosted trees propose the rules: the path to every node is a conjunction of thresholds.
A lasso then weighs all rules together and leaves only a few with any weight.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from batledger.llm import expressions
from batledger.llm.logistic import fit_logistic, sigmoid

_LEARNING_RATE = 0.1
_ROWS_PER_TREE = 2000
_MIN_LEAF_SIZE = 2


@dataclass(frozen=True, order=True)
class Condition:
    """A statistic lies `above` a threshold, or does not."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Test a struct column, or a mapping of arrays."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...] = ()

    def narrowed(self, new: Condition) -> "Rule":
        """Go one step down a tree. A bound replaces the looser one of its kind."""
        kind = new.statistic, new.above
        others = (old for old in self.conditions if (old.statistic, old.above) != kind)
        return Rule(tuple(sorted([*others, new])))

    def holds(self, statistics):
        """Test a struct column, or a mapping of arrays."""
        return reduce(
            and_, (condition.holds(statistics) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class RuleEnsemble:
    """Log-odds that are an intercept plus the weights of the rules that hold."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: Column) -> Column:
        """The chance of label 1, as a plain expression over a struct of the statistics."""
        terms = (
            when(rule.holds(statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return expressions.sigmoid(sum(terms, lit(self.intercept)))

    def __str__(self) -> str:
        rules = (f"{weight:+.2f} if {rule}" for rule, weight in self.weights.items())
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def fit_rule_ensemble(
    names: Sequence[str],
    values: np.ndarray,
    labels: np.ndarray,
    trees: int = 40,
    depth: int = 3,
    sparsity: float = 0.02,
) -> RuleEnsemble:
    """Learn from one row of `values` per label. The lasso weighs `sparsity * sqrt(rows)`."""
    columns = dict(zip(names, values.T))
    proposed = dict.fromkeys(_generate_boosted_rules(columns, labels, trees, depth))
    # Of the rules that pick the same rows, the shortest stays.
    distinct = {}
    for rule in sorted(proposed, key=lambda rule: len(rule.conditions)):
        distinct.setdefault(rule.holds(columns).tobytes(), rule)
    table = (
        np.frombuffer(b"".join(distinct), bool).reshape(len(distinct), len(labels)).T
    )
    intercept, weights = fit_logistic(
        table, labels, lasso=sparsity * np.sqrt(len(labels))
    )
    chosen = {
        rule: float(weight)
        for rule, weight in zip(distinct.values(), weights)
        if weight
    }
    return RuleEnsemble(intercept, chosen)


def _generate_boosted_rules(
    columns: dict[str, np.ndarray], labels: np.ndarray, trees: int, depth: int
) -> Iterator[Rule]:
    """The paths of gradient-boosted trees, each grown on some rows and half of the statistics."""
    random = np.random.default_rng(0)
    margin = np.zeros(len(labels))
    for _ in range(trees):
        chance = sigmoid(margin)
        rows = random.permutation(len(labels))[:_ROWS_PER_TREE]
        names = random.permutation(list(columns))[: len(columns) // 2 + 1].tolist()
        visible = {name: columns[name] for name in names}
        for rule, is_leaf in _grow_tree(Rule(), rows, visible, labels - chance, depth):
            yield rule
            if is_leaf:
                inside = rule.holds(columns)
                curvature = (chance * (1 - chance))[inside].sum() + 1
                margin[inside] += (
                    _LEARNING_RATE * (labels - chance)[inside].sum() / curvature
                )


def _grow_tree(
    rule: Rule,
    rows: np.ndarray,
    columns: dict[str, np.ndarray],
    errors: np.ndarray,
    depth: int,
) -> Iterator[tuple[Rule, bool]]:
    """Every node below `rule`, and whether it is a leaf."""
    if not depth or len(rows) < 2 * _MIN_LEAF_SIZE:
        return
    gain, _, threshold, name = max(
        (*_find_best_split(values[rows], errors[rows]), name)
        for name, values in columns.items()
    )
    if gain <= 0:
        return
    for above in (False, True):
        child = rule.narrowed(Condition(name, above, threshold))
        own = rows[(columns[name][rows] > threshold) == above]
        below = list(_grow_tree(child, own, columns, errors, depth - 1))
        yield child, not below
        yield from below


def _find_best_split(
    values: np.ndarray, errors: np.ndarray
) -> tuple[float, float, float]:
    """The largest drop in squared error, the relative gap that it cuts, and that gap's middle."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    left = np.arange(1, len(values))
    right = len(values) - left
    gains = (
        np.cumsum(errors[order] - errors.mean())[:-1] ** 2
        * len(values)
        / (left * right)
    )
    gaps = np.diff(values)
    gains[(gaps == 0) | (np.minimum(left, right) < _MIN_LEAF_SIZE)] = 0
    best = gains.argmax()
    middle = float(values[best] + gaps[best] / 2)
    return round(gains[best], 6), gaps[best] / (np.ptp(values) or 1), middle

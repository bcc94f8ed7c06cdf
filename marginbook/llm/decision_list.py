"""Decision lists learned by sequential covering (Cohen, "Fast effective rule induction", 1995).

Each rule is grown on two thirds of the examples, one threshold condition at a time, until it covers no negatives. Its
trailing conditions are then pruned to maximize its score on the held-out third. Covered examples are removed and the
next rule is learned from the remainder, stopping once a rule's precision is no longer above 50%.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on values of its statistic."""
        return values > self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]


def learn_rules(
    statistics: Statistics, is_positive: np.ndarray, min_support: int = 2
) -> list[Rule]:
    """Learn ordered rules for the positive class. Each rule covers at least ``min_support`` held-out positives."""
    rules = []
    remaining = np.ones(len(is_positive), bool)
    while True:
        # Stratified split: hold out every third example of each class for pruning.
        rank_in_class = np.where(
            is_positive,
            np.cumsum(remaining & is_positive),
            np.cumsum(remaining & ~is_positive),
        )
        prune_mask = remaining & (rank_in_class % 3 == 0)
        rule = _prune_rule(
            _grow_rule(statistics, is_positive, remaining & ~prune_mask),
            statistics,
            is_positive,
            prune_mask,
        )
        true_positives, false_positives = _count_covered(
            _coverage_mask(rule, statistics, prune_mask), is_positive
        )
        if (
            not rule
            or true_positives < min_support
            or true_positives <= false_positives
        ):
            return rules
        rules.append(rule)
        remaining &= ~_coverage_mask(rule, statistics, remaining)


def first_matching_rule(rules: Sequence[Rule], statistics: Column) -> Column:
    """Build a ``CASE`` expression over a statistics struct that returns the first matching rule's text, or null."""
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        predicate = reduce(
            and_,
            [condition.holds(statistics[condition.statistic]) for condition in rule],
        )
        case_expr = case_expr.when(predicate, " and ".join(map(str, rule)))
    return case_expr


def _coverage_mask(
    rule: Rule, statistics: Statistics, subset_mask: np.ndarray
) -> np.ndarray:
    return reduce(
        and_,
        [condition.holds(statistics[condition.statistic]) for condition in rule],
        subset_mask,
    )


def _count_covered(covered: np.ndarray, is_positive: np.ndarray) -> tuple[int, int]:
    return int((covered & is_positive).sum()), int((covered & ~is_positive).sum())


def _grow_rule(
    statistics: Statistics, is_positive: np.ndarray, grow_mask: np.ndarray
) -> Rule:
    rule = ()
    while all(
        _count_covered(
            covered := _coverage_mask(rule, statistics, grow_mask), is_positive
        )
    ):
        candidates = [
            _find_best_condition(name, above, values[covered], is_positive[covered])
            for name, values in statistics.items()
            for above in (True, False)
        ]
        gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        rule += (condition,)
    return rule


def _find_best_condition(
    name: str, above: bool, values: np.ndarray, is_positive: np.ndarray
) -> tuple[float, Condition | None]:
    """Find the threshold with the highest FOIL gain: covered positives times the increase in log precision."""
    order = np.argsort(-values if above else values)
    values = values[order]
    true_positives = np.cumsum(is_positive[order])
    splits = np.flatnonzero((values[1:] != values[:-1]) & (true_positives[:-1] > 0))
    if not len(splits):
        return 0.0, None
    gains = true_positives[splits] * np.log2(
        true_positives[splits] / (splits + 1) / is_positive.mean()
    )
    best_split = splits[gains.argmax()]
    return gains.max(), Condition(
        name,
        above,
        _round_midpoint(*sorted(values[best_split : best_split + 2].tolist())),
    )


def _round_midpoint(low: float, high: float) -> float:
    """Return a value in ``[low, high)`` near the midpoint, using as few significant digits as possible."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(
    rule: Rule, statistics: Statistics, is_positive: np.ndarray, prune_mask: np.ndarray
) -> Rule:
    """Return the shortest rule prefix that maximizes true positives minus false positives on the pruning set."""

    def score_prefix(prefix: Rule) -> int:
        true_positives, false_positives = _count_covered(
            _coverage_mask(prefix, statistics, prune_mask), is_positive
        )
        return true_positives - false_positives

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=score_prefix,
        default=(),
    )

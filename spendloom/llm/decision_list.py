"""Learn an ordered list of threshold rules that reject bad rows, using sequential covering.

Each rule is grown on two thirds of the examples by information gain, one condition at a time,
and pruned on the remaining third. The examples it covers are then removed. See Cohen, "Fast
effective rule induction", ICML 1995. Each step is a single aggregation over the examples, and
only a histogram is collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    inline,
    isnotnull,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

from spendloom.storage.scratch import materialize

BINS_PER_DOUBLING = 16


class Condition(NamedTuple):
    """``feature > threshold`` if ``above``, else ``feature <= threshold``. Nulls never match."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        """Return a boolean column that is true for rows satisfying the condition."""
        value = col(self.feature)
        predicate = value > self.threshold if self.above else value <= self.threshold
        return coalesce(predicate, lit(False))

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. The first rule whose conditions all hold rejects a row; other rows pass."""

    rules: tuple[Rule, ...] = ()

    def rejected_by(self) -> Column:
        """Return a ``CASE`` expression giving the text of the rule that rejects a row, or null."""
        if not self.rules:
            return lit(None).cast("string")
        first, *rest = [
            (_covers(rule), " AND ".join(map(str, rule))) for rule in self.rules
        ]
        return reduce(lambda acc, branch: acc.when(*branch), rest, when(*first))


def learn_decision_list(
    examples_df: DataFrame,
    features: Sequence[str],
    *,
    max_rules: int = 12,
    max_conditions: int = 4,
    min_support: int = 3,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules over numeric, non-negative ``features`` that predict the ``bad`` label.

    Examples with a null label are dropped and the rest are deduplicated, so a large group of
    duplicates cannot produce its own rule. Training stops at the first rule that covers fewer than
    ``min_support`` bad examples or falls below ``min_precision``. Ties go to the earlier feature
    and the shorter rule. The list is empty unless both classes are present.
    """
    examples_df = (
        examples_df.filter(isnotnull("bad")).select(*features, "bad").distinct()
    )
    examples_df = materialize(
        examples_df.withColumn("grows", pmod(xxhash64(*features), 3) > 0)
    )
    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule = _grow_rule(examples_df.filter("grows"), features, max_conditions)
        rule = rule and _prune_rule(examples_df, rule, min_support, min_precision)
        if not rule:
            break
        rules.append(rule)
        examples_df = examples_df.filter(~_covers(rule))
    return DecisionList(tuple(rules))


def _covers(rule: Rule) -> Column:
    return reduce(and_, [condition.column() for condition in rule])


def _grow_rule(
    examples_df: DataFrame, features: Sequence[str], max_conditions: int
) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions:
        histograms = _build_histograms(examples_df, features)
        splits = [
            split
            for name in features
            for split in _candidate_splits(name, histograms[name])
        ]
        best = max(splits, key=lambda split: (split.gain, split.margin), default=None)
        if best is None or best.gain <= 0:
            break
        rule += (best.condition,)
        if not best.good:
            break
        examples_df = examples_df.filter(best.condition.column())
    return rule


def _build_histograms(
    examples_df: DataFrame, features: Sequence[str]
) -> dict[str, list[Row]]:
    """Return each feature's non-empty bins in order. Log-scale binning keeps the result small."""
    values = [
        struct(lit(name).alias("feature"), col(name).cast("double").alias("value"))
        for name in features
    ]
    bins_df = (
        examples_df.select("bad", inline(array(*values)))
        .filter(isnotnull("value"))
        .groupBy("feature", floor(log2("value") * BINS_PER_DOUBLING))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count_if("bad").alias("n_bad"),
            count_if(~col("bad")).alias("n_good"),
        )
    )
    histograms = defaultdict(list)
    for row in sorted(bins_df.collect(), key=lambda row: row.low):
        histograms[row.feature].append(row)
    return histograms


class _Split(NamedTuple):
    condition: Condition
    gain: float
    margin: float
    good: int


def _candidate_splits(feature: str, bins: list[Row]) -> Iterator[_Split]:
    """Yield the splits on both sides of each gap between adjacent bins, with their FOIL gain."""
    total_bad = sum(row.n_bad for row in bins)
    total_good = sum(row.n_good for row in bins)
    left_bad = left_good = 0
    for lower, upper in zip(bins, bins[1:]):
        left_bad = left_bad + lower.n_bad
        left_good = left_good + lower.n_good
        threshold = _round_number_between(lower.high, upper.low)
        sides = {
            False: (left_bad, left_good),
            True: (total_bad - left_bad, total_good - left_good),
        }
        for above, (n_bad, n_good) in sides.items():
            if n_bad:
                gain = n_bad * math.log2(
                    n_bad * (total_bad + total_good) / ((n_bad + n_good) * total_bad)
                )
                margin = 1 - lower.high / upper.low
                yield _Split(Condition(feature, above, threshold), gain, margin, n_good)


def _round_number_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        number for number in rounded if abs(number - midpoint) <= (high - low) / 4
    )


def _prune_rule(
    examples_df: DataFrame, rule: Rule, min_support: int, min_precision: float
) -> Rule:
    """Return the best rule prefix on the holdout set that meets the thresholds, or ``()``."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    is_bad, is_holdout = col("bad"), ~col("grows")
    subsets = (is_bad & is_holdout, ~is_bad & is_holdout, is_bad, ~is_bad)
    count_exprs = [
        struct(*[count_if(_covers(prefix) & subset) for subset in subsets])
        for prefix in prefixes
    ]
    counts_by_prefix = dict(zip(prefixes, examples_df.agg(*count_exprs).first()))

    def meets_thresholds(prefix: Rule) -> bool:
        holdout_bad, holdout_good, total_bad, total_good = counts_by_prefix[prefix]
        min_bad = max(min_support, min_precision * (total_bad + total_good))
        return total_bad >= min_bad and holdout_bad >= min_precision * (
            holdout_bad + holdout_good
        )

    def holdout_score(prefix: Rule) -> float:
        holdout_bad, holdout_good, *_ = counts_by_prefix[prefix]
        return (holdout_bad - holdout_good) / (holdout_bad + holdout_good + 1)

    return max(filter(meets_thresholds, prefixes), key=holdout_score, default=())

"""Row-level data quality rules and the actions taken on violations."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)


class Action(StrEnum):
    """How to handle a rule violation: only count it, drop the row, or fail the entire load."""

    WARN = "warn"
    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that every row should satisfy. A null result counts as a violation."""

    name: str
    condition: str
    action: Action

    @property
    def holds(self) -> Column:
        return expr(f"({self.condition}) IS TRUE")


def passes_rules(rules: Sequence[Rule], action: Action) -> Column:
    """Return a predicate that is true when a row passes every rule with the given action."""
    return reduce(
        operator.and_,
        (rule.holds for rule in rules if rule.action is action),
        lit(True),
    )


def get_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass all `DROP` rules."""
    return df.filter(passes_rules(rules, Action.DROP))


def get_rejected_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that violate a `DROP` rule, with the violated rule names in `failed_rules`."""
    failed_rule_names = (
        when(~rule.holds, rule.name) for rule in rules if rule.action is Action.DROP
    )
    return df.filter(~passes_rules(rules, Action.DROP)).withColumn(
        "failed_rules", concat_ws(",", *failed_rule_names)
    )


def count_rule_results(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the passing and failing rows per rule in a single scan. Every rule is evaluated on every row."""
    rule_counts = (
        struct(
            lit(rule.name).alias("rule_name"),
            lit(rule.action.value).alias("rule_action"),
            count_if(rule.holds).alias("passed"),
            count_if(~rule.holds).alias("failed"),
        )
        for rule in rules
    )
    return df.agg(array(*rule_counts).alias("tallies")).select(inline("tallies"))


def validate_loads(df: DataFrame, rules: Sequence[Rule], load_column: str) -> DataFrame:
    """Return one validation result per value of `load_column`. A single `FAIL` rule violation fails the load."""
    violations = count_if(~passes_rules(rules, Action.FAIL))
    return df.groupBy(load_column).agg(
        count("*").alias("row_count"),
        violations.alias("violations"),
        when(violations > 0, "failed").otherwise("published").alias("load_status"),
        when(violations > 0, 0)
        .otherwise(count_if(passes_rules(rules, Action.DROP)))
        .alias("published_rows"),
    )


def get_publishable_rows(
    df: DataFrame, rules: Sequence[Rule], load_column: str, load_results_df: DataFrame
) -> DataFrame:
    """Return the rows that pass all `DROP` rules, excluding those from failed loads."""
    failed_loads_df = load_results_df.filter(col("load_status") == "failed").select(
        load_column
    )
    return get_valid_rows(df, rules).join(failed_loads_df, load_column, "left_anti")

"""Apply a configurable chain of standardisation rules to each column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearflow.functions.rules import NAMED_RULES, Rule

ColumnRules = Mapping[str, Rule | str | Sequence[Rule | str]]


def standardise(df: DataFrame, rules: ColumnRules) -> DataFrame:
    """Select the columns listed in `rules`, in order, and apply each column's rules in sequence.

    A rule is a Column-to-Column function or a name from `NAMED_RULES`; `keep` passes a column
    through unchanged. The result is a plain projection and requires no shuffle.
    """
    rule_chains = {
        column: _resolve_rules(rule_spec) for column, rule_spec in rules.items()
    }
    result = df.select(*rule_chains)
    # Use one projection per step, so a rule that references its input twice does not re-evaluate
    # the preceding rules.
    for step in zip_longest(*rule_chains.values()):
        result = result.withColumns(
            {
                column: rule(F.col(column))
                for column, rule in zip(rule_chains, step)
                if rule
            }
        )
    return result


def _resolve_rules(rule_spec: Rule | str | Sequence[Rule | str]) -> list[Rule]:
    if callable(rule_spec):
        return [rule_spec]
    if not isinstance(rule_spec, str):
        return [rule for item in rule_spec for rule in _resolve_rules(item)]
    if rule_spec not in NAMED_RULES:
        raise ValueError(
            f"unknown rule {rule_spec!r}; known rules are {', '.join(NAMED_RULES)}"
        )
    return [NAMED_RULES[rule_spec]]

"""Posting classification using a rules table or previously rolled-out rules.

A rule has a `rule_id`, a `rule_set`, a `keyword`, a `whole_word` flag and a `label`. Within a rule set, the
matching rule with the lowest id takes precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestrata.functions.titles import (
    CAPABILITY_RULES,
    DEFAULT_CAPABILITY,
    DEFAULT_SENIORITY,
    SENIORITY_RULES,
)
from hirestrata.operators.terms import with_term_tags
from hirestrata.schemas import TEXT, TITLE_RULES_SCHEMA, build_schema
from hirestrata.sources.inputs import create_small_dataframe
from hirestrata.sources.lakehouse import Lakehouse
from hirestrata.sources.tables import Table

# Maps each rule set to its Silver output column and the default label for unmatched titles.
RULE_SETS = {
    "capability": ("capability_domain", DEFAULT_CAPABILITY),
    "seniority": ("seniority", DEFAULT_SENIORITY),
}


def built_in_rules(spark: SparkSession) -> DataFrame:
    """Return the built-in keywords as an equivalent rules DataFrame, a starting point for custom rules."""
    rules = [
        (rule_set, keyword, False, label)
        for rule_set, labels in {
            "capability": CAPABILITY_RULES,
            "seniority": SENIORITY_RULES,
        }.items()
        for label, keywords in labels
        for keyword in keywords
    ]
    return create_small_dataframe(
        spark,
        [(rule_id, *rule) for rule_id, rule in enumerate(rules, start=1)],
        TITLE_RULES_SCHEMA,
    )


def prepare_rules(rules: DataFrame) -> DataFrame:
    """Filter to known rule sets and add the lowercased keyword as `term`."""
    return rules.filter(F.col("rule_set").isin(*RULE_SETS)).withColumn(
        "term", F.lower("keyword")
    )


def winning_rule(matches: Column | str, rule_set: str) -> Column:
    """Return the first rule of `rule_set` in `matches`, an array that must be sorted by rule id."""
    return F.get(F.filter(matches, lambda rule: rule["rule_set"] == rule_set), 0)


def reclassify_postings(postings: DataFrame, rules: DataFrame) -> DataFrame:
    """Set `capability_domain` and `seniority` from `title_clean`, and add the ids of the applied rules."""
    terms = prepare_rules(rules).withColumn(
        "tag", F.struct("rule_id", "rule_set", "label")
    )
    matched = with_term_tags(postings, "title_clean", terms, "_matches")
    label_columns = {}
    for rule_set, (column, default) in RULE_SETS.items():
        first_match = winning_rule("_matches", rule_set)
        label_columns[column] = F.coalesce(first_match["label"], F.lit(default))
        label_columns[f"{rule_set}_rule_id"] = first_match["rule_id"]
    return matched.withColumns(label_columns).drop("_matches")


def rule_rollouts_table(lake: Lakehouse) -> Table:
    """Return the table of Gold rule rollouts, each effective from its `from_month` until the next rollout."""
    return lake.table(
        "gold",
        "rolled_out_rules",
        build_schema(TITLE_RULES_SCHEMA, from_month=TEXT),
        ["from_month"],
    )


def apply_published_labels(lake: Lakehouse, postings: DataFrame) -> DataFrame:
    """Relabel Silver rows with the Gold rules in effect for their month. Undated and pre-rollout rows are unchanged."""
    rollout_partitions = (
        sorted(rule_rollouts_table(lake).partitions())
        if lake.has_table("gold", "rolled_out_rules")
        else []
    )
    if not rollout_partitions:
        return postings
    month = F.col("year_month")
    labelled = postings.filter(month.isNull() | (month < rollout_partitions[0][0]))
    for start, end in zip(rollout_partitions, [*rollout_partitions[1:], None]):
        period_postings = postings.filter(
            (month >= start[0]) & (month < end[0] if end else True)
        )
        rules = rule_rollouts_table(lake).read_partitions([start])
        labelled = labelled.union(
            reclassify_postings(period_postings, rules).select(postings.columns)
        )
    return labelled

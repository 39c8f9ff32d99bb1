"""Reports for evaluating title classification rules before a new rule list is rolled out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestrata.functions.text import extract_words
from hirestrata.functions.titles import DEFAULT_CAPABILITY, classify_capability
from hirestrata.operators.ranking import share_of_group, global_top_n
from hirestrata.operators.terms import with_term_tags
from hirestrata.plans.reclassify import (
    RULE_SETS,
    prepare_rules,
    reclassify_postings,
    winning_rule,
)


def rule_change_impact(silver: DataFrame, rules: DataFrame) -> DataFrame:
    """Count postings and companies for each old-to-new label transition that `rules` would produce."""
    with_old_labels = silver.withColumns(
        {f"old_{column}": F.col(column) for column, _ in RULE_SETS.values()}
    )
    transitions = [
        F.expr(
            f"struct('{rule_set}' AS rule_set, old_{column} AS old_label, {column} AS new_label)"
        )
        for rule_set, (column, _) in RULE_SETS.items()
    ]
    return (
        reclassify_postings(with_old_labels, rules)
        .select("company_clean", F.inline(F.array(*transitions)))
        .groupBy("rule_set", "old_label", "new_label")
        .agg(
            F.count("*").alias("postings"),
            F.count_distinct("company_clean").alias("companies"),
        )
        .withColumn("share_of_old", share_of_group("postings", "rule_set", "old_label"))
    )


def keyword_audit(silver: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the postings each rule matches, wins, or hits only as a substring, and mark it live, shadowed or unused."""
    rules = prepare_rules(rules)
    # Match every keyword as both a substring and a whole word; `decides` flags the rule's configured match mode.
    term_variants = rules.withColumn(
        "as_word", F.explode(F.lit([False, True]))
    ).selectExpr(
        "term",
        "as_word AS whole_word",
        "struct(rule_id, rule_set, as_word, as_word = whole_word AS decides) AS tag",
    )
    title_counts = silver.groupBy("title_clean").agg(F.count("*").alias("postings"))
    matches = F.filter("hits", lambda hit: hit["decides"])
    hits = (
        with_term_tags(title_counts, "title_clean", term_variants, "hits")
        .withColumn(
            "winners",
            F.array(
                *(winning_rule(matches, rule_set)["rule_id"] for rule_set in RULE_SETS)
            ),
        )
        .select("postings", "winners", F.inline_outer("hits"))
    )

    def sum_postings_if(condition: str) -> Column:
        return F.expr(f"sum(if({condition}, postings, 0))")

    counts = hits.groupBy("rule_id").agg(
        sum_postings_if("decides").alias("matched"),
        sum_postings_if("decides AND array_contains(winners, rule_id)").alias("won"),
        (sum_postings_if("NOT as_word") - sum_postings_if("as_word")).alias(
            "inside_word_only"
        ),
    )
    verdict = (
        F.when(F.col("matched") == 0, "unused")
        .when(F.col("won") == 0, "shadowed")
        .otherwise("live")
    )
    return (
        rules.select("rule_id", "keyword")
        .join(counts, "rule_id", "left")
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def rule_accuracy(title_labels: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute per-domain precision and recall of the built-in and proposed rules against hand-labelled titles."""
    labelled = title_labels.dropna(subset=["job_title", "capability_label"])
    titles = reclassify_postings(
        labelled.withColumn("title_clean", F.lower("job_title")), rules
    )
    predictions = F.create_map(
        F.lit("built_in"),
        classify_capability("title_clean"),
        F.lit("proposed"),
        "capability_domain",
    )
    confusion_matrix = (
        titles.select(
            "capability_label",
            F.explode(predictions).alias("rule_source", "prediction"),
        )
        .groupBy("rule_source", "capability_label", "prediction")
        .agg(F.count("*").alias("titles"))
    )
    return (
        confusion_matrix.withColumn(
            "label",
            F.explode(F.array_distinct(F.array("capability_label", "prediction"))),
        )
        .groupBy("rule_source", "label")
        .agg(
            F.expr("sum(if(label = capability_label, titles, 0)) AS labelled"),
            F.expr("sum(if(label = prediction, titles, 0)) AS predicted"),
            F.expr("sum(if(prediction = capability_label, titles, 0)) AS correct"),
        )
        .withColumn("precision_rate", F.try_divide("correct", "predicted"))
        .withColumn("recall_rate", F.try_divide("correct", "labelled"))
    )


def unclassified_title_words(silver: DataFrame, count: int = 50) -> DataFrame:
    """Return the most frequent words in titles that match no rule, as candidates for new rules."""
    is_other = (F.col("capability_domain") == DEFAULT_CAPABILITY).alias("is_other")
    word_counts = (
        silver.select(
            is_other,
            F.explode(F.array_distinct(extract_words("title_clean"))).alias("word"),
        )
        .groupBy("word")
        .agg(
            F.count_if("is_other").alias("other_postings"),
            F.count("*").alias("all_postings"),
        )
        .filter("other_postings > 0")
    )
    return global_top_n(
        word_counts, [F.desc("other_postings"), "word"], count, "word_rank"
    ).selectExpr(
        "word_rank",
        "word",
        "other_postings",
        "all_postings",
        "other_postings / all_postings AS other_share",
    )

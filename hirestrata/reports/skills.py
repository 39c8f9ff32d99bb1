"""Reports on skills extracted from job descriptions using a lookup table of aliases (`term`, `skill`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirestrata.operators.terms import with_term_tags
from hirestrata.scratch import materialize


def with_skills(silver: DataFrame, skill_terms: DataFrame) -> DataFrame:
    """Add a sorted `skills` array from case-insensitive, whole-word matches of skill terms in the description."""
    terms = skill_terms.selectExpr(
        "lower(term) AS term", "true AS whole_word", "skill AS tag"
    )
    return with_term_tags(
        silver.withColumn("_text", F.lower("description")), "_text", terms, "skills"
    ).drop("_text")


def skill_demand(silver: DataFrame, skill_terms: DataFrame) -> DataFrame:
    """Count postings and companies that mention each skill per month, with the skill's share of that month's postings.

    Every posting is also counted under a null skill, so a single pass over the descriptions also yields the totals.
    """
    mentions = with_skills(silver, skill_terms).withColumn(
        "skill", F.explode(F.array_append("skills", F.lit(None)))
    )
    counts = mentions.groupBy("skill", "year_month").agg(
        F.count("*").alias("postings"),
        F.count_distinct("company_clean").alias("companies"),
    )
    total_postings = F.max("postings").over(Window.partitionBy("year_month"))
    return counts.withColumn(
        "posting_share", F.col("postings") / total_postings
    ).filter(F.col("skill").isNotNull())


def skill_pairs(silver: DataFrame, skill_terms: DataFrame) -> DataFrame:
    """Compute each skill pair's co-occurrence count and `lift`, its ratio to the count expected by chance.

    Postings are pre-aggregated by skill set. Pairs are generated within each set, whose size is bounded by
    the number of skills a single description can mention.
    """
    skill_sets = materialize(
        with_skills(silver, skill_terms)
        .groupBy("skills")
        .agg(F.count("*").alias("postings"))
    )
    skill_counts = (
        skill_sets.select(F.explode("skills").alias("skill"), "postings")
        .groupBy("skill")
        .sum("postings")
    )
    pair_counts = (
        skill_sets.select("*", F.posexplode("skills").alias("position", "skill_a"))
        .withColumn(
            "skill_b",
            F.explode(F.slice("skills", F.col("position") + 2, F.array_size("skills"))),
        )
        .groupBy("skill_a", "skill_b")
        .agg(F.sum("postings").alias("both_postings"))
    )
    total_postings = skill_sets.agg(F.sum("postings").cast("double")).scalar()
    marginal_product = F.col("postings_a").cast("double") * F.col("postings_b")
    return (
        pair_counts.join(skill_counts.toDF("skill_a", "postings_a"), "skill_a")
        .join(skill_counts.toDF("skill_b", "postings_b"), "skill_b")
        .select("skill_a", "skill_b", "both_postings", "postings_a", "postings_b")
        .withColumn("lift", F.col("both_postings") * total_postings / marginal_product)
    )

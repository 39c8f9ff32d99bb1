"""Profile groups of postings, such as roles or domains, by the distinctive words in their descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestrata.functions.text import extract_words
from hirestrata.operators.joins import join_null_safe

# A word is distinctive for a group if its rate meets both the lift and z-score thresholds against the baseline
# across all postings. This filters out boilerplate and stop words in any language.
MIN_LIFT = 1.5
MIN_Z_SCORE = 3


def extract_description_words() -> Column:
    """Extract the distinct words from a posting's description.

    Words that also appear in the posting's title or company name add no information and are excluded.
    """
    excluded_words = extract_words(
        F.lower(F.concat_ws(" ", "job_title", "company_name_searched", "company"))
    )
    return F.array_except(
        extract_words(F.lower(F.concat_ws("", "description"))), excluded_words
    )


def compute_document_frequencies(postings: DataFrame, *group_cols: str) -> DataFrame:
    """Count `postings` per group and `word` from `extract_description_words`. The null word holds the group total."""
    return (
        postings.select(
            *group_cols,
            F.array_append(extract_description_words(), F.lit(None)).alias("words"),
        )
        .select(*group_cols, F.explode_outer("words").alias("word"))
        .groupBy(*group_cols, "word")
        .agg(F.count("*").alias("postings"))
    )


def compute_baseline_rates(doc_freqs: DataFrame) -> DataFrame:
    """Compute each word's baseline rate (`usual`): the fraction of all postings that contain it."""
    total_postings = doc_freqs.filter("word IS NULL").agg(F.sum("postings")).scalar()
    word_counts = (
        doc_freqs.filter("word IS NOT NULL")
        .groupBy("word")
        .agg(F.sum("postings").alias("postings"))
    )
    return word_counts.select(
        "word", (F.col("postings") / total_postings).alias("usual")
    )


def _compute_word_rates(doc_freqs: DataFrame, group_col: str) -> DataFrame:
    """Compute the document frequency (`postings`), group `size` and their ratio (`rate`) per group and word."""
    totals = doc_freqs.groupBy(group_col, "word").agg(
        F.sum("postings").alias("postings")
    )
    group_sizes = totals.filter("word IS NULL").select(
        group_col, F.col("postings").alias("size")
    )
    counts_with_size = join_null_safe(
        totals.filter("word IS NOT NULL"), group_sizes, [group_col]
    )
    return counts_with_size.withColumn("rate", F.expr("postings / size"))


def find_distinctive_words(
    doc_freqs: DataFrame, group_col: str, baseline_rates: DataFrame
) -> DataFrame:
    """Find each group's distinctive words, weighted by how far their rate exceeds the baseline."""
    excess_rate = F.col("rate") - F.col("usual")
    is_distinctive = (
        (F.col("postings") > 1)
        & (F.col("rate") >= F.col("usual") * MIN_LIFT)
        & (excess_rate >= F.expr("sqrt(usual * (1 - usual) / size)") * MIN_Z_SCORE)
    )
    weight = (excess_rate * F.log(F.col("rate") / F.col("usual"))).alias("weight")
    return (
        _compute_word_rates(doc_freqs, group_col)
        .join(baseline_rates, "word")
        .filter(is_distinctive)
        .select(group_col, "size", "word", weight)
    )


def l2_normalize(profiles: DataFrame, group_col: str) -> DataFrame:
    """L2-normalize each group's word weights as `<group_col>_weight`, so that dot products are cosine similarities."""
    norms = profiles.groupBy(group_col).agg(
        F.expr("sqrt(sum(weight * weight)) AS length")
    )
    return profiles.join(norms, group_col).select(
        group_col, "word", F.expr(f"weight / length AS {group_col}_weight")
    )

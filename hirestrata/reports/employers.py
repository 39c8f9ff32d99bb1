"""Employer attribution reports. A posting is attributed to the searched company but may name a different employer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestrata.functions.text import normalize_company_name
from hirestrata.functions.titles import is_tech
from hirestrata.operators.components import connected_components
from hirestrata.operators.dedup import keep_first
from hirestrata.operators.edit_distance import find_fuzzy_matches
from hirestrata.operators.joins import join_null_safe
from hirestrata.operators.ranking import most_frequent, with_rank
from hirestrata.plans.gold import GRAIN, compute_tech_mix
from hirestrata.scratch import materialize

# A company is linked to an employer name that appears in at least 2 postings and at least 10% of its postings.
MIN_LINK_POSTINGS = 2
LINK_SHARE_DENOMINATOR = 10


def employer_mismatch(silver: DataFrame) -> DataFrame:
    """Count each company's postings that name a different employer, and report the most frequent such employer."""
    other_employer = F.when(
        F.col("employer") != F.col("company_clean"), F.col("employer")
    )

    def count_postings_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("postings")).otherwise(0))

    mismatch_count = count_postings_where(other_employer.isNotNull())
    by_company = _count_postings_by_employer(silver, "company_clean").groupBy(
        "company_clean"
    )
    return by_company.agg(
        F.sum("postings").alias("postings"),
        count_postings_where(F.isnull("employer")).alias("unnamed"),
        mismatch_count.alias("mismatched"),
        F.try_divide(
            mismatch_count, count_postings_where(F.isnotnull("employer"))
        ).alias("mismatch_rate"),
        most_frequent(other_employer, "postings").alias("top_other_employer"),
    )


def employer_near_matches(silver: DataFrame, tracked: DataFrame) -> DataFrame:
    """Fuzzy-match each untracked employer name to the nearest tracked name within an edit distance of two."""
    candidates = (
        tracked.select(_standardize_name("company_name").alias("candidate"))
        .dropna()
        .distinct()
    )
    employers = (
        _count_postings_by_employer(silver)
        .dropna()
        .withColumnRenamed("employer", "name")
    )
    untracked = materialize(
        employers.join(candidates.toDF("name"), "name", "left_anti")
    )
    best_matches = keep_first(
        find_fuzzy_matches(untracked.select("name"), candidates),
        ["name"],
        ["distance", "candidate"],
    )
    return best_matches.join(untracked, "name").toDF(
        "employer", "tracked_name", "distance", "postings"
    )


def employer_name_groups(silver: DataFrame) -> DataFrame:
    """Group linked search names and employer names into corporate families using connected components."""
    pair_counts = materialize(_count_postings_by_employer(silver, "company_clean"))
    company_totals = pair_counts.groupBy("company_clean").agg(
        F.sum("postings").alias("all_postings")
    )
    edges = join_null_safe(pair_counts, company_totals, ["company_clean"]).filter(
        (F.col("employer") != F.col("company_clean"))
        & (F.col("postings") >= MIN_LINK_POSTINGS)
        & (F.col("postings") * LINK_SHARE_DENOMINATOR >= F.col("all_postings"))
    )
    components = connected_components(edges, "company_clean", "employer").toDF(
        "company_name", "group_name"
    )
    names = components.join(
        company_totals.toDF("company_name", "postings"), "company_name", "full"
    ).withColumn("group_name", F.coalesce("group_name", "company_name"))
    group_totals = names.groupBy("group_name").agg(
        F.count("*").alias("group_size"), F.sum("postings").alias("group_postings")
    )
    return join_null_safe(names.drop("postings"), group_totals, ["group_name"])


def family_tech_mix(silver: DataFrame) -> DataFrame:
    """Compute Gold metrics per corporate family, so a group searched under several names is ranked as one entity."""
    postings = materialize(silver.select("company", *GRAIN))
    families = employer_name_groups(postings).selectExpr(
        "company_name AS company_clean", "group_name"
    )
    counts = join_null_safe(
        postings.filter(is_tech()).groupBy(*GRAIN).count(), families, ["company_clean"]
    )
    counts = materialize(
        counts.groupBy(F.col("group_name").alias("company_clean"), *GRAIN[1:]).agg(
            F.sum("count").alias("postings"), F.count("*").alias("companies")
        )
    )
    tech_mix = join_null_safe(
        compute_tech_mix(counts, weight="postings"), counts.drop("postings"), GRAIN
    )
    return tech_mix.withColumnRenamed("company_clean", "group_name")


def companies_to_track(silver: DataFrame, tracked: DataFrame) -> DataFrame:
    """Rank untracked employers with tech postings by tech posting count, excluding misspellings of tracked names."""
    postings = materialize(
        silver.select("company", "company_clean", "created", is_tech().alias("tech"))
    )
    known_names = tracked.select(_standardize_name("company_name")).union(
        employer_near_matches(postings, tracked).select("employer")
    )
    with_employer = postings.withColumn(
        "employer", _standardize_name("company")
    ).dropna(subset=["employer"])
    spellings = with_employer.groupBy("employer", "company").agg(
        F.count("*").alias("postings"),
        F.count_if("tech").alias("tech"),
        F.max("created").alias("created"),
    )
    employers = spellings.groupBy("employer").agg(
        most_frequent("company", "postings").alias("search_name"),
        F.sum("postings").alias("postings"),
        F.sum("tech").alias("tech_postings"),
        F.max("created").alias("last_created"),
    )
    searched_company_counts = with_employer.groupBy("employer").agg(
        F.count_distinct("company_clean").alias("found_by")
    )
    candidates = employers.filter("tech_postings > 0").join(
        searched_company_counts, "employer"
    )
    candidates = materialize(
        candidates.join(known_names.toDF("employer"), "employer", "left_anti")
    )
    columns = (
        "employer",
        "search_name",
        "postings",
        "tech_postings",
        "found_by",
        "last_created",
    )
    return with_rank(candidates.select(*columns), "tech_postings", "candidate_rank")


def _standardize_name(column: str) -> Column:
    """Normalize a company name, returning null if the result is empty."""
    return F.nullif(normalize_company_name(column), F.lit(""))


def _count_postings_by_employer(silver: DataFrame, *keys: str) -> DataFrame:
    return silver.groupBy(*keys, _standardize_name("company").alias("employer")).agg(
        F.count("*").alias("postings")
    )

"""Discover themes among the postings that the keyword rules classify as 'other'.

Titles identify roles, while descriptions show which roles are related: 'UX Researcher' and 'Roadmap Planner' share
no title words but require the same tools. Each role is therefore profiled by the distinctive words in its postings,
excluding company boilerplate. Roles are clustered regardless of how few companies advertise them, and each cluster
is compared with the existing domains.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirestrata.functions.roles import split_title_parts
from hirestrata.functions.titles import DEFAULT_CAPABILITY
from hirestrata.learning.profiles import (
    MIN_LIFT,
    l2_normalize,
    extract_description_words,
    find_distinctive_words,
    compute_baseline_rates,
)
from hirestrata.learning.training import SEED, in_fixed_order
from hirestrata.operators.bags import (
    merge_bags,
    build_word_bags,
    with_summed_rates,
    aggregate_word_totals,
)
from hirestrata.operators.dedup import keep_first
from hirestrata.operators.joins import join_null_safe
from hirestrata.operators.ranking import share_of_group, top_per_group
from hirestrata.scratch import materialize

# Fit more clusters than the expected number of themes, then merge those whose similarity reaches the threshold.
NUM_CLUSTERS = 32
THEME_MERGE_THRESHOLD = 0.5
# A word is company boilerplate if its rate exceeds that in other companies' comparable postings by more than this.
BOILERPLATE_THRESHOLD = 0.5
# Minimum word weight times group size to be significant. This approximates the squared deviation from the baseline rate.
SIGNIFICANCE_THRESHOLD = 25
# Minimum dot product between a role's word vector and a group's L2-normalized profile for the role to join the group.
MIN_FIT_SCORE = 0.1
# Fallback theme for postings whose descriptions match no cluster.
OTHER_THEME_ID = 0
NUM_TOP_WORDS = 8
NUM_FEATURES = 1024
# A theme at least this similar to an existing domain indicates a gap in that domain's rules, not a new domain.
DOMAIN_MATCH_THRESHOLD = 0.5
# A title word is a keyword if at least this share of the unclassified postings containing it are in the theme.
MIN_KEYWORD_PRECISION = 0.8
# Comparable postings are grouped by domain and, if unclassified, by role.
_POSTING_GROUP_KEYS = ["capability_domain", "role"]


def discover_themes(silver: DataFrame, clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Return one row per theme in the unclassified postings, with a proposed domain.

    `proposed_domain` is `closest_domain` if the theme is similar enough; otherwise it is a new name and `is_new` is
    true. `keywords` (title words to build rules from), `description_terms` (distinctive description words) and
    `top_roles` (the most frequent roles) are comma-separated lists. Themes are numbered from 1 by descending size.
    Unmatched postings remain 'other' in theme 0.
    """
    silver = silver.withColumn("role", _unclassified_role())
    company_bags = materialize(
        build_word_bags(
            silver, [*_POSTING_GROUP_KEYS, "company_clean"], extract_description_words()
        )
    )
    counts = materialize(_remove_boilerplate(company_bags))
    is_unclassified = F.col("capability_domain") == DEFAULT_CAPABILITY
    unclassified = counts.filter(is_unclassified)
    baseline_rates = materialize(
        compute_baseline_rates(
            aggregate_word_totals(company_bags, []).selectExpr(
                "word", "bigint(amount) AS postings"
            )
        )
    )

    role_counts = unclassified.filter("role IS NOT NULL")
    generic_words = materialize(_find_generic_words(counts, baseline_rates))
    role_profiles = materialize(
        _build_role_profiles(role_counts, baseline_rates, generic_words)
    )
    clustered_roles = materialize(
        _reassign_outlier_roles(_cluster_roles(role_profiles, clusters), role_profiles)
    )
    role_themes = _assign_theme_ids(
        _assign_rare_roles(
            clustered_roles, role_profiles, role_counts, baseline_rates, generic_words
        )
    )
    theme_counts = materialize(
        join_null_safe(unclassified, role_themes, ["role"], "left").fillna(
            OTHER_THEME_ID, ["theme"]
        )
    )
    has_theme = F.col("theme") != OTHER_THEME_ID
    theme_profiles = materialize(
        find_distinctive_words(theme_counts.filter(has_theme), "theme", baseline_rates)
    )
    domain_profiles = find_distinctive_words(
        counts.filter(~is_unclassified), "capability_domain", baseline_rates
    )

    roles = theme_counts.filter("word IS NULL").select("theme", "role", "postings")
    summary = roles.groupBy("theme").agg(
        F.sum("postings").alias("postings"), F.count("*").alias("roles")
    )
    for detail_df in (
        _find_closest_domain(theme_profiles, domain_profiles),
        _concat_top_values(
            _extract_title_keywords(roles).filter(has_theme),
            "word",
            "postings",
            "keywords",
        ),
        _concat_top_values(theme_profiles, "word", "weight", "description_terms"),
        _concat_top_values(roles, "role", "postings", "top_roles"),
    ):
        summary = summary.join(detail_df, "theme", "left")
    is_new = has_theme & F.coalesce(
        F.col("similarity") < DOMAIN_MATCH_THRESHOLD, F.lit(True)
    )
    new_name = F.regexp_replace(
        F.substring_index(F.coalesce("keywords", "top_roles"), ", ", 2), ",? ", "_"
    )
    proposed_domain = (
        F.when(is_new, new_name)
        .when(has_theme, F.col("closest_domain"))
        .otherwise(DEFAULT_CAPABILITY)
    )
    proposal_cols = proposed_domain.alias("proposed_domain"), is_new.alias("is_new")
    return summary.select("theme", *proposal_cols, *summary.columns[1:]).orderBy(
        "theme"
    )


def _unclassified_role() -> Column:
    """Return the full normalized title for unclassified postings, and null for all others."""
    normalized_title = F.nullif(
        F.array_join(F.flatten(split_title_parts("job_title")), " "), F.lit("")
    )
    return F.when(F.col("capability_domain") == DEFAULT_CAPABILITY, normalized_title)


def _remove_boilerplate(company_bags: DataFrame) -> DataFrame:
    """Return word counts per posting group, excluding words that a company uses regardless of the role.

    Boilerplate is detected by comparison with other companies in the same posting group. Single-company groups
    provide no evidence, so the words for a capability that only one company hires for are kept.
    """
    num_postings = F.col("amounts")[0]
    num_peers = F.col("summed_rates")[0] - 1

    def compute_excess_count(observed: Column, index: Column) -> Column:
        expected = (
            num_postings
            * (F.col("summed_rates")[index] - observed / num_postings)
            / num_peers
        )
        return F.when(index == 0, num_postings).otherwise(observed - expected)

    def is_boilerplate(word: Column, index: Column) -> Column:
        # Add one to the denominator so a single occurrence is not flagged. Rounding is slow, so it is checked last.
        excess_rate = F.col("amounts")[index] / (num_postings + 1)
        return (
            (word != "")
            & (excess_rate > BOILERPLATE_THRESHOLD)
            & (F.round(excess_rate, 6) > BOILERPLATE_THRESHOLD)
        )

    bags_with_peers = with_summed_rates(
        company_bags, _POSTING_GROUP_KEYS, "company_clean"
    ).filter(num_peers > 0)
    excess_counts = bags_with_peers.select(
        "company_clean",
        "words",
        F.transform("amounts", compute_excess_count).alias("amounts"),
    )
    company_excess = merge_bags(excess_counts, ["company_clean"])
    boilerplate = company_excess.select(
        "company_clean",
        F.filter(F.split("words", " "), is_boilerplate).alias("boilerplate"),
    )
    flagged_bags = join_null_safe(company_bags, boilerplate, ["company_clean"], "left")
    return aggregate_word_totals(
        flagged_bags, _POSTING_GROUP_KEYS, "boilerplate"
    ).selectExpr(*_POSTING_GROUP_KEYS, "word", "bigint(amount) AS postings")


def _find_generic_words(counts: DataFrame, baseline_rates: DataFrame) -> DataFrame:
    """Return words whose recurrence rate within a posting group is below `MIN_LIFT` times their baseline rate."""
    group_sizes = counts.filter("word IS NULL AND postings > 1").selectExpr(
        *_POSTING_GROUP_KEYS, "postings AS size"
    )
    recurrence_rate = F.expr(
        "round(sum(postings * ((postings - 1) / (size - 1))) / sum(postings), 9) AS repeated"
    )
    word_rates = (
        join_null_safe(counts, group_sizes, _POSTING_GROUP_KEYS)
        .groupBy("word")
        .agg(recurrence_rate)
        .join(baseline_rates, "word")
    )
    return word_rates.filter(F.col("repeated") < F.col("usual") * MIN_LIFT).select(
        "word", F.lit(True).alias("stock")
    )


def _is_significant() -> Column:
    return F.expr("size * weight") >= SIGNIFICANCE_THRESHOLD


def _build_role_profiles(
    counts: DataFrame, baseline_rates: DataFrame, generic_words: DataFrame
) -> DataFrame:
    """Return each role's distinctive words, excluding generic words that are not statistically significant."""
    profiles = find_distinctive_words(counts, "role", baseline_rates).join(
        generic_words, "word", "left"
    )
    return profiles.filter(F.isnull("stock") | _is_significant()).drop("stock")


def _cluster_roles(role_profiles: DataFrame, clusters: int) -> DataFrame:
    """Assign each role a `group` using spherical k-means on hashed profiles, weighted by posting count."""
    bucket = F.pmod(F.xxhash64("word"), F.lit(NUM_FEATURES)).alias("slot")
    vectors = (
        role_profiles.groupBy("role", "size", bucket)
        .agg(F.sum("weight").alias("weight"))
        .groupBy("role", "size")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "weight"))).alias(
                "slots"
            )
        )
    )
    vectors = materialize(
        vectors.select("role", "size", _to_sparse_vector("slots").alias("features"))
    )
    count = vectors.count()
    if not count:
        return vectors.select("role", "size", F.lit(0).alias("group")).limit(0)
    kmeans = KMeans(k=clusters, distanceMeasure="cosine", weightCol="size", seed=SEED)
    with in_fixed_order(vectors, count, ["role"]) as train_df:
        model = kmeans.fit(train_df)
    group = F.get(
        F.lit(_merge_similar_clusters(np.array(model.clusterCenters()))),
        F.col("prediction"),
    )
    return materialize(
        model.transform(vectors).select("role", "size", group.alias("group"))
    )


def _to_sparse_vector(slots: str) -> Column:
    """Convert a bucket-to-weight map to a sparse vector. Roles use few buckets, so this saves k-means time and memory."""
    return F.udf(
        lambda weights: SparseVector(NUM_FEATURES, weights), VectorUDT(), useArrow=False
    )(slots)


def _merge_similar_clusters(centroids: np.ndarray) -> list[int]:
    """Return each cluster's group ID after average-linkage merging, stopping below `THEME_MERGE_THRESHOLD`."""
    similarities = centroids @ centroids.T
    groups = [[cluster] for cluster in range(len(centroids))]
    while len(groups) > 1:
        left, right = max(
            combinations(groups, 2), key=lambda pair: similarities[np.ix_(*pair)].mean()
        )
        if similarities[np.ix_(left, right)].mean() < THEME_MERGE_THRESHOLD:
            break
        groups.remove(right)
        left.extend(right)
    cluster_to_group = {
        cluster: group_id for group_id, group in enumerate(groups) for cluster in group
    }
    return [cluster_to_group[cluster] for cluster in range(len(centroids))]


def _reassign_outlier_roles(
    clustered_roles: DataFrame, role_profiles: DataFrame
) -> DataFrame:
    """Move outlier roles to new groups, since k-means assigns every role to a cluster however poor the fit.

    Fit is scored against the centroid of a group's core roles, which are those containing its top-weighted word.
    Each outlier is regrouped under whichever of its words scores highest across all outliers, with no limit on the
    number of new groups.
    """
    words = materialize(
        l2_normalize(role_profiles, "role").join(clustered_roles, "role")
    )
    total_weight = F.expr("round(sum(size * role_weight), 6) AS weight")
    group_top_words = keep_first(
        words.groupBy("group", "word").agg(total_weight),
        ["group"],
        [F.desc("weight"), "word"],
    )
    core_roles = words.join(group_top_words, ["group", "word"], "left_semi").select(
        "role"
    )
    centroids = materialize(
        words.join(core_roles, "role").groupBy("group", "word").agg(total_weight)
    )
    outliers = (
        join_null_safe(
            words, l2_normalize(centroids, "group"), ["group", "word"], "left"
        )
        .groupBy("role")
        .agg(F.expr("round(sum(role_weight * coalesce(group_weight, 0)), 6) AS fit"))
        .filter(F.col("fit") < MIN_FIT_SCORE)
    )
    words = materialize(words.join(outliers, "role", "left_semi"))
    weighted_words = join_null_safe(
        words, words.groupBy("word").agg(total_weight), ["word"]
    )
    outlier_top_words = keep_first(
        weighted_words,
        ["role"],
        [F.expr("round(role_weight * weight, 6)").desc(), "word"],
    )
    group = F.expr(
        "coalesce(concat('word ', word), concat('cluster ', group)) AS group"
    )
    return clustered_roles.join(
        outlier_top_words.select("role", "word"), "role", "left"
    ).select("role", "size", group)


def _assign_rare_roles(
    clustered_roles: DataFrame,
    role_profiles: DataFrame,
    counts: DataFrame,
    baseline_rates: DataFrame,
    generic_words: DataFrame,
) -> DataFrame:
    """Assign each role with a missing or insignificant profile to the `group` whose distinctive words fit it best.

    Rare roles that happen to emphasize one skill of a theme can form a spurious cluster. Dominant groups (those with
    the highest count of one of their significant words) therefore take priority and keep their roles. A role that
    fits no group keeps its current assignment, if any.
    """
    group_counts = (
        counts.join(clustered_roles.drop("size"), "role")
        .groupBy("group", "word")
        .agg(F.sum("postings").alias("postings"))
    )
    group_counts = materialize(group_counts)
    group_profiles = materialize(
        find_distinctive_words(group_counts, "group", baseline_rates)
    )
    top_group_by_word = keep_first(
        group_counts, ["word"], [F.desc("postings"), "group"]
    )
    dominant_groups = group_profiles.filter(_is_significant()).join(
        top_group_by_word, ["group", "word"], "left_semi"
    )
    dominant_groups = materialize(
        dominant_groups.select("group", F.lit(True).alias("leads")).distinct()
    )
    fixed_roles = clustered_roles.join(dominant_groups, "group").select("role")
    fixed_roles = fixed_roles.union(
        role_profiles.filter(_is_significant()).select("role")
    )

    role_sizes = counts.filter("word IS NULL").selectExpr("role", "postings AS size")
    fit_scores = (
        counts.join(fixed_roles, "role", "left_anti")
        .join(
            l2_normalize(group_profiles, "group").join(
                generic_words, "word", "left_anti"
            ),
            "word",
        )
        .groupBy("role", "group")
        .agg(F.expr("round(sum(postings * group_weight), 6) AS fit"))
        .join(role_sizes, "role")
        .filter(F.expr("fit / size") >= MIN_FIT_SCORE)
        .join(dominant_groups, "group", "left")
    )
    candidates = fit_scores.unionByName(
        clustered_roles, allowMissingColumns=True
    ).fillna({"leads": False, "fit": 0})
    assignments = keep_first(
        candidates, ["role"], [F.desc("leads"), F.desc("fit"), "group"]
    )
    assignments = materialize(assignments.select(*clustered_roles.columns))
    # Drop groups that no longer contain any role with a profile.
    return assignments.join(
        assignments.join(clustered_roles, "role", "left_semi")
        .select("group")
        .distinct(),
        "group",
    )


def _assign_theme_ids(grouped_roles: DataFrame) -> DataFrame:
    """Assign each role a `theme` ID by ranking groups by descending size, with no minimum size.

    The unpartitioned window processes only one row per group.
    """
    themes = grouped_roles.groupBy("group").agg(F.sum("size").alias("postings"))
    themes = themes.withColumn(
        "theme", F.row_number().over(Window.orderBy(F.desc("postings"), "group"))
    )
    return grouped_roles.join(themes, "group").select("role", "theme")


def _find_closest_domain(
    theme_profiles: DataFrame, domain_profiles: DataFrame
) -> DataFrame:
    """Return each theme's closest domain by the cosine similarity of their profiles."""
    similarities = (
        l2_normalize(theme_profiles, "theme")
        .join(l2_normalize(domain_profiles, "capability_domain"), "word")
        .groupBy("theme", F.col("capability_domain").alias("closest_domain"))
        .agg(
            F.expr(
                "round(sum(theme_weight * capability_domain_weight), 4) AS similarity"
            )
        )
    )
    return keep_first(similarities, ["theme"], [F.desc("similarity"), "closest_domain"])


def _extract_title_keywords(roles: DataFrame) -> DataFrame:
    words = roles.withColumn("word", F.explode(F.split("role", " ")))
    theme_counts = words.groupBy("theme", "word").agg(
        F.sum("postings").alias("postings")
    )
    return theme_counts.withColumn(
        "precision", share_of_group("postings", "word")
    ).filter(F.col("precision") >= MIN_KEYWORD_PRECISION)


def _concat_top_values(
    rows: DataFrame, value_col: str, score_col: str, output_col: str
) -> DataFrame:
    """Concatenate each theme's top values into a comma-separated string, ordered by descending score."""
    top_values = top_per_group(
        rows, ["theme"], [F.desc(score_col), value_col], NUM_TOP_WORDS, "place"
    )
    sorted_values = F.sort_array(F.collect_list(F.struct("place", value_col)))[
        value_col
    ]
    return top_values.groupBy("theme").agg(
        F.array_join(sorted_values, ", ").alias(output_col)
    )

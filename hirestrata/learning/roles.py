"""Build a catalogue of canonical roles from the job title variants that multiple companies share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestrata.functions.roles import build_role_key, split_title_parts
from hirestrata.functions.text import normalize_company_name
from hirestrata.learning.profiles import (
    l2_normalize,
    find_distinctive_words,
    compute_baseline_rates,
    compute_document_frequencies,
)
from hirestrata.operators.dedup import keep_first
from hirestrata.operators.joins import join_null_safe
from hirestrata.operators.ranking import most_frequent, top_per_group
from hirestrata.scratch import materialize

# Minimum companies using a variant for it to be canonical. Team names and typos are specific to one company.
MIN_COMPANIES = 2
# If a title's first part (e.g. 'Manager') appears on its own less often than this, the second part is included.
MIN_STANDALONE_SHARE = 0.1
UNKNOWN_ROLE = "unknown"
# Expand a canonical role only if the long form has this many times its rows, so 'Java' does not become 'JavaScript'.
MIN_LONG_FORM_RATIO = 4
# Minimum description similarity, and margin over the runner-up, to match a foreign-language variant to a role.
MIN_TRANSLATION_SIMILARITY = 0.6
MIN_TRANSLATION_MARGIN = 0.2


def canonical_roles(bronze: DataFrame) -> DataFrame:
    """Return each distinct raw title with its `canonical_role`, `row_count` and match method (`matched_by`).

    * 'wording': has a canonical role's words once translated and stripped of level, team, remarks and codes;
    * 'abbreviation': matches after expanding an acronym or abbreviation, as in 'ML Engineer' or 'Product Mgr';
    * 'description': is in another language, and its descriptions are similar to exactly one canonical role's;
    * 'contains': its words are a superset of a canonical role's words;
    * 'unlisted': matches no canonical role and keeps its own words, or is 'unknown' if it has none or is a
      placeholder such as 'TBD'.
    """
    company = normalize_company_name("company_name_searched").alias("company")
    title_counts = materialize(
        bronze.filter("job_title IS NOT NULL").groupBy("job_title", company).count()
    )
    titles = materialize(
        _with_role_variant(
            title_counts.groupBy("job_title").agg(F.sum("count").alias("row_count"))
        )
    )
    variants = materialize(
        _aggregate_variants(join_null_safe(title_counts, titles, ["job_title"]))
    )
    variants = materialize(_drop_placeholders(variants))
    is_canonical = F.col("companies") >= MIN_COMPANIES
    catalogue = materialize(_expand_acronyms(variants.filter(is_canonical)))
    candidates = (
        _match_abbreviations(variants, catalogue),
        _match_translations(
            variants,
            catalogue,
            join_null_safe(bronze, titles.select("job_title", "key"), ["job_title"]),
        ),
        catalogue,
        _match_rare_variants(variants.filter(~is_canonical), catalogue),
    )
    ranked = (
        df.selectExpr("key", "role", "matched_by", f"{rank} AS place")
        for rank, df in enumerate(candidates)
    )
    roles = keep_first(reduce(DataFrame.union, ranked), ["key"], ["place"])
    return join_null_safe(titles, roles, ["key"], "left").select(
        "job_title",
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("canonical_role"),
        F.coalesce("matched_by", F.lit("unlisted")).alias("matched_by"),
        "row_count",
    )


def _with_role_variant(titles: DataFrame) -> DataFrame:
    """Add each title's role variant (`wording`) and join key (`key`).

    Later title parts are treated as team names and ignored, unless the first part is incomplete without the second.
    """
    split_titles = materialize(
        titles.withColumn("parts", split_title_parts("job_title"))
    )
    split_titles = split_titles.withColumn("head", build_role_key(F.get("parts", 0)))
    standalone_share = F.expr("sum(if(size(parts) = 1, row_count, 0)) + 0.5") / (
        F.sum("row_count") + 1
    )
    incomplete_heads = (
        split_titles.groupBy("head")
        .agg((standalone_share < MIN_STANDALONE_SHARE).alias("incomplete"))
        .filter("incomplete")
    )
    words = F.flatten(F.slice("parts", 1, F.when(F.col("incomplete"), 2).otherwise(1)))
    return join_null_safe(split_titles, incomplete_heads, ["head"], "left").select(
        "job_title",
        "row_count",
        F.array_join(words, " ").alias("wording"),
        build_role_key(words).alias("key"),
    )


def _aggregate_variants(title_counts: DataFrame) -> DataFrame:
    """Return each key with its most frequent word order as `role`, plus its row and company counts.

    A key is `foreign` if most of its rows have non-ASCII letters before the first comma or opening parenthesis.
    """
    non_empty = title_counts.filter("key <> ''")
    variant_counts = non_empty.groupBy("key", "wording").agg(
        F.sum("count").alias("rows")
    )
    role_names = variant_counts.groupBy("key").agg(
        most_frequent("wording", "rows").alias("role"), F.sum("rows").alias("rows")
    )
    is_foreign = F.expr(
        r"sum(if(job_title RLIKE '^[^,(]*[\\p{L}&&[^a-zA-Z]]', count, -count)) > 0 AS foreign"
    )
    return role_names.join(
        non_empty.groupBy("key").agg(
            F.count_distinct("company").alias("companies"), is_foreign
        ),
        "key",
    )


def _drop_placeholders(variants: DataFrame) -> DataFrame:
    """Drop variants of up to three characters that appear in no multi-word variant.

    For example, 'TBD' is dropped, but 'QA' is kept because it appears in 'QA Engineer'.
    """
    known_words = (
        variants.filter("key LIKE '% %'")
        .select(F.explode(F.split("key", " ")).alias("key"))
        .distinct()
    )
    placeholders = variants.filter("key RLIKE '^[a-z0-9]{1,3}$'").join(
        known_words, "key", "left_anti"
    )
    return variants.join(placeholders.select("key"), "key", "left_anti")


def _match_abbreviations(variants: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match variants that differ from a canonical role by one word that is truncated or has its vowels removed."""

    def explode_with_context(df: DataFrame) -> DataFrame:
        words = df.filter("key LIKE '% %'").withColumn(
            "word", F.explode(F.split("key", " "))
        )
        return words.withColumn(
            "frame",
            F.expr(
                "concat_ws(' ', left(word, 1), array_remove(split(key, ' '), word))"
            ),
        )

    short_forms = explode_with_context(variants.drop("role")).filter(
        "word RLIKE '^[a-z]{2,5}$'"
    )
    long_forms = explode_with_context(catalogue).selectExpr(
        "frame", "role", "word AS long_form", "rows AS long_rows"
    )
    matches_without_vowels = "word NOT RLIKE '.[aeiou]' AND long_form LIKE regexp_replace(word, '(.)', '$1%')"
    matches = short_forms.join(long_forms, "frame").filter(
        f"""length(long_form) >= length(word) + 3 AND (startswith(long_form, word) OR {matches_without_vowels})
        AND (companies < {MIN_COMPANIES} OR long_rows >= {MIN_LONG_FORM_RATIO} * rows)"""
    )
    expanded = matches.groupBy("key").agg(
        most_frequent("role", "long_rows").alias("role")
    )
    return expanded.withColumn("matched_by", F.lit("abbreviation"))


def _match_translations(
    variants: DataFrame, catalogue: DataFrame, postings: DataFrame
) -> DataFrame:
    """Match foreign-language variants to roles by description similarity, keeping only unambiguous matches.

    Descriptions are not read if there are no foreign-language variants.
    """
    foreign_keys = variants.filter("foreign").select("key")
    if foreign_keys.isEmpty():
        return catalogue.limit(0)
    counts = materialize(compute_document_frequencies(postings, "key"))
    baseline_rates = materialize(compute_baseline_rates(counts))
    english_counts = counts.join(
        catalogue.join(foreign_keys, "key", "left_anti"), "key"
    )
    similarities = (
        l2_normalize(
            find_distinctive_words(
                counts.join(foreign_keys, "key"), "key", baseline_rates
            ),
            "key",
        )
        .join(
            l2_normalize(
                find_distinctive_words(english_counts, "role", baseline_rates), "role"
            ),
            "word",
        )
        .groupBy("key", "role")
        .agg(F.expr("round(sum(key_weight * role_weight), 6) AS similarity"))
    )
    top_two = top_per_group(
        similarities, ["key"], [F.desc("similarity"), "role"], 2, "place"
    ).groupBy("key")
    margin = F.expr("sum(if(place = 1, similarity, -similarity))")
    is_confident = (F.max("similarity") >= MIN_TRANSLATION_SIMILARITY) & (
        margin >= MIN_TRANSLATION_MARGIN
    )
    matches = top_two.agg(F.when(is_confident, F.min_by("role", "place")).alias("role"))
    return matches.dropna().withColumn("matched_by", F.lit("description"))


def _expand_acronyms(canonical_variants: DataFrame) -> DataFrame:
    """Map each role containing a two- or three-letter acronym to its most frequent long form."""
    acronym_expr = (
        "array_join(transform(slice(words, start, span), word -> left(word, 1)), '')"
    )
    short_form_expr = f"concat(slice(words, 1, start - 1), array({acronym_expr}), slice(words, start + span, size(words)))"
    short_forms = (
        canonical_variants.withColumn("words", F.split("role", " "))
        .withColumn("span", F.explode(F.lit([2, 3])))
        .filter("span <= size(words)")
        .withColumn("start", F.expr("explode(sequence(1, size(words) - span + 1))"))
        .groupBy(build_role_key(F.expr(short_form_expr)).alias("key"))
        .agg(most_frequent("role", "rows").alias("long_form"))
    )
    return canonical_variants.join(short_forms, "key", "left").selectExpr(
        "key",
        "rows",
        "coalesce(long_form, role) AS role",
        "if(long_form IS NULL, 'wording', 'abbreviation') AS matched_by",
    )


def _match_rare_variants(rare_variants: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each rare variant to the longest canonical role it contains.

    Each role's rarest word is its blocking key, so common words such as 'engineer' do not cause join fan-out.
    """
    role_words = catalogue.selectExpr(
        "role", "rows", "split(key, ' ') AS needs"
    ).withColumn("word", F.explode("needs"))
    role_word_counts = join_null_safe(
        role_words, role_words.groupBy("word").count(), ["word"]
    )
    blocking_keys = keep_first(role_word_counts, ["needs"], ["count", "word"])
    matches = (
        rare_variants.select("key", F.explode(F.split("key", " ")).alias("word"))
        .join(blocking_keys, "word")
        .filter("size(array_except(needs, split(key, ' '))) = 0")
    )
    best_matches = keep_first(
        matches, ["key"], [-F.array_size("needs"), F.desc("rows"), "role"]
    )
    return rare_variants.join(
        best_matches.select("key", F.col("role").alias("standard")), "key", "left"
    ).selectExpr(
        "key",
        "coalesce(standard, role) AS role",
        "if(standard IS NULL, 'unlisted', 'contains') AS matched_by",
    )

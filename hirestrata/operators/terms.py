"""Dictionary-based term matching and tagging for text columns."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from hirestrata.functions.text import WORD_CHARACTERS
from hirestrata.operators.joins import join_null_safe, keys_fit_broadcast

MAX_COMPILED_TERMS = 1000
_PREFIX_LENGTH = 4

# Lower-case ASCII comes first in these character classes only because it is the fastest to test.
_WORD_CHARACTER = f"[a-z{WORD_CHARACTERS}]"
_NON_WORD_CHARACTER = f"[^a-z{WORD_CHARACTERS}]"


def with_term_tags(
    df: DataFrame,
    text_col: str,
    terms: DataFrame,
    tags_col: str,
    max_compiled_terms: int = MAX_COMPILED_TERMS,
) -> DataFrame:
    """Add `tags_col` with the sorted, distinct tags of all terms that occur in `text_col`.

    `terms` has the columns `term` (literal text), `whole_word` and `tag`. A whole-word term only matches when
    there is no letter or digit directly before or after it. Matches may overlap. Empty terms and null texts never
    match.

    Up to `max_compiled_terms` terms are compiled into a regex, which requires no shuffle. Longer lists are joined
    with the texts instead, with the same result.
    """
    terms = terms.select("term", "whole_word", "tag").filter(F.col("term") != "")
    tags_type = ArrayType(terms.schema["tag"].dataType)
    first_terms = terms.take(max_compiled_terms + 1)
    if len(first_terms) <= max_compiled_terms:
        tagged = df.withColumn(
            tags_col, _match_tags_by_regex(F.col(text_col), first_terms, tags_type)
        )
    else:
        tagged = _match_tags_by_join(df, text_col, terms, tags_col)
    return tagged.withColumn(tags_col, F.coalesce(F.sort_array(tags_col), F.array()))


def _match_tags_by_regex(
    text: Column, terms: list[Row], tags_type: ArrayType
) -> Column:
    tag_arrays = [F.array().cast(tags_type)]
    for whole_word in (True, False):
        tags_by_term = _tags_by_longest_match(
            (term for term in terms if term.whole_word == whole_word), whole_word
        )
        if tags_by_term:
            lookup = F.from_json(
                F.lit(json.dumps(tags_by_term)), MapType(StringType(), tags_type)
            )
            tag_arrays.append(
                _looked_up(_longest_matches(text, tags_by_term, whole_word), lookup)
            )
    return F.array_distinct(F.concat(*tag_arrays))


def _looked_up(matches: Column, lookup: Column) -> Column:
    return F.flatten(F.transform(matches, lambda match: lookup[match]))


def _longest_matches(text: Column, terms: Iterable[str], whole_word: bool) -> Column:
    """Return the longest term at each position in the text. A zero-width lookahead allows overlapping matches."""
    suffixes_by_char = defaultdict(list)
    for term in sorted(terms, key=len, reverse=True):
        suffixes_by_char[_escape_regex(term[0])].append(_escape_regex(term[1:]))
    term_pattern = "|".join(
        f"{char}(?:{'|'.join(suffixes)})" for char, suffixes in suffixes_by_char.items()
    )
    if not whole_word:
        return F.regexp_extract_all(text, F.lit(f"(?=({term_pattern}))"), 1)
    whole_word_pattern = (
        f"{_NON_WORD_CHARACTER}(?=({term_pattern})(?!{_WORD_CHARACTER}))"
    )
    return F.regexp_extract_all(
        F.concat(F.lit(" "), text), F.lit(whole_word_pattern), 1
    )


def _tags_by_longest_match(terms: Iterable[Row], whole_word: bool) -> dict[str, list]:
    """Map each term to its own tags plus those of any prefix terms that match wherever it does."""
    tags_by_term = defaultdict(list)
    for term in terms:
        tags_by_term[term.term].append(term.asDict(recursive=True)["tag"])

    def is_match_boundary(next_char: str) -> bool:
        return not whole_word or not (next_char.isalpha() or next_char.isdecimal())

    return {
        term: [
            tag
            for end in range(1, len(term) + 1)
            if is_match_boundary(term[end : end + 1])
            for tag in tags_by_term.get(term[:end], ())
        ]
        for term in tags_by_term
    }


def _escape_regex(literal: str) -> str:
    return "".join(
        char if char.isascii() and char.isalnum() else f"\\x{{{ord(char):x}}}"
        for char in literal
    )


def _match_tags_by_join(
    df: DataFrame, text_col: str, terms: DataFrame, tags_col: str
) -> DataFrame:
    """Match terms by joining the candidate start positions in each distinct text to the terms on their prefix.

    If the term list is small enough, it is broadcast and only the matches are shuffled.
    """
    terms = terms.withColumn("head", F.substring("term", 1, _PREFIX_LENGTH))
    max_length, prefix_lengths, all_whole_word = terms.agg(
        F.max(F.length("term")),
        F.collect_set(F.length("head")),
        F.bool_and("whole_word"),
    ).first()
    serialized_terms = terms.select(F.to_json(F.struct("*")).alias("entry"))
    terms = terms.hint(
        "broadcast" if keys_fit_broadcast(serialized_terms, "entry") else "shuffle_hash"
    )

    keyed = df.withColumn("_text_key", F.sha2(text_col, 256))
    texts = (
        keyed.filter(F.col(text_col) != "")
        .select("_text_key", F.concat(F.lit(" "), text_col).alias("padded"))
        .distinct()
    )
    # Each candidate holds the preceding character, then enough text for the longest term and one more character.
    pattern = f"(?s)(?=({_NON_WORD_CHARACTER if all_whole_word else '.'}.{{1,{max_length + 1}}}))."
    candidates = texts.select(
        "_text_key",
        F.explode(F.regexp_extract_all("padded", F.lit(pattern), 1)).alias("place"),
    )
    prefixes = F.array(*(F.substring("place", 2, length) for length in prefix_lengths))
    adjacent_chars = F.concat(
        F.substring("place", 1, 1), F.substring("place", F.length("term") + 2, 1)
    )
    matched_tags = (
        candidates.withColumn("head", F.explode(prefixes))
        .join(terms, "head")
        .filter(F.substring("place", 2, F.length("term")) == F.col("term"))
        .filter(~(F.col("whole_word") & adjacent_chars.rlike(_WORD_CHARACTER)))
        .groupBy("_text_key")
        .agg(F.collect_set("tag").alias(tags_col))
    )
    return join_null_safe(keyed, matched_tags, ["_text_key"], "left").drop("_text_key")

"""Test scalar column functions against manually verified cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from hirestrata.functions.roles import build_role_key, split_title_parts
from hirestrata.functions.text import (
    extract_city,
    mentions_remote,
    normalize_company_name,
    extract_words,
)
from hirestrata.functions.times import (
    from_month_index,
    to_month_index,
    month_range,
    parse_iso_time,
    format_quarter,
    shift_month,
    format_year_month,
)
from hirestrata.functions.titles import (
    classify_capability,
    first_matching_label,
    has_usable_title,
    classify_seniority,
)
from hirestrata.functions.values import (
    nullify_nan,
    parse_number,
    stated_pay,
    yearly_pay,
)
from tests.compare import assert_same_rows
from tests.rows import parse_timestamp, make_df

NAN, INFINITY = float("nan"), float("inf")


def assert_cases(spark, schema, cases, *exprs):
    """Assert that `exprs` match each case, given as input values followed by one expected value per expression."""
    input_df = make_df(spark, [case[: -len(exprs)] for case in cases], schema)
    assert_same_rows(input_df.select("*", *exprs), cases)


def test_title_classification_uses_first_rule_with_substring_match(spark):
    cases = [
        ("director, data", "Executive", "data_ai"),
        ("head of cloud", "Director", "cloud_infra"),
        ("associate developer", "Junior", "security"),
        ("associate vice president", "Executive", "security"),
        ("staff nurse", "Senior", "other"),
        ("doctor", "Executive", "other"),
        ("maintenance technician", "Mid", "data_ai"),
        ("retail sales", "Mid", "data_ai"),
        ("network security", "Mid", "security"),
        ("network planner", "Mid", "networking"),
        ("sr. developer", "Senior", "engineering"),
        ("sr developer", "Mid", "engineering"),
        ("platform engineer", "Mid", "cloud_infra"),
        ("ui designer", "Mid", "other"),
        ("it analyst", "Mid", "other"),
        ("solutions architect", "Mid", "gtm"),
        ("engineering manager", "Manager", "gtm"),
        ("manager engineering", "Manager", "engineering"),
        ("technical support", "Mid", "engineering"),
        ("support specialist", "Mid", "support_services"),
        ("x" * 5000 + " lead qa", "Senior", "engineering"),
        (None, "Mid", "other"),
    ]
    assert_cases(
        spark,
        "title string",
        cases,
        classify_seniority("title"),
        classify_capability("title"),
    )


def test_custom_keywords_are_matched_literally(spark):
    rules = [("it's", ["o'clock", "a\\b"]), ("unreachable", []), ("dot", [".*"])]
    cases = [
        ("five o'clock", "it's"),
        ("a\\b", "it's"),
        ("a.*", "dot"),
        ("anything", "none"),
    ]
    assert_cases(
        spark, "title string", cases, first_matching_label("title", rules, "none")
    )


def test_title_length_check_counts_code_points_without_trimming(spark):
    cases = [
        (None, False),
        ("abc", False),
        ("😀😀😀", False),
        ("abcd", True),
        ("    ", True),
    ]
    assert_cases(spark, "job_title string", cases, has_usable_title())


def test_company_normalization_strips_one_trailing_legal_suffix(spark):
    cases = [
        ("Foo Inc.", "foo"),
        ("FOO  Corporation", "foo"),
        ("Foo\tLLC", "foo"),
        ("Foo, Inc", "foo,"),
        ("Foo Inc Ltd", "foo inc"),
        ("Foo Corp ", "foo corp"),
        ("Foo inc..", "foo inc.."),
        ("Foo Ltd\n", "foo\n"),
        ("Foo Ltd", "foo ltd"),
        ("Foo Co", "foo co"),
        ("Inc", "inc"),
        (None, None),
    ]
    assert_cases(spark, "name string", cases, normalize_company_name("name"))


def test_city_and_remote_flag(spark):
    cases = [
        ("Cook", " Dunfleet , East", "Dunfleet", False),
        ("Cook", "Dunfleet", "Dunfleet", False),
        ("Cook", ",East", "", False),
        ("Cook", "REMOTE, Norvessia", "REMOTE", True),
        ("Non-remote cook", None, None, True),
        ("Cook re", "mote", "mote", False),
        (None, None, None, False),
    ]
    assert_cases(
        spark,
        "title string, place string",
        cases,
        extract_city("place"),
        mentions_remote("title", "place"),
    )


def test_parses_iso_timestamps_to_utc_regardless_of_session_time_zone(spark):
    cases = [
        ("2026-02-01T10:20:30Z", parse_timestamp("2026-02-01 10:20:30"), "2026-02"),
        ("2026-03-31T23:30:00-05:00", parse_timestamp("2026-04-01 04:30"), "2026-04"),
        ("2026-03-01T00:10+0530", parse_timestamp("2026-02-28 18:40"), "2026-02"),
        (
            "2026-03-08T02:30:00.5",
            parse_timestamp("2026-03-08 02:30:00.500"),
            "2026-03",
        ),
        ("2026-03-01", parse_timestamp("2026-03-01"), "2026-03"),
        *(
            (text, None, None)
            for text in (
                None,
                "",
                "recently",
                "2026",
                "2026-02-30T10:00:00Z",
                "2026-03-01T25:00",
            )
        ),
        *(
            (f"2026-03-01T10:00:00{offset}", None, None)
            for offset in ("+99:00", "-18:30", "+01:75")
        ),
    ]
    assert_cases(
        spark,
        "text string",
        cases,
        parse_iso_time("text"),
        format_year_month(parse_iso_time("text")),
    )


def test_parses_iso_week_dates_and_ordinal_dates(spark):
    cases = [
        ("2026-W09-7T10:15:00Z", parse_timestamp("2026-03-01 10:15")),
        ("2026W097T1015+0100", parse_timestamp("2026-03-01 09:15")),
        ("2026-W01-1", parse_timestamp("2025-12-29")),
        ("2026-W53-7", parse_timestamp("2027-01-03")),
        ("2026-060T10:15", parse_timestamp("2026-03-01 10:15")),
        ("2024366", parse_timestamp("2024-12-31")),
        ("20260301T101500Z", parse_timestamp("2026-03-01 10:15")),
        *(
            (text, None)
            for text in (
                "2025-W53-1",
                "2026-W00-1",
                "2026-W09-8",
                "2026-W09",
                "2026-366",
                "2026-000",
            )
        ),
    ]
    assert_cases(spark, "text string", cases, parse_iso_time("text"))


def test_month_arithmetic(spark):
    cases = [
        ("2025-12", "2026-01", "2025-Q4"),
        ("2026-01", "2026-02", "2026-Q1"),
        ("2026-04", "2026-05", "2026-Q2"),
    ]
    assert_cases(
        spark,
        "month string",
        cases,
        from_month_index(to_month_index("month") + 1),
        format_quarter("month"),
    )
    assert shift_month("2026-01", -13) == "2024-12"
    assert month_range("2025-11", "2026-01") == ["2025-11", "2025-12", "2026-01"]


def test_only_exact_nan_becomes_null(spark):
    rows = [("nan", NAN), ("NaN", 0.0), (" nan", INFINITY), ("nano", None), ("", 1.0)]
    expected = [
        (None, None),
        (None, 0.0),
        (" nan", INFINITY),
        ("nano", None),
        ("", 1.0),
    ]
    assert_same_rows(
        nullify_nan(make_df(spark, rows, "text string, number double")), expected
    )


def test_parse_number_returns_null_for_non_numeric_text(spark):
    cases = [
        ("70000", 7e4),
        ("6.5E4", 6.5e4),
        ("-.5", -0.5),
        ("negotiable", None),
        ("NaN", None),
        ("5d", None),
    ]
    assert_cases(spark, "text string", cases, parse_number(F.col("text")))


def test_pay_requires_valid_salary_range(spark):
    invalid_ranges = [
        (6e4, 5e4),
        (0.0, 5e4),
        (None, 5e4),
        (5e4, NAN),
        (NAN, NAN),
        (5e4, INFINITY),
    ]
    cases = [
        (5e4, 7e4, 6e4, 6e4),
        (20.0, 30.0, 25.0, None),
        *((low, high, None, None) for low, high in invalid_ranges),
    ]
    assert_cases(
        spark, "salary_min double, salary_max double", cases, stated_pay(), yearly_pay()
    )


def test_extract_words_preserves_accents_and_non_latin_scripts(spark):
    cases = [
        ("sécurité/5g_分析 x²", ["sécurité", "5g", "分析", "x"]),
        (" - ", []),
        (None, None),
    ]
    assert_cases(spark, "text string", cases, extract_words("text"))


def test_split_title_parts_drops_seniority_annotations_and_job_codes(spark):
    cases = [
        (
            "Sr. Analyste de données, Billing (Remote) #R1234",
            [["data", "analyst"], ["billing"]],
            "analyst data",
        ),
        ("Data Analyst II", [["data", "analyst"]], "analyst data"),
        ("Senior", [], None),
    ]
    assert_cases(
        spark,
        "title string",
        cases,
        split_title_parts("title"),
        build_role_key(F.get(split_title_parts("title"), 0)),
    )

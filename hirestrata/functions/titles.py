"""Built-in keyword rules for classifying job titles.

Keywords match as substrings of the lowercased title, even inside a word, and the first matching rule wins.
As a result, 'Director' is Executive (contains 'cto') and 'Retail' is data_ai (contains 'ai'). Published historical
data depends on these labels; use `hirestrata.reports.rules` to evaluate rule changes before rolling them out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirestrata.functions.text import to_sql_literal

KeywordRules = Sequence[tuple[str, Sequence[str]]]

# Seniority levels and their keywords, in order of precedence.
SENIORITY_RULES: KeywordRules = (
    ("Executive", ("vp", "vice president", "chief", "cto", "cio")),
    ("Director", ("director", "head of")),
    ("Senior", ("senior", "sr.", "lead", "principal", "staff")),
    ("Junior", ("junior", "jr.", "associate", "entry")),
    ("Manager", ("manager",)),
)
DEFAULT_SENIORITY = "Mid"

# Capability domains and their keywords, in order of precedence.
CAPABILITY_RULES: KeywordRules = (
    (
        "data_ai",
        (
            "machine learning",
            "ml engineer",
            "ai",
            "deep learning",
            "etl",
            "analytics",
            "business intelligence",
            "data",
        ),
    ),
    (
        "cloud_infra",
        ("cloud", "devops", "site reliability", "sre", "infrastructure", "platform"),
    ),
    (
        "security",
        ("security", "cyber", "soc", "threat", "vulnerability", "iam", "pentests"),
    ),
    (
        "networking",
        ("network", "telecom", "5g", "csp", "routing", "switching", "communications"),
    ),
    (
        "gtm",
        (
            "sales",
            "solutions architect",
            "account",
            "product owner",
            " manager",
            "business development",
            "ventes",
        ),
    ),
    (
        "engineering",
        (
            "engineer",
            "developer",
            "software",
            "programmer",
            "architect",
            "qa",
            "test",
            "backend",
            "frontend",
            "technical",
            "implementation",
            "deployment",
            "migration",
        ),
    ),
    (
        "support_services",
        ("support", "service delivery", "field service", "technician"),
    ),
)
DEFAULT_CAPABILITY = "other"

# The capability domains that count as tech hiring.
TECH_DOMAINS = ("engineering", "data_ai", "cloud_infra", "security", "networking")

MAX_JUNK_TITLE_LENGTH = 3


def first_matching_label(col_name: str, rules: KeywordRules, default: str) -> Column:
    """Return the label of the first rule with a keyword match in `col_name`, or `default` if none matches.

    Substring matching operates on Spark's UTF-8 bytes and is about four times as fast as a regular expression. The
    CASE expression is built as SQL because building it with the Column API takes hundreds of calls into the JVM.
    """
    if not rules:
        return F.lit(default)
    branches = []
    for label, keywords in rules:
        condition = " OR ".join(
            f"contains(`{col_name}`, {to_sql_literal(keyword)})" for keyword in keywords
        )
        branches.append(f"WHEN {condition or 'false'} THEN {to_sql_literal(label)}")
    return F.expr(f"CASE {' '.join(branches)} ELSE {to_sql_literal(default)} END")


def classify_seniority(title_col: str) -> Column:
    """Classify the title in `title_col` by seniority level. The title must already be lowercased."""
    return first_matching_label(title_col, SENIORITY_RULES, DEFAULT_SENIORITY)


def classify_capability(title_col: str) -> Column:
    """Classify the title in `title_col` by capability domain. The title must already be lowercased."""
    return first_matching_label(title_col, CAPABILITY_RULES, DEFAULT_CAPABILITY)


def has_usable_title() -> Column:
    """Check whether `job_title` is non-null and longer than `MAX_JUNK_TITLE_LENGTH`. Never returns null."""
    return F.coalesce(F.length("job_title") > MAX_JUNK_TITLE_LENGTH, F.lit(False))


def is_tech() -> Column:
    """Check whether `capability_domain` is one of `TECH_DOMAINS`."""
    return F.col("capability_domain").isin(*TECH_DOMAINS)

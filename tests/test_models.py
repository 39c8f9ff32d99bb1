"""Tests that evaluate the models on holdout data and synthetic postings with a known structure."""

from __future__ import annotations

import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from hirestrata.learning import (
    forecast,
    queries,
    roles,
    salary,
    segments,
    themes,
    titles,
)
from hirestrata.learning.queries import HOLDOUT_START_DATE
from hirestrata.plans import silver
from hirestrata.plans.trials import gold_rows, derive_silver
from hirestrata.schemas import TITLE_LABELS_SCHEMA
from hirestrata.scratch import materialize
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.rows import parse_timestamp, make_df, make_posting, postings


@pytest.fixture(scope="module")
def gold(spark, sample_dir):
    return materialize(gold_rows(spark, sample_dir))


@pytest.mark.parametrize(
    ("query", "label"),
    [
        (queries.learn_capability, "capability_label"),
        (queries.learn_seniority, "seniority_label"),
    ],
)
def test_title_classifier_meets_holdout_accuracy_threshold(
    spark, sample_dir, query, label
):
    predictions = {
        title: prediction for title, prediction, _ in query(spark, sample_dir).collect()
    }
    holdout_rows = fetch_sql_rows(
        sample_dir,
        f"SELECT job_title, {label} FROM title_labels WHERE labelled_at >= '2026-01-01'",
    )
    assert (
        np.mean(
            [
                predictions[title] == true_label
                for title, true_label in holdout_rows
                if None not in (title, true_label)
            ]
        )
        >= 0.85
    )


def predict_labels(spark, job_titles, *examples):
    """Train on (title, label, label date) examples and return the seniority predictions for `job_titles`."""
    rows = [
        {
            "job_title": title,
            "seniority_label": label,
            "labelled_at": parse_timestamp(day),
        }
        for title, label, day in examples
    ]
    bronze_df = postings(spark, *(make_posting("1", title) for title in job_titles))
    predictions_df = titles.label_titles(
        bronze_df,
        make_df(spark, rows, TITLE_LABELS_SCHEMA),
        "seniority_label",
        HOLDOUT_START_DATE,
    )
    return {
        title: tuple(prediction)
        for title, *prediction in predictions_df.collect()
        if title in job_titles
    }


def test_title_classifier_ignores_case_row_order_and_holdout_labels(spark):
    examples = [
        ("Senior Cook", "Senior", "2025-01-01"),
        ("Cook", "Mid", "2025-01-01"),
        (None, "Mid", "2025-01-01"),
    ] * 3
    job_titles = ["senior baker", "SENIOR BAKER", "", "😀", "never seen"]
    predictions = predict_labels(spark, job_titles, *examples)
    assert (
        predictions["senior baker"] == predictions["SENIOR BAKER"]
        and predictions["senior baker"][0] == "Senior"
    )
    assert all(
        predictions[title][0] in ("Senior", "Mid") and 0.5 <= predictions[title][1] <= 1
        for title in job_titles
    )
    assert (
        predict_labels(
            spark,
            job_titles,
            *[("senior baker", "Junior", HOLDOUT_START_DATE)] * 9,
            *reversed(examples),
        )
        == predictions
    )


def test_title_classifier_handles_single_class_or_no_labels(spark):
    assert predict_labels(spark, ["Baker"], ("Cook", "Mid", "2025-01-01")) == {
        "Baker": ("Mid", 1.0)
    }
    assert predict_labels(spark, ["Baker"], ("Cook", None, "2025-01-01")) == {
        "Baker": (None, None)
    }


def test_salary_model_beats_median_baseline(spark, sample_dir):
    created_by_id = dict(
        fetch_sql_rows(sample_dir, "SELECT job_id, created FROM ({{silver_build}})")
    )
    rows = queries.learn_salary(spark, sample_dir).collect()
    assert Counter(row.job_id for row in rows) == Counter(created_by_id.keys())
    labelled_rows = [
        row for row in rows if row.stated_pay and created_by_id[row.job_id]
    ]
    train_median = np.median(
        [
            row.stated_pay
            for row in labelled_rows
            if created_by_id[row.job_id] < parse_timestamp(HOLDOUT_START_DATE)
        ]
    )
    actual, predicted = np.array(
        [
            row[1:]
            for row in labelled_rows
            if created_by_id[row.job_id] >= parse_timestamp(HOLDOUT_START_DATE)
        ]
    ).T
    assert np.median(abs(predicted - actual)) <= 0.6 * np.median(
        abs(train_median - actual)
    )


def test_holdout_salaries_do_not_leak_into_estimates(spark, odd_dir):
    original_df = derive_silver(spark, odd_dir)
    perturbed_df = original_df.withColumn(
        "salary_max", F.expr("salary_max * if(year < 2026, 1, 3)")
    ).repartition(3)
    estimates = [
        salary.estimate_pay(df, HOLDOUT_START_DATE).drop("stated_pay").collect()
        for df in (original_df, perturbed_df)
    ]
    assert_same_rows(*estimates)
    assert all(0 < row.estimated_pay < float("inf") for row in estimates[0])


def test_forecast_beats_naive_baseline_without_lookahead(gold):
    totals = Counter(
        {
            (row.company_clean, row.year_month): row.total_tech_jobs
            for row in gold.collect()
        }
    )
    rows = forecast.forecast_hiring(gold, "2025-11").collect()
    assert len(rows) == 3 * len(
        {company for company, month in totals if month and month <= "2025-11"}
    )
    assert all(
        row.actual_jobs == totals[row[:2]] and row.forecast_jobs >= 0 for row in rows
    )
    total_abs_error = sum(abs(row.forecast_jobs - row.actual_jobs) for row in rows)
    assert total_abs_error <= 0.95 * sum(
        abs(totals[row.company_clean, "2025-11"] - row.actual_jobs) for row in rows
    )

    no_lookahead_df = forecast.forecast_hiring(
        gold.filter("year_month <= '2025-11'"), "2025-11"
    )
    assert_same_rows(
        no_lookahead_df.drop("actual_jobs"),
        [(*row[:2], row.forecast_jobs) for row in rows],
    )


def test_segments_are_compact_and_deterministic(gold):
    rows = segments.segment_companies(gold).collect()
    features = np.array([row.mix for row in rows])
    labels = np.array([row.segment for row in rows])
    centroids = np.array(
        [
            features[labels == segment_id].mean(axis=0)
            for segment_id in range(segments.NUM_SEGMENTS)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert_same_rows(segments.segment_companies(gold.repartition(5)), rows)


def test_themes_distinguish_rule_gaps_from_new_domains(spark):
    rng = random.Random(4)
    vocabularies = {
        (
            "Security Analyst",
            "Forensics Examiner",
            "Incident Responder",
        ): "malware intrusion firewall audit",
        (
            "Nurse",
            "Senior Midwife",
            "Paramedic (nights)",
        ): "patients clinic triage wound",
        ("Cloud Engineer",): "containers clusters uptime scaling",
    }
    jobs = [
        (title, "We offer good coffee. " + " ".join(rng.sample(words.split(), 3)))
        for job_titles, words in vocabularies.items()
        for title in job_titles * 40
    ] + [("????", None), ("Juggler", "")]
    rows = [
        make_posting(str(i), title, description=text)
        for i, (title, text) in enumerate(jobs)
    ]
    other_theme, care_theme, security_theme = themes.discover_themes(
        silver.transform_to_silver(postings(spark, *rows))
    ).collect()
    assert (other_theme.proposed_domain, other_theme.is_new, other_theme.postings) == (
        "other",
        False,
        2,
    )
    assert (care_theme.is_new, care_theme.postings, care_theme.keywords) == (
        True,
        120,
        "midwife, nurse, paramedic",
    )
    assert set(care_theme.description_terms.split(", ")) == {
        "patients",
        "clinic",
        "triage",
        "wound",
    }
    assert (
        security_theme.proposed_domain,
        security_theme.is_new,
        security_theme.postings,
    ) == ("security", False, 80)


def test_titles_map_to_canonical_roles(spark):
    common_titles = {
        "Machine Learning Engineer": ("machine learning engineer", "wording"),
        "ML Engineer": ("machine learning engineer", "abbreviation"),
        "Data Analyst": ("data analyst", "wording"),
    }
    rare_titles = {
        "Sr. Data Analyst, Billing (Remote) #R12345": ("data analyst", "wording"),
        "ANALYSTE DE DONNÉES": ("data analyst", "wording"),
        "Bilingual Data Analyst": ("data analyst", "contains"),
        "Juggler": ("juggler", "unlisted"),
        "---": ("unknown", "unlisted"),
        "": ("unknown", "unlisted"),
    }
    rows = [
        make_posting("1", title, searched=company)
        for title in common_titles
        for company in ("A", "B")
    ]
    rows += [make_posting("2", title) for title in [*rare_titles, None]]
    expected = [
        (title, *role, 1 + (title in common_titles))
        for title, role in (common_titles | rare_titles).items()
    ]
    assert_same_rows(roles.canonical_roles(postings(spark, *rows)), expected)


def test_abbreviations_and_translations_are_learnt_without_merging_distinct_roles(
    spark,
):
    descriptions = {
        "Nurse": "patients clinic triage",
        "Infirmière": "patients clinic triage",
        "Software Developer": "commits reviews releases",
        "Software Engineer": "commits reviews releases",
        "Product Manager": "roadmaps interviews launches",
        **dict.fromkeys(
            [
                "C++ Developer",
                "C# Developer",
                "Sales Associate",
                "Sales Lead",
                "TBD",
                "N/A",
            ]
        ),
        **dict.fromkeys(["Technicienne réseau", "QA", "QA Engineer"]),
    }
    rows = [
        make_posting("1", title, searched=company, description=text)
        for title, text in descriptions.items()
        for company in "ABCD"
    ]
    rows += [
        make_posting("2", title)
        for title in ("Software Dev", "Software Eng", "Product Mgr")
    ]
    expected = {title: title.lower() for title in descriptions} | {
        "Infirmière": "nurse",
        "Technicienne réseau": "network technician",
        "Software Dev": "software developer",
        "Software Eng": "software engineer",
        "Product Mgr": "product manager",
        "TBD": "unknown",
        "N/A": "unknown",
    }
    roles_df = roles.canonical_roles(postings(spark, *rows)).select(
        "job_title", "canonical_role"
    )
    assert_same_rows(roles_df, expected.items())


def test_themes_use_full_title_and_allow_small_clusters(spark):
    jobs = [("Manager, Kitchen", "ovens menus")] * 400 + [
        ("Manager, Ward", "patients triage")
    ] * 400
    jobs += [("Beekeeper", "hives honey")] * 5 + [("Apiarist", "hives")]
    rows = [
        make_posting(str(i), title, description=text)
        for i, (title, text) in enumerate(jobs)
    ]
    themes_df = themes.discover_themes(
        silver.transform_to_silver(postings(spark, *rows))
    ).select("top_roles", "postings")
    assert_same_rows(
        themes_df,
        [("manager kitchen", 400), ("manager ward", 400), ("beekeeper, apiarist", 6)],
    )


def extract_themes(spark, jobs, **options):
    """Run theme discovery on synthetic postings built from (company, title, description) tuples."""
    rows = [
        make_posting(str(i), title, searched=company, description=text)
        for i, (company, title, text) in enumerate(jobs)
    ]
    return themes.discover_themes(
        silver.transform_to_silver(postings(spark, *rows)), **options
    )


def test_single_company_themes_survive_dominant_role_and_exclude_boilerplate(spark):
    boilerplate = "proud family firm since 1920 beside the lake"
    jobs = [(f"Clinic {i}", "Nurse", "patients triage") for i in range(200)]
    descriptions = {
        "Beekeeper": "hives honey",
        "Apiarist": "hives honey",
        "Glassblower": "furnace vases",
    }
    jobs += [
        ("Manor", title, f"{boilerplate} {text}")
        for title, text in descriptions.items()
    ] * 30
    jobs += [("Manor", "Nurse", f"{boilerplate} patients triage")] * 4 + [
        ("Forge", "Farrier", "anvil hooves")
    ] * 20
    themes_df = extract_themes(spark, jobs).select(
        "keywords", "description_terms", "postings", "is_new"
    )
    expected = [
        ("nurse", "patients, triage", 204, True),
        ("apiarist, beekeeper", "hives, honey", 60, True),
        ("glassblower", "furnace, vases", 30, True),
        ("farrier", "anvil, hooves", 20, True),
    ]
    assert_same_rows(themes_df, expected)


def test_roles_are_not_assigned_to_dissimilar_themes(spark):
    jobs = [("Inn", title, "ovens menus") for title in ("Cook", "Baker")] * 60
    jobs += [
        ("Clinic", title, "patients triage") for title in ("Nurse", "Midwife")
    ] * 40
    jobs += [("Clinic", "Nurse", "patients triage parking")] * 8 + [
        ("Circus", "Juggler", "clubs parking")
    ]
    jobs += [("Manor", "Beekeeper", "hives honey")] * 5 + [
        ("Forge", "Farrier", "anvil hooves")
    ] * 4
    themes_df = extract_themes(spark, jobs, clusters=3).selectExpr(
        "top_roles", "postings", f"theme = {themes.OTHER_THEME_ID} AS is_rest"
    )
    expected_themes = [
        ("baker, cook", 120),
        ("nurse, midwife", 88),
        ("beekeeper", 5),
        ("farrier", 4),
    ]
    assert_same_rows(
        themes_df,
        [("juggler", 1, True), *((*theme, False) for theme in expected_themes)],
    )


def test_role_clustering_uses_sparse_feature_vectors(spark):
    weights = [
        ("cook", 9, "ovens", 2.0),
        ("baker", 4, "ovens", 1.0),
        ("nurse", 7, "triage", 3.0),
    ]
    with patch.object(
        themes, "in_fixed_order", wraps=themes.in_fixed_order
    ) as ordering_spy:
        clustered_df = themes._cluster_roles(
            make_df(
                spark, weights, "role string, size long, word string, weight double"
            ),
            2,
        )
    cluster_by_role = {row.role: row.group for row in clustered_df.collect()}
    assert (
        cluster_by_role["cook"] == cluster_by_role["baker"] != cluster_by_role["nurse"]
    )
    training_vectors = [
        row.features for row in ordering_spy.call_args.args[0].collect()
    ]
    assert [(type(vector), len(vector.values)) for vector in training_vectors] == [
        (SparseVector, 1)
    ] * 3

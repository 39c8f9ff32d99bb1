"""Test each pipeline stage on the sample data plus edge cases, and the pipeline end to end."""

from __future__ import annotations

import pytest

import corpus_pipeline
from hirestrata.llm.queries import TABLES, read_table
from hirestrata.scratch import materialize
from hirestrata.sources.inputs import input_path
from tests.llm.corpora import table, with_conflicting_columns, split_words
from tests.llm.test_exact_copies import compute_expected_dedup
from tests.llm.test_near_copies import find_duplicate_clusters, smallest_id


def test_each_stage_produces_expected_output(spark, sample_dir):
    edge_case_rows = [
        (None,) * 5,
        (-1, None, None, None, None),
        (-2, "", "xx", "", 0),
        (-3, "twice", "en", None, 5),
    ]
    documents_df = read_table(spark, sample_dir, "documents").union(
        table(spark, edge_case_rows * 2, TABLES["documents"])
    )
    stage_dfs = [with_conflicting_columns(documents_df)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    input_rows, non_toxic, exact_deduped, near_deduped, mixed = (
        df.select("doc_id", "text").collect() for df in stage_dfs[:-1]
    )

    labels = dict(
        read_table(spark, sample_dir, "labels").select("doc_id", "toxic").collect()
    )
    dropped_labels = [
        labels[doc_id]
        for doc_id, _ in set(input_rows) - set(non_toxic)
        if doc_id in labels
    ]
    assert (
        dropped_labels.count(1) >= 0.85 * sum(labels.values())
        and dropped_labels.count(0) <= 3
    )
    assert sorted(row.doc_id for row in exact_deduped) == sorted(
        {keep_id for _, keep_id, *_ in compute_expected_dedup(non_toxic)}
    )
    assert sorted(row.doc_id for row in near_deduped) == sorted(
        map(smallest_id, find_duplicate_clusters(exact_deduped))
    )
    token_counts = [
        sum(len(split_words(row.text)) for row in rows)
        for rows in (mixed, near_deduped)
    ]
    assert set(mixed) < set(near_deduped) and len(set(mixed)) == len(mixed)
    assert token_counts[0] / token_counts[1] == pytest.approx(
        corpus_pipeline.MIXTURE_SIZE_RATIO, abs=0.08
    )
    assert {row.doc_id for row in stage_dfs[-1].select("doc_id").collect()} == {
        row.doc_id for row in mixed
    }


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    for name in ("documents", "labels"):
        table(spark, [], TABLES[name]).write.parquet(input_path(tmp_path, name))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

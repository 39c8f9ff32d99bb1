"""Test that tables expose only committed writes, regardless of job failures or catalog state."""

from __future__ import annotations

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hirestrata.schemas import LONG, TEXT, SchemaError, build_schema
from hirestrata.session import unless_set
from hirestrata.sources.files import HadoopFileSystem
from hirestrata.sources.lakehouse import Lakehouse
from hirestrata.sources.tables import LOAD_ID, LoadConflictError, Table
from tests.compare import assert_same_rows, values
from tests.faults import data_files, simulate_restart, stop_while_publishing
from tests.rows import make_df, make_posting, postings

FIGURE_SCHEMA = build_schema(month=TEXT, figure=LONG)


def monthly_table(lake):
    return lake.table("gold", "figures", FIGURE_SCHEMA, ["month"])


def append_table(lake):
    return lake.table("silver", "figures", FIGURE_SCHEMA, [LOAD_ID])


def make_figures_df(spark, *rows):
    return make_df(spark, list(rows), FIGURE_SCHEMA)


def test_only_written_partitions_are_replaced(spark, lake):
    table = monthly_table(lake)
    table.replace_partitions(
        make_figures_df(
            spark, ("jan", 1), ("feb", 2), ("feb", 3), (None, 4), ("mar", 5)
        )
    )
    january_location = table.location(("jan",))
    replaced = table.replace_partitions(
        make_figures_df(spark, ("feb", 6), (None, 7)), also_empty=[("mar",)]
    )
    assert set(replaced) == {("feb",), ("mar",), (None,)}
    assert table.location(("jan",)) == january_location
    assert table.replace_partitions(make_figures_df(spark)) == []
    assert_same_rows(
        spark.sql(f"SELECT month, figure FROM {table.name}"),
        [("jan", 1), ("feb", 6), (None, 7)],
    )


def test_job_can_overwrite_its_source_table(spark, lake):
    table = monthly_table(lake)
    table.replace_all(make_figures_df(spark, ("jan", 1), ("feb", 2)))
    table.replace_all(
        table.read().filter("month = 'jan'").withColumn("figure", F.col("figure") + 10)
    )
    assert_same_rows(table.read(), [("jan", 11)])
    assert len(table.unused_folders()) == 1


def test_failed_write_is_not_visible(spark, lake):
    table = monthly_table(lake)
    table.replace_partitions(make_figures_df(spark, ("jan", 1)))
    failing_df = spark.range(9).selectExpr(
        "'jan' AS month", "if(id < 8, id, raise_error('disk full')) AS figure"
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace_all(failing_df)
    assert_same_rows(table.read(), [("jan", 1)])
    assert_same_rows(
        monthly_table(simulate_restart(lake, same_catalog=False)).read(), [("jan", 1)]
    )


@pytest.mark.parametrize("same_catalog", [True, False])
def test_interrupted_publish_is_completed_on_open(spark, lake, same_catalog):
    table = monthly_table(lake)
    table.replace_partitions(make_figures_df(spark, ("a", 1), ("b", 1)))
    with stop_while_publishing(table):
        table.replace_partitions(make_figures_df(spark, ("a", 2), ("b", 2), ("c", 2)))
    assert_same_rows(table.read(), [("a", 1), ("b", 1)])
    assert_same_rows(
        monthly_table(simulate_restart(lake, same_catalog)).read(),
        [("a", 2), ("b", 2), ("c", 2)],
    )


def test_stale_catalog_syncs_all_missed_writes_once(spark, lake):
    monthly_table(lake).replace_partitions(make_figures_df(spark, ("a", 1), ("b", 1)))
    other_catalog_table = monthly_table(simulate_restart(lake, same_catalog=False))
    other_catalog_table.replace_partitions(make_figures_df(spark, ("a", 2)))
    other_catalog_table.replace_partitions(make_figures_df(spark, ("c", 3)))
    assert_same_rows(
        monthly_table(simulate_restart(lake)).read(), [("a", 2), ("b", 1), ("c", 3)]
    )
    with patch.object(Table, "_turn_view") as mock_turn_view:
        monthly_table(simulate_restart(lake))
    mock_turn_view.assert_not_called()


def test_open_skips_listing_past_writes_and_catalog_omits_emptied_partitions(
    spark, lake
):
    for month in "abc":
        monthly_table(lake).replace_all(make_figures_df(spark, (month, 1)))
    with patch.object(HadoopFileSystem, "find", side_effect=AssertionError):
        table = monthly_table(simulate_restart(lake, same_catalog=False))
    assert table.partitions() == [("c",)]
    assert spark.sql(f"SHOW PARTITIONS {table.name}_a").collect() == [("month=c",)]


def test_stale_writer_is_rejected(spark, lake):
    stale_table = monthly_table(lake)
    monthly_table(simulate_restart(lake)).replace_all(
        make_figures_df(spark, ("jan", 1))
    )
    with pytest.raises(RuntimeError, match="Another job"):
        stale_table.replace_partitions(make_figures_df(spark, ("feb", 2)))
    assert_same_rows(monthly_table(simulate_restart(lake)).read(), [("jan", 1)])


def test_write_is_recovered_when_success_markers_are_disabled(spark, lake):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    monthly_table(Lakehouse(session, lake.root, lake.name)).replace_all(
        make_figures_df(session, ("jan", 1))
    )
    assert_same_rows(
        monthly_table(simulate_restart(lake, same_catalog=False)).read(), [("jan", 1)]
    )


def test_append_is_idempotent_per_load_id(spark, lake):
    append_table(lake).append(make_figures_df(spark, ("jan", 1)), "first")
    table = append_table(simulate_restart(lake))
    table.append(make_figures_df(spark, ("jan", 1)), "first")
    with pytest.raises(LoadConflictError, match="'first'"):
        table.append(make_figures_df(spark, ("jan", 2)), "first")
    table.append(make_figures_df(spark, ("jan", 3)), "second")
    assert_same_rows(table.read(), [("jan", 1, "first"), ("jan", 3, "second")])


def test_new_column_evolves_schema_without_rewriting_files(spark, lake):
    table = append_table(lake)
    table.append(make_figures_df(spark, ("jan", 1)), "before")
    old_files = data_files(table)
    table.append(
        make_figures_df(spark, ("jan", 2)).withColumn("note", F.lit("new")), "wider"
    )
    table.append(make_figures_df(spark, ("jan", 3)), "after")
    assert old_files < data_files(table)
    for opened_table in (
        table,
        append_table(simulate_restart(lake, same_catalog=False)),
    ):
        assert_same_rows(
            opened_table.read().select("figure", "note"),
            [(1, None), (2, "new"), (3, None)],
        )


def test_write_enforces_declared_schema(spark, lake):
    with pytest.raises(SchemaError, match="figure must be bigint but is string"):
        monthly_table(lake).replace_all(
            make_df(spark, [("jan", "1")], "month string, figure string")
        )
    with pytest.raises(SchemaError, match="figure must be bigint but is missing"):
        monthly_table(lake).replace_all(make_df(spark, [("jan",)], "month string"))


def test_name_validation_rejects_path_traversal_and_sql_injection(spark, lake):
    with pytest.raises(ValueError, match="names a folder"):
        append_table(lake).append(make_figures_df(spark), "../elsewhere")
    with pytest.raises(ValueError, match="cannot start a namespace"):
        Lakehouse(spark, lake.root, "a; DROP TABLE b")


def test_open_rejects_table_registered_at_another_location(spark, lake, tmp_path):
    monthly_table(lake)
    with pytest.raises(ValueError, match="already has a table"):
        monthly_table(Lakehouse(spark, str(tmp_path), lake.name))


def test_open_rejects_data_files_without_manifest(spark, lake):
    make_figures_df(spark, ("jan", 1)).write.parquet(
        f"{lake.root}/gold/figures/write-000000001"
    )
    with pytest.raises(ValueError, match="without manifests"):
        monthly_table(lake)


def test_external_files_are_registered_in_place_and_survive_restart(
    spark, lake, tmp_path
):
    archive_path = str(tmp_path / "archive")
    postings(spark, make_posting("old")).write.parquet(archive_path)
    lake.bronze.adopt(archive_path, "history")
    assert not data_files(lake.bronze)
    lake = simulate_restart(lake, same_catalog=False)
    lake.bronze.adopt(archive_path, "again")
    with pytest.raises(LoadConflictError):
        lake.bronze.adopt(str(tmp_path), "history")
    lake.bronze.append(postings(spark, make_posting("new")), "first")
    assert values(spark.sql(f"SELECT job_id FROM {lake.bronze.name}"), "job_id") == [
        "new",
        "old",
    ]


@pytest.mark.parametrize(
    "settings, codec",
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, lake, settings, codec
):
    with unless_set(spark, settings):
        lake.bronze.append(postings(spark, make_posting("1")), "first")
    (file,) = data_files(lake.bronze)
    assert pq.read_metadata(file).row_group(0).column(0).compression == codec

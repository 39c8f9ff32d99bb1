"""Test that intermediate results are written to the cluster's shared directory."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from hirestrata.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    get_shared_dir,
    staging,
)
from hirestrata.sources.files import HadoopFileSystem
from tests.compare import values


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert values(materialized_df, "id") == [0, 1, 2]
    assert {
        spark.conf.get(CHECKPOINT_DIR_SETTING) in file
        for file in materialized_df.inputFiles()
    } == {True}


def test_shared_dir_must_be_configured_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_shared_dir(mock_spark)


def test_staging_cleanup_removes_only_staged_files(spark, tmp_path):
    with staging(spark) as stage:
        files = [
            Path(urlparse(file).path) for file in stage(spark.range(3)).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    HadoopFileSystem(spark, str(tmp_path)).remove_temporary_folder(str(tmp_path))
    assert tmp_path.exists()

"""Tests that intermediate results on a cluster go to shared storage, never to a local disk."""

from unittest.mock import Mock

import pytest

from tallystar.workspace import resolve_output_folder, get_shared_folder


def mock_session_without_checkpoint_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_output_defaults_to_unique_folder_under_checkpoint_dir(spark):
    first = resolve_output_folder(spark)
    second = resolve_output_folder(spark)
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert resolve_output_folder(spark, "s3a://bucket/out/") == "s3a://bucket/out"


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_checkpoint_dir(master))


def test_local_session_falls_back_to_temporary_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = mock_session_without_checkpoint_dir("local[2]")
    folder = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)
    assert folder.startswith(str(tmp_path))

"""Test the shared workspace and SparkSession helpers."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.crashes import BEFORE, CRASH_MESSAGE, inject_crashes
from tickledger import workspace
from tickledger.session import default_settings, run_concurrently


def session_without_shared_folder(master):
    session = Mock()
    session.conf.get.return_value = None
    context = session.sparkContext
    context.master = master
    context.getCheckpointDir.return_value = None
    context.setCheckpointDir = lambda path: setattr(
        context.getCheckpointDir, "return_value", path
    )
    return session


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(session_without_shared_folder("yarn"))


def test_local_mode_creates_and_reuses_temp_dir():
    session = session_without_shared_folder("local[2]")
    shared_dir = workspace.shared_folder(session)
    assert Path(shared_dir).is_dir() and workspace.shared_folder(session) == shared_dir


def test_cleanup_removes_only_files_from_current_process(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "of another job").mkdir()
    assert workspace.materialize(spark.range(3)).count() == 3
    assert len(list(tmp_path.iterdir())) == 2
    workspace.cleanup_workspace(spark)
    assert [entry.name for entry in tmp_path.iterdir()] == ["of another job"]


def test_default_settings_preserve_existing_config_and_are_unset_on_exit(spark):
    session = spark.newSession()
    session.conf.set("test.chosen", "by the caller")
    with default_settings(session, {"test.chosen": "default", "test.open": "default"}):
        assert session.conf.get("test.chosen") == "by the caller"
        assert session.conf.get("test.open") == "default"
    assert session.conf.get("test.open", None) is None


def test_run_concurrently_completes_other_actions_when_one_fails(spark):
    other_action = Mock()
    with pytest.raises(RuntimeError, match=CRASH_MESSAGE):
        run_concurrently(spark, [inject_crashes(print, [BEFORE]), other_action])
    other_action.assert_called_once()

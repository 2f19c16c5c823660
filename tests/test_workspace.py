"""Tests for checkpoint directory resolution."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from mailsift.sources.workspace import get_checkpoint_dir


def session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Build a minimal SparkSession stub for `get_checkpoint_dir`, with no checkpoint directory set on its context."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_uses_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session("yarn", {}))


def test_local_mode_falls_back_to_local_checkpoint_dir():
    assert Path(get_checkpoint_dir(session("local[2]", {}))).is_dir()

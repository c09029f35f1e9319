"""Where jobs keep their tables: the shared checkpoint folder, never a local one on a cluster."""

from __future__ import annotations

import pytest

from roadflow import session


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self._checkpoint = checkpoint

    def getCheckpointDir(self):
        return self._checkpoint

    def setCheckpointDir(self, path):
        self._checkpoint = path


class _Conf:
    def get(self, key, default=None):
        return default


class _Session:
    def __init__(self, master, checkpoint=None):
        self.sparkContext = _Context(master, checkpoint)
        self.conf = _Conf()


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(ValueError):
        session.shared_root(_Session("yarn"))


def test_configured_folder_is_used():
    assert session.shared_root(_Session("yarn", "hdfs://nn/checkpoints/app")) == "hdfs://nn/checkpoints/app"
    assert session.work_dir(_Session("yarn", "hdfs://nn/c"), "load").startswith("hdfs://nn/c/load-")


def test_local_session_gets_a_temporary_folder():
    s = _Session("local[2]")
    root = session.shared_root(s)
    assert root and s.sparkContext.getCheckpointDir() == root

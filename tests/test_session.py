"""The shared work folder comes from the session, and only local mode may fall back to a local folder."""

from __future__ import annotations

import pytest

from activity_analytics.session import checkpoint_root


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    """Stands in for a session with the given master and checkpoint setting."""

    def __init__(self, master, setting=None):
        self.conf = _Conf(setting)
        self.sparkContext = _Context(master)


def test_configured_folder_is_used():
    assert checkpoint_root(_Session("spark://host:7077", "hdfs:///shared/ck/")) == "hdfs:///shared/ck"


def test_cluster_without_folder_is_refused():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))


def test_local_mode_gets_a_fresh_folder():
    session = _Session("local[2]")
    root = checkpoint_root(session)
    assert root and session.sparkContext.dir == root

"""The shared working folder."""

import pytest

from windowpane import runtime


class _Conf(dict):
    def get(self, key, default=None):
        return super().get(key, default)

    def set(self, key, value):
        self[key] = value


class _Context:
    def __init__(self, master):
        self.master = master
        self.checkpoint = None

    def getConf(self):
        return _Conf()

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    """Stands in for a session without spark.checkpoint.dir."""

    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_cluster_session_needs_a_shared_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_root(_Session("yarn"))


def test_local_session_gets_a_private_folder():
    session = _Session("local[2]")
    root = runtime.shared_root(session)
    assert session.sparkContext.getCheckpointDir() == root == runtime.shared_root(session)
    assert runtime.new_run_folder(session, "job").startswith(root + "/windowpane/job-")


def test_configured_setting_is_used(spark):
    root = runtime.shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")

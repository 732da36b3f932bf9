"""Where jobs put their intermediate tables when the session names no shared folder."""

import os

import pytest

from cartwise.session import checkpoint_dir


class _Conf(dict):
    def get(self, key, default=None):
        return super().get(key, default)

    def set(self, key, value):
        self[key] = value


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def getConf(self):
        return _Conf()

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    """Stands in for a session that has no spark.checkpoint.dir."""

    def __init__(self, master):
        self.sparkContext = _Context(master)
        self.conf = _Conf()


def test_local_session_gets_its_own_folder():
    s = _Session("local[4]")
    path = checkpoint_dir(s)
    assert os.path.isdir(path)
    assert s.conf["spark.checkpoint.dir"] == path
    assert s.sparkContext.getCheckpointDir() == path


def test_cluster_session_must_name_a_shared_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(_Session("spark://cluster:7077"))


def test_configured_folder_is_kept(tmp_path):
    s = _Session("local[4]")
    s.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert checkpoint_dir(s) == str(tmp_path)

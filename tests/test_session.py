"""Where written tables go: the session's shared checkpoint folder."""

from __future__ import annotations

import pytest

from factorlake.session import fresh_dir, shared_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    """A stand-in with only the settings the helpers read."""

    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_configured_folder_is_used():
    s = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/"})
    assert shared_root(s) == "hdfs://nn/shared/ckpt"
    assert fresh_dir(s, "lake").startswith("hdfs://nn/shared/ckpt/factorlake/lake-")
    assert fresh_dir(s, "lake") != fresh_dir(s, "lake")


def test_cluster_without_shared_folder_is_an_error():
    with pytest.raises(ValueError):
        shared_root(_Session("yarn"))


def test_local_session_without_folder_gets_one():
    s = _Session("local[2]")
    root = shared_root(s)
    assert root and s.sparkContext.getCheckpointDir() == root

from types import SimpleNamespace

import pytest

from tallyhouse.sources.scratch import get_shared_root


def make_fake_session(master, **conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_root_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_shared_root(session) == "hdfs:///shared"


def test_shared_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_fake_session("yarn"))

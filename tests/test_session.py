"""Where checkpoints go when a session names a folder and when it names none."""

import os
from types import SimpleNamespace

import pytest

from linkgraph.session import checkpoint_dir


def session(master, conf):
    """Made up for the test: just enough of a Spark session to hold settings."""
    made = {}
    context = SimpleNamespace(
        master=master, getConf=lambda: conf, getCheckpointDir=lambda: made.get("dir"), setCheckpointDir=lambda path: made.update(dir=path)
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_the_named_folder_is_used():
    for master in ("local[2]", "spark://host:7077"):
        assert checkpoint_dir(session(master, {"spark.checkpoint.dir": "/shared/here"})) == "/shared/here"


def test_only_a_local_session_gets_a_folder_of_its_own():
    spark = session("local[*]", {})
    assert os.path.isdir(checkpoint_dir(spark)) and checkpoint_dir(spark) == checkpoint_dir(spark)
    for master in ("spark://host:7077", "yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError):
            checkpoint_dir(session(master, {}))

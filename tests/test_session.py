"""Where checkpoints and snapshots go; the sessions are made up, as a test cannot start a cluster."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from matchday.session import shared_dir


def session(master: str, settings: dict[str, str]):
    folder = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: folder[-1] if folder else None,
        setCheckpointDir=folder.append,
        getConf=lambda: settings,
    )
    return SimpleNamespace(sparkContext=context, conf={"spark.sql.warehouse.dir": "/made/up", **settings})


def test_one_machine_may_use_its_warehouse():
    assert shared_dir(session("local[4]", {})) == "/made/up/matchday-work"


def test_a_cluster_needs_a_shared_folder():
    assert shared_dir(session("spark://made-up:7077", {"spark.checkpoint.dir": "hdfs:///work/"})) == "hdfs:///work"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session("spark://made-up:7077", {}))

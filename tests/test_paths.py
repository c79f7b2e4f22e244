"""Stored tables and checkpoints stay where the cluster can reach them."""

from types import SimpleNamespace

import pytest

from bizlens.session import checkpoint_root
from bizlens.sources.sinks import dataset_namespace


def test_uris_do_not_depend_on_the_working_folder(monkeypatch, scratch_dir):
    before = dataset_namespace("s3a://lake/extracts/"), dataset_namespace("extracts")
    monkeypatch.chdir(scratch_dir)
    assert dataset_namespace("s3a://lake/extracts") == before[0]
    assert dataset_namespace("extracts") != before[1]


def test_a_cluster_must_name_a_shared_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None, getConf=dict)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context))

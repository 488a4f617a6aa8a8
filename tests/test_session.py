"""Where jobs write; the sessions are stand-ins that only know their settings."""

import os
from types import SimpleNamespace

import pytest

from shoplens.session import OUTPUT_DIR_CONF, output_root

DEFAULT = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse"}


def session(master: str, **conf: str):
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, *default: conf.get(key, *default)), sparkContext=SimpleNamespace(master=master))


@pytest.mark.parametrize("master,conf,root", [
    ("local[4]", DEFAULT, f"{os.getcwd()}/spark-warehouse"),
    ("yarn", DEFAULT | {"spark.checkpoint.dir": "hdfs://shared/checkpoints/"}, "hdfs://shared/checkpoints"),
    ("yarn", {"spark.sql.warehouse.dir": "file:/shared/warehouse"}, "/shared/warehouse"),
    ("yarn", DEFAULT | {OUTPUT_DIR_CONF: "/shared/out"}, "/shared/out")])
def test_output_folder(master, conf, root):
    assert output_root(session(master, **conf)) == root


def test_a_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(ValueError, match="all executors share"):
        output_root(session("spark://host:7077", **DEFAULT))

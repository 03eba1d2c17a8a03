from types import SimpleNamespace

import pytest

from creditlens.session import work_dir


def session(master: str, warehouse: str, checkpoints: str | None = None) -> SimpleNamespace:
    conf = {"spark.checkpoint.dir": checkpoints, "spark.sql.warehouse.dir": warehouse}
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: conf[key] or default),
                           sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None))


def test_a_cluster_needs_a_shared_work_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_dir(session("spark://host:7077", "file:/tmp/warehouse"))
    assert work_dir(session("spark://host:7077", "file:/tmp/warehouse", "hdfs:///shared/")) == "hdfs:///shared"
    assert work_dir(session("yarn", "hdfs:///warehouse")) == "hdfs:///warehouse/creditlens"
    assert work_dir(session("local[4]", "file:/tmp/warehouse")) == "file:/tmp/warehouse/creditlens"

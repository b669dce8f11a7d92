"""Where stored layers go on a cluster that names no folder for them."""

from types import SimpleNamespace

import pytest

from monthpanel.session import lake_dir


@pytest.mark.parametrize("default", [True, False])
def test_layers_go_to_the_warehouse_of_a_cluster(tmp_path, monkeypatch, default):
    monkeypatch.chdir(tmp_path)
    warehouse = f"file:{tmp_path}/{'spark-warehouse' if default else 'tables'}"
    conf = {"spark.sql.warehouse.dir": warehouse}
    cluster = SimpleNamespace(conf=SimpleNamespace(get=lambda name, other=None: conf.get(name, other)), sparkContext=SimpleNamespace(master="spark://host:7077"))
    assert lake_dir(cluster) == f"{warehouse}/monthpanel_lake"

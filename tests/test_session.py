"""Where sessions keep their checkpoints."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from hoodlens import session


@pytest.mark.parametrize(("master", "warehouse", "refused"), [
    ("local[8]", "file:/data/warehouse", False),
    ("yarn", "hdfs://store/warehouse", False),
    ("yarn", "file:/data/warehouse", True),
    ("spark://host:7077", "/data/warehouse", True),
])
def test_cluster_refuses_checkpoints_on_a_local_disk(master, warehouse, refused):
    context = SimpleNamespace(master=master, getConf=lambda: {})
    spark = SimpleNamespace(sparkContext=context, conf={"spark.sql.warehouse.dir": warehouse})
    if refused:
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            session.state_root(spark)
    else:
        assert session.state_root(spark) == f"{warehouse}/_checkpoints/hoodlens_state"

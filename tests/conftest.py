import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from headcount.operators import skew
from tests import awkward

COSTLY_NODES = {
    "python": ["EvalPython", "InPandas", "InArrow"],
    "cross join": ["CartesianProduct", "NestedLoopJoin"],
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone whose DST and half-hour offset must not affect results."""
    work_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(work_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(work_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to the sample tables, which have 10,000 archived rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Write small tables with ties, nulls, hot keys and malformed messages, and return the path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def configure(spark):
    """Override session configs for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-data code paths by lowering the hot-key threshold and disabling broadcasts."""
    configure(skew.HOT_KEY_ROWS_SETTING, 9)
    configure(skew.BROADCAST_BYTES_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def plans_run(spark, monkeypatch):
    """Return a callable giving the ``COSTLY_NODES`` categories in collected or written plans."""
    seen_categories = set()

    def spy_on_action(cls: type, action: str, get_df) -> None:
        def wrapper(self, *args, original_action=getattr(cls, action), **kwargs):
            plan = get_df(self)._jdf.queryExecution().sparkPlan().toString()
            seen_categories.update(
                category
                for category, nodes in COSTLY_NODES.items()
                for n in nodes
                if n in plan
            )
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    spy_on_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    spy_on_action(type(spark.range(0)), "collect", lambda df: df)
    return lambda: seen_categories

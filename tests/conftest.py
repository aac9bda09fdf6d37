import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["run_plans", "stop_records", "landed_pages", "topic_messages",
          "board_instants", "publish_ledger", "load_log", "run_archive"]


def data_root() -> str:
    # The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the environment.
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .appName("railyard-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def duck_for():
    import duckdb
    cons = {}

    def get(scale: str):
        if scale not in cons:
            con = duckdb.connect()
            for t in TABLES:
                path = os.path.join(tables_dir(scale), f"{t}.parquet")
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
            cons[scale] = con
        return cons[scale]
    return get

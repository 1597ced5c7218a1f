import os
import tempfile

import duckdb
import pytest

from pipelens.session import build_session

TABLES = ("deal_feed", "accounts", "products", "sales_teams", "quotas", "close_forecasts")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[8]", shuffle_partitions=8, **{"spark.sql.warehouse.dir": f"{folder}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{folder}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def duck_views():
    """A DuckDB connection per folder with the raw exports as views."""
    cache = {}

    def connect(folder: str):
        if folder not in cache:
            con = duckdb.connect()
            for t in TABLES:
                path = os.path.join(folder, f"{t}.parquet")
                if os.path.exists(path):
                    con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
            cache[folder] = con
        return cache[folder]

    return connect

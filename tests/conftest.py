import os

import duckdb
import pytest

from shelfrank.session import build_session

TABLES = ("categories", "reviews", "review_lines", "meta_lines", "title_vectors")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    outputs = str(tmp_path_factory.mktemp("outputs"))
    session = build_session(master="local[4]", shuffle_partitions=8, extra={"spark.shelfrank.output.dir": outputs})
    yield session
    session.stop()


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "6g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="notespark-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


def duck_for(folder):
    con = duckdb.connect(config={"temp_directory": tempfile.mkdtemp(prefix="duck-"),
                                 "memory_limit": "4GB", "max_temp_directory_size": "4GB"})
    con.execute("SET TimeZone='UTC'")
    for t in ["note_events", "note_lines", "section_refs", "phi_patterns", "phi_terms"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    from collections import Counter
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql):
    from collections import Counter
    return Counter(tuple(norm(x) for x in r) for r in con.sql(sql).fetchall())

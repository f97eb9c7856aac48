"""Shared fixtures: one local session, the test data folder and a DuckDB reader."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

RAW_TABLES = ("buyers", "shop_orders", "order_lines", "order_payments", "product_catalog",
              "score_requests", "prediction_log")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[*]")
        .appName("churnwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="churnwise-tests-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck_views(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_views(sf001)


def _norm(v):
    import pandas as pd

    if v is pd.NaT:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        import pandas as pd

        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df, duck_df, key: list[str] | None = None, rel: float = 1e-9):
    """Compare a Spark result with a DuckDB result: same columns, rows and values."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    pdf = duck_df
    assert list(pdf.columns) == cols, (list(pdf.columns), cols)
    want = [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    assert len(got) == len(want), (len(got), len(want))

    def sort_key(row):
        idx = [cols.index(k) for k in key] if key else range(len(cols))
        return tuple((row[i] is None, str(row[i])) for i in idx)

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        bad = [(c, x, y) for c, x, y in zip(cols, g, w) if not _close(x, y, rel)]
        assert not bad, (g[:2], bad)

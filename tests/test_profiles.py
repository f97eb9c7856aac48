"""Profiles without reference SQL, checked against pandas computations over the same files."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from churnwise.plans import jobs
from churnwise.sources.schemas import ORDER_TABLES
from tests.conftest import duck_views


@pytest.fixture(scope="module")
def frames(data_root):
    return {size: {t: pq.read_table(f"{data_root}/{size}/{t}.parquet").to_pandas() for t in ORDER_TABLES}
            for size in ("sf0.01", "odd")}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_table_shapes(spark, data_root, frames, size):
    got = {r.table_name: r for r in jobs.table_shapes(spark, f"{data_root}/{size}").collect()}
    for t, pdf in frames[size].items():
        assert got[t].row_count == len(pdf) and got[t].column_count == pdf.shape[1]
        assert list(got[t].column_names) == list(pdf.columns)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_missing_profile(spark, data_root, frames, size):
    rows = jobs.missing_profile(spark, f"{data_root}/{size}").collect()
    got = {(r.table_name, r.column_name): (r.null_count, r.null_pct) for r in rows}
    want = {}
    for t, pdf in frames[size].items():
        for c in pdf.columns:
            n = int(pdf[c].isna().sum())
            if n:
                want[(t, c)] = (n, 100.0 * n / len(pdf))
    assert got.keys() == want.keys()
    for k, (n, pct) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(pct)
    for t in frames[size]:
        counts = [r.null_count for r in rows if r.table_name == t]
        assert counts == sorted(counts, reverse=True)


def _exact_distinct(frames_for_size):
    want = {}
    for t, pdf in frames_for_size.items():
        for c in pdf.columns:
            want[(t, c)] = (int(pdf[c].dropna().astype(str).nunique()), len(pdf))
    return want


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_cardinality_profiles(spark, data_root, frames, size):
    want = _exact_distinct(frames[size])
    exact = {(r.table_name, r.column_name): (r.distinct_values, r.rows)
             for r in jobs.cardinality_profile(spark, f"{data_root}/{size}").collect()}
    approx = {(r.table_name, r.column_name): (r.distinct_estimate, r.rows)
              for r in jobs.approx_cardinality_profile(spark, f"{data_root}/{size}").collect()}
    assert exact.keys() == want.keys() == approx.keys()
    for k, (n, rows) in want.items():
        if pd.api.types.is_float_dtype(frames[size][k[0]][k[1]]):
            # Text of floats may differ between engines; compare counts of distinct values.
            n = int(frames[size][k[0]][k[1]].dropna().nunique())
        assert exact[k] == (n, rows), k
        assert approx[k][1] == rows and abs(approx[k][0] - n) <= 0.05 * n, k


def test_sample_is_reproducible_and_whole(spark, sf001):
    a = sorted(r.customer_unique_id for r in jobs.sample_customers(spark, sf001).collect())
    b = sorted(r.customer_unique_id for r in jobs.sample_customers(spark, sf001).collect())
    assert a == b and 1 <= len(a) <= 5


def test_preview_is_numbered(spark, sf001):
    rows = jobs.preview_transactions(spark, sf001).collect()
    assert [r.row_number for r in rows] == list(range(1, 11))


def test_sketched_quartiles_are_present_values_of_bounded_rank(spark, sf001):
    con = duck_views(sf001)
    values = {
        "payment_value": con.execute("SELECT payment_value FROM (SELECT DISTINCT * FROM order_payments)").fetchdf()["payment_value"],
        "price": con.execute("SELECT price FROM (SELECT DISTINCT * FROM order_lines)").fetchdf()["price"],
        "freight_value": con.execute("SELECT freight_value FROM (SELECT DISTINCT * FROM order_lines)").fetchdf()["freight_value"],
    }
    rows = {r.column_name: r for r in jobs.approx_describe_numeric(spark, sf001).collect()}
    for name, col in values.items():
        v = np.sort(col.dropna().to_numpy(dtype=float))
        n = len(v)
        r = rows[name]
        assert r["count"] == n
        for p, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert q in set(v)
            lo = np.searchsorted(v, q, side="left") + 1
            hi = np.searchsorted(v, q, side="right")
            # Some rank of the value (ties span lo..hi) lies within 0.01 n of p n.
            assert min(abs(k - p * n) for k in range(lo, hi + 1)) <= 0.01 * n + 1e-9

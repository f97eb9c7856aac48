"""Served-feature drift against a numpy computation of the same definition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from churnwise.config import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from churnwise.plans import jobs
from churnwise.plans.sql import reference_sql
from tests.conftest import duck_views

MIN_SHARE = 0.0001


def _term(a, e):
    a = a if a != 0 else MIN_SHARE
    e = e if e != 0 else MIN_SHARE
    return (a - e) * math.log(a / e)


def numeric_psi(ref, new, bins=10):
    ref = ref[~np.isnan(ref)]
    if len(ref) == 0 or len(new) == 0:
        return None
    edges = np.unique(np.percentile(ref, np.linspace(0, 100, bins + 1)))
    if len(edges) < 2:
        return None
    nb = len(edges) - 1

    def counts(v):
        v = v[~np.isnan(v)]
        idx = np.searchsorted(edges, v, side="right") - 1
        idx[v == edges[-1]] = nb - 1
        ok = (idx >= 0) & (idx < nb)
        return np.bincount(idx[ok], minlength=nb)

    e, a = counts(ref) / len(ref), counts(new) / len(new)
    return sum(_term(x, y) for x, y in zip(a, e))


def categorical_psi(ref, new):
    ref = [x for x in ref if x is not None]
    new = [x for x in new if x is not None]
    if not ref or not new:
        return None
    cats = set(ref) | set(new)
    return sum(_term(new.count(c) / len(new), ref.count(c) / len(ref)) for c in cats)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_served_drift_matches_numpy(spark, data_root, size):
    data_dir = f"{data_root}/{size}"
    con = duck_views(data_dir)
    ref = con.execute(reference_sql("build_training_table")).fetchdf()
    log = con.execute("SELECT features.* FROM (SELECT DISTINCT * FROM prediction_log) WHERE status = 'ok'").fetchdf()
    log = log.rename(columns={"recency": "Recency", "frequency": "Frequency", "monetary": "Monetary"})
    got = {r.feature: r for r in jobs.detect_served_feature_drift(spark, data_dir).collect()}
    for f in NUMERIC_FEATURES:
        want = numeric_psi(ref[f].astype(float).to_numpy(), log[f].astype(float).to_numpy())
        if want is None:
            assert got[f].psi is None and got[f].status == "stable", f
        else:
            assert got[f].psi == pytest.approx(want, rel=1e-9, abs=1e-12), f
            assert got[f].drift_detected == (want >= 0.25)
    for f in CATEGORICAL_FEATURES:
        r, n = list(ref[f]), [None if x is None else x for x in log[f]]
        assert got[f].psi == pytest.approx(categorical_psi(r, n), rel=1e-9), f
        assert got[f].new_categories == sorted({x for x in n if x is not None} - set(r))
        assert got[f].missing_categories == sorted(set(r) - {x for x in n if x is not None})


def test_weekly_feature_monitor_matches_numpy(spark, sf001):
    import pandas as pd

    con = duck_views(sf001)
    train = con.execute(reference_sql("build_training_table")).fetchdf()
    served = con.execute(
        "SELECT logged_at, features.recency AS Recency, features.frequency AS Frequency, "
        "features.monetary AS Monetary FROM (SELECT DISTINCT * FROM prediction_log) WHERE status = 'ok'").fetchdf()
    served["week"] = (served["logged_at"] - pd.to_timedelta(served["logged_at"].dt.weekday, unit="D")).dt.date
    got = {(r.week, r.feature): r for r in jobs.weekly_feature_monitor(spark, sf001).collect()}
    expected_keys = set()
    for f in ("Recency", "Frequency", "Monetary"):
        ref = train[f].astype(float).to_numpy()
        for week, part in served.groupby("week"):
            expected_keys.add((week, f))
            vals = part[f].astype(float).to_numpy()
            nn = vals[~np.isnan(vals)]
            r = got[(week, f)]
            assert r.values == len(nn)
            assert r.mean == pytest.approx(nn.mean()) and r.median == pytest.approx(np.median(nn))
            if len(nn) >= 2:
                assert r.std == pytest.approx(nn.std(ddof=1))
            else:
                assert r.std is None
            want_psi = numeric_psi(ref, vals)
            assert (r.psi is None) if want_psi is None else r.psi == pytest.approx(want_psi, rel=1e-9)
            assert r.alert == bool(abs(nn.mean() - ref.mean()) > 2 * ref.std(ddof=1))
    assert set(got) == expected_keys

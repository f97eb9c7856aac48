"""Boosted-tree tuning: one row per setting, one best by the tie rule, and a saved new version."""

from __future__ import annotations

import glob
from churnwise.plans import jobs
from churnwise.session import shared_dir


def test_tuning_reports_every_setting_and_saves_the_best(spark, sf001):
    grid = jobs.tune_model(spark, sf001, rounds_grid=(2, 4), rate_grid=(0.05, 0.3), folds=2).collect()
    assert sorted((r.rounds, r.learning_rate) for r in grid) == [(2, 0.05), (2, 0.3), (4, 0.05), (4, 0.3)]
    assert all(0 <= r.mean_auc <= 1 and r.std_auc >= 0 for r in grid)
    best = min(grid, key=lambda r: (-r.mean_auc, r.rounds, r.learning_rate))
    assert [r for r in grid if r.is_best] == [best]
    folder = shared_dir(spark).removeprefix("file:")
    saved = [open(p, encoding="utf-8").read() for p in glob.glob(f"{folder}/churn-model-*/1.1.0/**/part-*", recursive=True)
             if not p.endswith((".parquet", ".crc"))]
    assert any("1.1.0" in text for text in saved)

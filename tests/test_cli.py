"""The command-line runner lists every report job and runs one."""

from __future__ import annotations

import os
import subprocess
import sys

from rentscope.__main__ import reports


def test_reports_cover_the_market_analyses():
    names = set(reports())
    assert {"price_by_room_and_neighbourhood", "monthly_reviews", "curate_batch", "raw_to_reports"} <= names


def test_runs_a_report_to_parquet(data_root, tmp_path):
    out = tmp_path / "out"
    env = dict(os.environ, PYTHONPATH=os.getcwd())
    subprocess.run(
        [sys.executable, "-m", "rentscope", "monthly_reviews", os.path.join(data_root, "sf0.001"), "--out", str(out)],
        check=True,
        env=env,
        capture_output=True,
        timeout=600,
    )
    assert any(name.endswith(".parquet") for name in os.listdir(out))

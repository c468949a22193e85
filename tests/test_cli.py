"""The command line, run in its own process."""

import os
import subprocess
import sys

from conftest import sf_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = {**os.environ, "PYTHONPATH": ROOT}
    return subprocess.run(
        [sys.executable, "-m", "marketlake", "--master", "local[2]", *args],
        capture_output=True, text=True, env=env, timeout=600, cwd=ROOT,
    )


def test_list_and_report(scratch_dir):
    listed = subprocess.run(
        [sys.executable, "-m", "marketlake", "list"], capture_output=True, text=True, cwd=ROOT
    )
    assert "delivered_ticket_by_state" in listed.stdout.split()
    out = os.path.join(scratch_dir, "pm")
    done = _run("report", "payment_methods", "--source", sf_dir("sf0.001"), "--out", out)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(f.endswith(".parquet") for f in os.listdir(out))


def test_whole_lake(scratch_dir):
    lake_root = os.path.join(scratch_dir, "lake")
    done = _run("all", "--source", sf_dir("sf0.001"), "--lake", lake_root, "--buckets", "4")
    assert done.returncode == 0, done.stderr[-2000:]
    for folder in ("q1_ticket_por_estado", "q5_ordenes_mes_categoria"):
        assert os.path.isdir(os.path.join(lake_root, "refined", folder))
    assert os.path.isdir(os.path.join(lake_root, "trusted", "shop_orders"))
    assert os.path.isdir(os.path.join(lake_root, "trusted_by_order", "order_items"))

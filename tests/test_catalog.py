"""Named jobs, SQL views and the command line."""

import os
import subprocess
import sys

from offerscope.plans.catalog import JOBS, register_views
from offerscope.plans import offer_datasets as od
from tests.helpers import assert_same_rows, spark_rows

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_views_answer_sql(spark, sf001):
    names = register_views(spark, sf001, as_of=od.REPORT_TIME)
    assert {"offer_rows", "dealer_guide", "price_changes_view", "dealer_geo_view"} <= set(names)
    drops = spark.sql("SELECT * FROM price_changes_view WHERE is_price_drop = 1")
    assert_same_rows(spark_rows(drops), spark_rows(od.price_drop_alerts_job(spark, sf001)), "view")


def test_every_named_job_builds(spark, sf0001):
    for name, job in JOBS.items():
        assert job(spark, sf0001).columns, name


def test_command_line_writes_csv(sf0001, tmp_path):
    out = str(tmp_path / "digest")
    env = dict(os.environ, PYTHONPATH=REPO)
    done = subprocess.run([sys.executable, "-m", "offerscope", "run", "daily_digest", sf0001, "--out", out,
                           "--format", "csv", "--master", "local[2]"], env=env, cwd=str(tmp_path),
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert files
    listed = subprocess.run([sys.executable, "-m", "offerscope", "list"], env=env, cwd=str(tmp_path),
                            capture_output=True, text=True, timeout=120)
    assert "price_changes" in listed.stdout.split()

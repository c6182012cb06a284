"""The dashboard's datasets at a past report time."""

import datetime as dt
import os
import subprocess
import sys

import duckdb
import pytest
from pyspark.sql import functions as F

from offerscope.plans import dashboard
from offerscope.plans import offer_datasets as od
from offerscope.session import fresh_dir
from offerscope.sources.exports import export_json, read_json_lines
from tests.helpers import assert_same_rows, spark_rows

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
AS_OF = "2025-12-15 18:00:00"


def expected(root):
    """Each dataset's own statement over the rows loaded by the report time, then filtered and counted."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW offer_rows AS SELECT * FROM read_parquet('{root}/offer_rows.parquet') WHERE query_dttm <= TIMESTAMP '{AS_OF}'")
    con.execute(f"CREATE VIEW dealer_guide AS SELECT * FROM read_parquet('{root}/dealer_guide.parquet')")
    rows = []
    for name, sql in (("latest_snapshot", od.LATEST_SNAPSHOT_SQL), ("price_changes", od.PRICE_CHANGES_SQL),
                      ("active_offers", od.ACTIVE_OFFERS_SQL), ("dealer_geo", od.DEALER_GEO_SQL)):
        rows += con.execute(f"""SELECT '{name}', brand, model, body_id, count(*), min({dashboard.PRICE_COLUMNS[name]}), TIMESTAMP '{AS_OF}'
                                FROM ({sql}) WHERE brand IN ('boreal', 'fenwick') GROUP BY ALL""").fetchall()
    return rows


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_summary_matches_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(spark_rows(dashboard.dashboard_refresh_job(spark, root)), expected(root), scale)


def test_later_loads_change_nothing(spark, sf0001):
    offers, dealers = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("offer_rows", "dealer_guide"))
    late = offers.withColumns({"query_dttm": F.lit(dt.datetime(2025, 12, 15, 18, 0, 1)).cast("timestamp_ntz"), "offer_price": F.lit(1).cast("long")})
    outs = [fresh_dir(spark, "dashboard-test") for _ in range(2)]
    for rows, out in zip((offers, offers.union(late)), outs):
        dashboard.refresh_dashboard(rows, dealers, out, AS_OF, model=["m3"])
    for name in dashboard.PRICE_COLUMNS:
        first, second = (spark.read.parquet(f"{out}/{name}") for out in outs)
        assert_same_rows(spark_rows(first), spark_rows(second), name)
        assert first.where("model != 'm3'").isEmpty()


def command(*args, cwd):
    return subprocess.run([sys.executable, "-m", "offerscope", *args], env=dict(os.environ, PYTHONPATH=REPO), cwd=cwd, capture_output=True, text=True, timeout=600)


def test_command_line_takes_report_time_and_filters(spark, sf0001, tmp_path):
    out = str(tmp_path / "active")
    done = command("run", "active_offers", sf0001, "--as-of", AS_OF, "--brand", "boreal", "--out", out, "--master", "local[2]", cwd=tmp_path)
    assert done.returncode == 0, done.stderr[-2000:]
    rows = spark.read.parquet(out)
    assert {r[0] for r in rows.select("brand").distinct().collect()} == {"boreal"}
    seen, made = rows.agg(F.max("last_seen_date"), F.max("updated_at")).first()
    assert seen.date() == dt.date(2025, 12, 15) and made == dt.datetime(2025, 12, 15, 18)
    wrong = command("run", "price_trend", sf0001, "--brand", "boreal", cwd=tmp_path)
    assert wrong.returncode == 2 and "price_trend" in wrong.stderr


def test_json_keeps_microseconds(spark, tmp_path):
    when = dt.datetime(2025, 3, 1, 12, 0, 0, 123456)
    df = spark.createDataFrame([(when, "a"), (None, "b")], "t timestamp_ntz, s string")
    export_json(df, str(tmp_path / "out"))
    assert sorted(read_json_lines(spark, str(tmp_path / "out"), df.schema).collect(), key=str) == sorted(df.collect(), key=str)

"""Layers that grow by many writes: compaction, races, interruptions."""

import datetime as dt

import pytest

from offerscope.plans import storage_jobs as sj
from offerscope.schemas import OFFERS, RAW
from offerscope.sources import layers
from tests.helpers import assert_same_rows, spark_rows

AS_OF = dt.datetime(2025, 3, 10)


def raw_rows(spark, *days):
    """Made-up documents, one per day, counted from the first of January."""
    rows = [("site", dt.datetime(2025, 1, 1) + dt.timedelta(days=d), f"doc {d}", "", "", "", "", "", 0) for d in days]
    return spark.createDataFrame(rows, RAW)


def documents(spark, path):
    return sorted(r["raw_json"] for r in layers.read_layer(spark, path, RAW).collect())


def files(path, month):
    return {f for f in path.glob(f"part=*/month={month}/*.parquet")}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_compacted_layer_holds_the_same_rows(spark, request, scale):
    root = request.getfixturevalue(scale)
    expected = spark.read.schema(OFFERS).parquet(f"{root}/offer_rows.parquet")
    assert_same_rows(spark_rows(sj.compact_layer_job(spark, root)), spark_rows(expected), "compacted")


def test_only_closed_months_are_rewritten(spark, tmp_path):
    path = str(tmp_path)
    for days in ([0, 1, 40], [2, 2, 41], [3, 68], [69]):
        layers.append_layer(raw_rows(spark, *days), path)
    before, march = documents(spark, path), files(tmp_path, 202503)
    assert layers.compact_layer(spark, path, RAW, AS_OF) == [202501, 202502]
    state = layers.layer_state(spark, path)
    assert sorted(state.folders.values()) == [202501, 202502, 202503, 202503]
    assert documents(spark, path) == before and files(tmp_path, 202503) == march
    assert layers.compact_layer(spark, path, RAW, AS_OF) == []
    # A late row is kept, and merged by the next run.
    layers.append_layer(raw_rows(spark, 5), path)
    assert documents(spark, path) == sorted([*before, "doc 5"])
    assert layers.compact_layer(spark, path, RAW, AS_OF) == [202501]
    assert documents(spark, path) == sorted([*before, "doc 5"])
    unused = layers.unused_folders(spark, path)
    assert len(unused) == 7 and all(f.startswith(path) for f in unused)


def test_interrupted_run_neither_loses_nor_doubles(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    for d in (1, 2, 33, 34):
        layers.append_layer(raw_rows(spark, d), path)
    before, commit = documents(spark, path), layers._commit

    def crash(spark_, path_, part, months=(), *args, **kwargs):
        if "month=202502" in months:
            raise RuntimeError("lost the driver")
        commit(spark_, path_, part, months, *args, **kwargs)

    monkeypatch.setattr(layers, "_commit", crash)
    with pytest.raises(RuntimeError):
        layers.compact_layer(spark, path, RAW, AS_OF)
    assert documents(spark, path) == before
    monkeypatch.undo()
    assert layers.compact_layer(spark, path, RAW, AS_OF) == [202502]
    assert documents(spark, path) == before


def test_racing_writers(spark, tmp_path):
    path = str(tmp_path)
    layers.append_layer(raw_rows(spark, 1), path, loads=["a"])
    layers.append_layer(raw_rows(spark, 2), path)
    folders = list(layers.layer_state(spark, path).folders)
    rows = raw_rows(spark, 1, 2)
    # Both compact the same folders, and a row arrives in between.
    layers.rewrite_folders(rows, path, folders)
    layers.append_layer(raw_rows(spark, 3), path)
    layers.rewrite_folders(rows, path, folders)
    assert documents(spark, path) == ["doc 1", "doc 2", "doc 3"]
    # Two writers find that a load is missing; only one of them adds it.
    for part in ("p", "q"):
        months = layers._write_part(raw_rows(spark, 4), path, part, "query_dttm", cluster=False)
        layers._commit(spark, path, part, months, loads=["b"])
    assert not layers.append_layer(raw_rows(spark, 1), path, loads=["a"])
    assert documents(spark, path) == ["doc 1", "doc 2", "doc 3", "doc 4"]


def test_compaction_leaves_expired_rows_out(spark, tmp_path):
    path = str(tmp_path)
    for d in (1, 20, 25, 26, 40):
        layers.append_layer(raw_rows(spark, d), path)
    layers.expire_raw(spark, path, dt.datetime(2025, 2, 25), 30)
    assert documents(spark, path) == ["doc 25", "doc 26", "doc 40"]
    layers.compact_layer(spark, path, RAW, AS_OF)
    assert documents(spark, path) == ["doc 25", "doc 26", "doc 40"]
    assert spark.read.parquet(*[f"{path}/{f}" for f in layers.layer_state(spark, path).folders]).count() == 3


def test_rows_without_a_time_and_empty_writes(spark, tmp_path):
    path = str(tmp_path)
    none = spark.createDataFrame([("site", None, "no time", "", "", "", "", "", 0)], RAW)
    layers.append_layer(none, path)
    layers.append_layer(none.limit(0), path, loads=["empty"])
    layers.append_layer(raw_rows(spark, 1), path)
    assert documents(spark, path) == ["doc 1", "no time"]
    assert not layers.append_layer(none, path, loads=["empty"])
    with pytest.raises(ValueError):
        layers.compact_layer(spark, str(tmp_path / "elsewhere"), RAW, AS_OF)

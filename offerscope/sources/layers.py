"""Stored layers: month-partitioned, time-sorted Parquet folders with a log.

Every write puts its files into a folder of its own,
``part=<id>/month=yyyyMM``, and then adds one row to the layer's log, in
``_commits``. Readers take the log's word for what belongs to the layer, so a
write is seen whole or not at all, a set of files can be replaced by another in
one step, and no file is ever changed or removed. Within a part, tasks write
contiguous time ranges sorted by time: files stay few per month and their
min/max statistics let scans skip row groups. Rows of one load share their
time; they are dealt to tasks by segment and position.

Writers need no lock. The log's rows are read in order, and a row that comes
too late (its load is there already, or what it replaces has been replaced) is
passed over. Whichever of two racing writers wins, no row is lost or doubled.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerscope.functions.time import as_of_or_now, month_of, ts_literal

TS = "query_dttm"

# One row per write. ``loads`` names what the write brings in, ``replaces`` the
# folders that it takes the place of; ``keep_from`` hides older rows.
LOG_SCHEMA = ("committed_at timestamp_ntz, part string, months array<string>, loads array<string>, "
              "replaces array<string>, keep_from timestamp_ntz")


@dataclass
class LayerState:
    """What a layer's log adds up to."""
    # Folders that hold the layer's rows, relative to the layer, with their month.
    folders: dict[str, int] = field(default_factory=dict)
    # Folders that were replaced, expired or lost to another writer.
    unused: set[str] = field(default_factory=set)
    loads: set[str] = field(default_factory=set)
    keep_from: _dt.datetime | None = None


def with_month(df: DataFrame, ts: str = TS) -> DataFrame:
    """Add or recompute the ``month`` partition column from the load time."""
    cols = [c for c in df.columns if c != "month"]
    return df.select(*cols, month_of(F.col(ts)).alias("month"))


def _in_time_ranges(df: DataFrame, ts: str) -> DataFrame:
    """Partition by time, and rows of one time by what tells them apart."""
    names = [c for c in ("brand", "model", "body_id", "offer_number") if c in df.columns]
    return df.repartitionByRange("month", ts, F.xxhash64(*(names or df.columns)))


def _month(folder: str) -> int:
    """The month of a folder; 0 for rows without a time."""
    month = folder.rsplit("=", 1)[1]
    return int(month) if month.isdigit() else 0


def _yyyymm(t: _dt.datetime) -> int:
    return t.year * 100 + t.month


def layer_state(spark: SparkSession, path: str) -> LayerState | None:
    """The state of the layer at ``path``; None if the folder has no log.

    The log has one small row per write, whatever the write's size.
    """
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{path.rstrip('/')}/_commits/*")
        rows = log.orderBy("committed_at", "part").collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    state = LayerState()
    for r in rows:
        new = {f"part={r['part']}/{m}": _month(m) for m in r["months"]}
        if state.loads.intersection(r["loads"]) or not state.folders.keys() >= set(r["replaces"]):
            state.unused |= new.keys()
            continue
        for old in r["replaces"]:
            del state.folders[old]
        state.unused |= set(r["replaces"])
        state.folders |= new
        state.loads |= set(r["loads"])
        if r["keep_from"] is not None:
            state.keep_from = max(filter(None, (state.keep_from, r["keep_from"])))
    if state.keep_from is not None:
        expired = {f for f, month in state.folders.items() if month < _yyyymm(state.keep_from)}
        state.unused |= expired
        state.folders = {f: m for f, m in state.folders.items() if f not in expired}
    return state


def _commit(spark: SparkSession, path: str, part: str, months: Iterable[str] = (), loads: Iterable[str] = (),
            replaces: Iterable[str] = (), keep_from: _dt.datetime | None = None) -> None:
    """Add one row to the log: a folder with a single file, which appears when it is complete.

    ``months`` are names such as ``month=202510``.
    """
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    names = lambda values: F.array(*map(F.lit, sorted(values))).cast("array<string>")
    start = F.lit(None).cast("timestamp_ntz") if keep_from is None else ts_literal(keep_from)
    row = spark.range(1).select(
        ts_literal(now).alias("committed_at"), F.lit(part).alias("part"), names(months).alias("months"),
        names(loads).alias("loads"), names(replaces).alias("replaces"), start.alias("keep_from"))
    (row.coalesce(1).write.mode("errorifexists").parquet(f"{path.rstrip('/')}/_commits/{part}"))


def _write_part(df: DataFrame, path: str, part: str, ts: str, cluster: bool) -> set[str]:
    """Write rows into a new part; returns its month folders."""
    rows = with_month(df, ts)
    rows = _in_time_ranges(rows, ts) if cluster else rows
    folder = f"{path.rstrip('/')}/part={part}"
    rows.sortWithinPartitions("month", ts).write.mode("errorifexists").partitionBy("month").parquet(folder)
    files = df.sparkSession.read.schema(rows.schema).parquet(folder).inputFiles()
    return {f.rsplit("/", 2)[1] for f in files}


def append_layer(df: DataFrame, path: str, ts: str = TS, loads: Sequence[str] = (), cluster: bool = True) -> bool:
    """Append rows to a month-partitioned layer, sorted by time within each file.

    ``month`` is always derived from the load time, so partitions and times
    agree. With ``loads``, names of what the rows come from (a run, a
    micro-batch), the rows are written only if the layer has none of these
    loads yet: repeating a load after a failure never doubles it. Returns
    whether the rows were added. ``cluster`` spreads the rows over tasks by
    time; without it each task writes its own, which suits small batches.
    """
    spark = df.sparkSession
    if loads and (state := layer_state(spark, path)) and state.loads.intersection(loads):
        return False
    part = uuid.uuid4().hex
    _commit(spark, path, part, _write_part(df, path, part, ts, cluster), loads)
    return True


def _scan(spark: SparkSession, path: str, schema: T.StructType, folders: Iterable[str],
          keep_from: _dt.datetime | None, ts: str) -> DataFrame:
    names = schema.fieldNames()
    found = [f"{path.rstrip('/')}/{f}" for f in sorted(folders)]
    if not found:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", path).parquet(*found).select(*names)
    return rows if keep_from is None else rows.where(F.col(ts) >= ts_literal(keep_from))


def read_layer(spark: SparkSession, path: str, schema: T.StructType, since=None,
               ts: str = TS) -> DataFrame:
    """Scan a layer without its expired rows, optionally from ``since`` on.

    A folder without a log is read as a plain table. A ``month`` bound is added
    explicitly next to the time bound: a filter on the timestamp alone cannot
    prune a partition column derived from it. On a layer it prunes whole month
    folders; on a single file it is pushed to the Parquet reader.
    """
    state = layer_state(spark, path)
    if state is None:
        df = spark.read.schema(schema).parquet(path)
    else:
        df = _scan(spark, path, schema, state.folders, state.keep_from, ts)
    if since is not None:
        start = ts_literal(since)
        df = df.where((F.col("month") >= month_of(start)) & (F.col(ts) >= start))
    return df


def expire_raw(spark: SparkSession, path: str, as_of, days: int = 30) -> None:
    """Retention: drop rows with load time before ``as_of - days`` from the layer.

    The bound is a row of the log. Wholly expired months leave the layer, and
    readers skip the older rows of the month that the bound lies in until
    :func:`compact_layer` leaves them out. A row exactly at the bound survives,
    and a later call never brings expired rows back. The files stay where they
    are; :func:`unused_folders` lists those that can go. Derived layers keep
    their history.
    """
    as_of_dt = _dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    _commit(spark, path, uuid.uuid4().hex, keep_from=as_of_dt - _dt.timedelta(days=days))


def rewrite_folders(df: DataFrame, path: str, folders: Sequence[str], ts: str = TS) -> None:
    """Put rows in the place of some of the layer's folders, in one step.

    ``df`` is usually made from their rows. Nothing happens to the layer if
    another writer has replaced any of them in the meantime.
    """
    part = uuid.uuid4().hex
    _commit(df.sparkSession, path, part, _write_part(df, path, part, ts, cluster=True), replaces=folders)


def compact_layer(spark: SparkSession, path: str, schema: T.StructType, as_of=None, ts: str = TS) -> list[int]:
    """Rewrite closed months that several writes left in pieces; returns these months.

    A month is closed if it ended by ``as_of`` (now if not given). Its rows are
    written anew as few time-sorted files, all columns unchanged, and one row
    of the log then puts these in the place of the old ones. A run that is
    interrupted leaves the layer as it was, apart from months already done.
    Rows that arrive during or after a run stay, and the next run merges them.
    Later months are left alone. Old files are not removed, as a query may
    still read them; see :func:`unused_folders`.
    """
    state = layer_state(spark, path)
    if state is None:
        raise ValueError(f"{path} is not a layer: it has no log of writes")
    now = spark.range(1).select(as_of_or_now(as_of)).first()[0]
    done = []
    for month in sorted(set(state.folders.values())):
        folders = [f for f, m in state.folders.items() if m == month]
        if month >= _yyyymm(now) or len(folders) < 2:
            continue
        rows = _scan(spark, path, schema, folders, state.keep_from, ts)
        rewrite_folders(rows, path, folders, ts)
        done.append(month)
    return done


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of the layer that no new reader needs: replaced, expired or
    written by a writer that came too late.

    Whoever owns the storage can remove them once the queries that were running
    at the time have ended.
    """
    state = layer_state(spark, path)
    return [] if state is None else [f"{path.rstrip('/')}/{f}" for f in sorted(state.unused)]

"""Writing pages as WARC archives and reading them back.

Pages are cut into shards where the running sum of their sizes in the order of
page_id passes a multiple of the shard size, so a rerun gives the same files. Each shard is range-sorted and
written in files of a largest compressed size. Files are written under
temporary names; a shard's manifest, renamed last, makes them count.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_warc(pages: DataFrame, folder: str, shard_bytes: int = 256 << 20, file_bytes: int = 64 << 20) -> None:
    """Write a record for every row of `pages` (page_id, url, html) to a new folder.

    Payloads are the html in UTF-8, NULL as an empty one. Of rows with the
    same payload, that with the least page_id is a response and the others are
    revisits of it; of equal rows with one page_id, one is the response. A
    NULL page_id comes last and is never referred to unless all are NULL.
    `folder` is a URI or path that all executors can write. A shard holds
    about `shard_bytes` of html; a file is closed once it has `file_bytes`.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    starts = _shard_starts(pages, shard_bytes)
    first = pages.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    # A revisit's note travels to its page by range, so payloads are shuffled once and never by digest.
    notes = (pages.select("page_id", "sha1").join(first, "sha1").distinct()
             .select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "sha1", "refers_to"))
    rows = pages.withColumn("refers_to", F.lit(None).cast("long")).unionByName(notes)
    count = len(starts) + 1

    @F.pandas_udf("int")
    def shard_of(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, page_id, "right"))

    rows = rows.withColumn("shard", shard_of(F.coalesce("page_id", F.lit((1 << 63) - 1))))
    rows = rows.repartitionById(count, F.col("shard")).sortWithinPartitions("shard", F.col("page_id").asc_nulls_last(), "sha1", F.col("html").isNotNull(), "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, noted = None, None
        for batch in batches:
            for r in batch.to_pylist():
                if out is None or out.shard != r["shard"]:
                    if out:
                        out.commit()
                    out = _Shard(folder, r["shard"], file_bytes)
                if r["html"] is None:
                    noted = [r["page_id"], r["sha1"], r["refers_to"]]
                    continue
                key = [r["page_id"], r["sha1"]]
                to = noted[2] if noted and noted[:2] == key else None
                revisit = noted is not None and noted[:2] == key and (to != r["page_id"] or len(noted) > 3)
                if noted and noted[:2] == key:
                    noted.append("seen")
                out.add(r["page_id"], r["url"], r["html"].encode(), revisit, to)
        if out:
            out.commit()
        yield pa.RecordBatch.from_arrays([pa.array([], pa.int64())], ["shard"])

    rows.mapInArrow(write, "shard long").write.format("noop").mode("overwrite").save()
    fs, path = pyarrow.fs.FileSystem.from_uri(folder)
    fs.create_dir(path, recursive=True)
    with fs.open_output_stream(f"{path}/complete.manifest.json") as out:
        out.write(json.dumps({"files": [], "shards": count}).encode())


def _shard_starts(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """The lowest page_id of every shard but the first.

    A shard has `shard_bytes` of html and at most one page_id more. Only these
    ids reach the driver program: 8 bytes for each shard.
    """
    sizes = (pages.where("page_id is not null").groupBy("page_id").agg(F.sum(F.octet_length("html")).alias("bytes"))
             .repartitionByRange("page_id").withColumn("part", F.spark_partition_id()).checkpoint())
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each partition
    parts = sizes.groupBy("part").agg(F.sum("bytes").alias("sum")).select("part", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    running = Window.partitionBy("part").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before") + F.coalesce(F.sum("bytes").over(running), F.lit(0))
    shards = sizes.join(parts, "part").select("page_id", F.floor(before / shard_bytes).alias("shard"))
    starts = shards.groupBy("shard").agg(F.min("page_id").alias("start")).where("shard > 0").select("start").toPandas()
    return np.sort(starts["start"].to_numpy(np.int64))


class _Shard:
    """The files of one shard. Attempts of a task don't meet: each has its own names."""

    def __init__(self, folder: str, shard: int, file_bytes: int) -> None:
        self.fs, self.folder = pyarrow.fs.FileSystem.from_uri(folder)
        self.fs.create_dir(self.folder, recursive=True)
        self.shard, self.file_bytes = shard, file_bytes
        self.attempt = TaskContext.get().taskAttemptId()
        self.files, self.records, self.buffer = [], 0, io.BytesIO()

    def add(self, page_id: int | None, url: str | None, payload: bytes, revisit: bool, refers_to: int | None) -> None:
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        block = http if revisit else http + payload
        # A header is one line, so line breaks in a URL are escaped.
        uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "")
        head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
                "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}"}
        if revisit:
            head |= {"WARC-Refers-To": f"<urn:page:{'' if refers_to is None else refers_to}>", "WARC-Profile": _REVISIT}
        head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
        text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
        self.buffer.write(gzip.compress(text.encode() + block + b"\r\n\r\n", 6, mtime=0))
        self.records += 1
        if self.buffer.tell() >= self.file_bytes:
            self._close_file()

    def _close_file(self) -> None:
        name = f"shard-{self.shard:06d}-{len(self.files):05d}.warc.gz"
        data = self.buffer.getvalue()
        with self.fs.open_output_stream(f"{self.folder}/_{self.attempt}.{name}", compression=None) as f:
            f.write(data)
        self.files.append({"name": name, "bytes": len(data), "records": self.records, "sha1": hashlib.sha1(data).hexdigest()})
        self.records, self.buffer = 0, io.BytesIO()

    def commit(self) -> None:
        if self.records:
            self._close_file()
        for f in self.files:
            self.fs.move(f"{self.folder}/_{self.attempt}.{f['name']}", f"{self.folder}/{f['name']}")
        name = f"shard-{self.shard:06d}.manifest.json"
        with self.fs.open_output_stream(f"{self.folder}/_{self.attempt}.{name}", compression=None) as out:
            out.write(json.dumps({"files": self.files}).encode())
        self.fs.move(f"{self.folder}/_{self.attempt}.{name}", f"{self.folder}/{name}")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records (RECORD) of the archives that the manifests list.

    Sizes and digests of files, blocks and payloads are checked; a mismatch
    raises an error. An unfinished attempt's files are not read.
    """
    manifests = spark.read.text(f"{folder}/*.manifest.json").select(F.from_json("value", "files array<struct<name string, bytes long, sha1 string>>").alias("m"))
    files = manifests.select(F.inline("m.files"))
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "shard-*.warc.gz").load(folder)
    archives = archives.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content").join(files, "name")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for i in range(batch.num_rows):
                name, content, size, sha1 = (batch.column(c)[i].as_py() for c in ("name", "content", "bytes", "sha1"))
                if len(content) != size or hashlib.sha1(content).hexdigest() != sha1:
                    raise ValueError(f"{name} differs from its manifest")
                yield pa.RecordBatch.from_pylist(list(_records(content)), schema)

    return archives.mapInArrow(parse, RECORD)


def _records(content: bytes) -> Iterator[dict]:
    with gzip.open(io.BytesIO(content)) as f:
        while f.readline():
            head = {}
            while line := f.readline().decode().rstrip("\r\n"):
                key, _, value = line.partition(": ")
                head[key] = value
            block = f.read(int(head["Content-Length"]))
            f.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            kind, found = head["WARC-Type"], head["WARC-Payload-Digest"][5:]
            if head["WARC-Block-Digest"][5:] != digest(block) or kind == "response" and found != digest(payload):
                raise ValueError(f"wrong digest in {head['WARC-Record-ID']}")
            number = lambda key: int(m[1]) if (m := re.search(r":(-?\d+)>", head.get(key, ""))) else None
            yield {"page_id": number("WARC-Record-ID"), "url": head["WARC-Target-URI"] or None, "record_type": kind, "payload_digest": found,
                   "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "refers_to": number("WARC-Refers-To")}

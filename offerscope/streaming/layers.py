"""Streaming maintenance of the derived layers.

The same transforms as the batch loaders run on each micro-batch inside
``foreachBatch``: raw documents are flattened into the offers and
listing-stats layers as they arrive, and fetched pages become raw documents.
Progress lives in the checkpoint, so a restarted query resumes after the last
committed batch; writes are idempotent per batch (see :mod:`.sinks`). Batches
leave small files, which :func:`offerscope.sources.layers.compact_layer` merges
once their month is over.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from offerscope.operators import documents, pages
from offerscope.schemas import PAGES, RAW
from offerscope.sources.layers import with_month
from offerscope.streaming.sinks import batch_name, write_batch


def start_batches(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def file_stream(spark: SparkSession, source, schema, max_files_per_trigger: int | None) -> DataFrame:
    """A streaming DataFrame: ``source`` itself, or a Parquet file stream over a folder."""
    if isinstance(source, DataFrame):
        return source
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def maintain_layers(spark: SparkSession, raw_landing, root: str, checkpoint: str,
                    source: str = documents.DEFAULT_SOURCE, available_now: bool = True,
                    max_files_per_trigger: int | None = None,
                    max_offers: int | None = documents.MAX_OFFERS) -> StreamingQuery:
    """Flatten raw documents arriving in ``raw_landing`` into ``{root}/offers``
    and ``{root}/listing_stats``.

    ``raw_landing`` is a folder of Parquet files with the raw-layer schema, or
    any streaming DataFrame with those columns (a Kafka source parsed with
    ``from_json``, say). Rows are flattened whatever their age: a late load is
    processed like any other and nothing is dropped by a watermark.
    ``max_offers`` bounds the offers stored per document; None stores all.
    """
    stream = file_stream(spark, raw_landing, RAW, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch, checkpoint, batch_id)
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(documents.flatten_offers(rows, source=source, max_offers=max_offers), f"{root}/offers", name)
            stats = with_month(documents.extract_listing_stats(rows))
            write_batch(stats, f"{root}/listing_stats", name)
        finally:
            rows.unpersist()

    return start_batches(stream, handle, checkpoint, available_now)


def ingest_pages(spark: SparkSession, pages_landing, root: str, checkpoint: str,
                 source: str = documents.DEFAULT_SOURCE, available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Turn fetched pages arriving in ``pages_landing`` (a folder of Parquet
    files or a streaming DataFrame of pages) into raw documents in
    ``{root}/raw``; every page's outcome goes to ``{root}/outcomes``.

    Pages without a document are counted as failed outcomes, never errors.
    """
    stream = file_stream(spark, pages_landing, PAGES, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch, checkpoint, batch_id)
        chosen = pages.choose_documents(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(pages.raw_rows(chosen, source), f"{root}/raw", name)
            outcomes = pages.outcome_rows(chosen, keep=("fetched_at",))
            write_batch(outcomes, f"{root}/outcomes", name, ts="fetched_at")
        finally:
            chosen.unpersist()

    return start_batches(stream, handle, checkpoint, available_now)

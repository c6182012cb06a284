"""A stored table of every offer's current state, kept up to date by a stream.

Each micro-batch appends the states of its own offers, which takes no longer
for a long history than for a short one. Readers merge the states of an offer;
after some batches the table is rewritten with one row per offer. Merging does
not depend on order or repetition, so late rows, replays and restarts need no
special care, and nothing is kept in memory between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from offerscope.operators.offer_state import OFFER_STATE_COLUMNS, merge_states, offer_states
from offerscope.schemas import OFFER_STATE, OFFERS
from offerscope.sources.layers import layer_state, read_layer, rewrite_folders
from offerscope.streaming.layers import file_stream, start_batches
from offerscope.streaming.sinks import batch_name, write_batch

# The table is rewritten once it has more folders than this.
MERGE_AFTER = 24


def stored_states(spark: SparkSession, path: str) -> DataFrame:
    """The stored states, several for an offer that several batches had; empty before the first batch."""
    if layer_state(spark, path) is None:
        return spark.createDataFrame([], OFFER_STATE)
    return read_layer(spark, path, OFFER_STATE, ts="last_seen")


def read_offer_state(spark: SparkSession, path: str) -> DataFrame:
    """One current row per offer: when it was seen, its price now and its lowest price."""
    return merge_states(stored_states(spark, path)).select(*OFFER_STATE_COLUMNS)


def update_states(offers: DataFrame, path: str, name: str, merge_after: int = MERGE_AFTER) -> None:
    """Add one batch of offer rows to the stored states, unless the batch ``name`` is in them."""
    spark = offers.sparkSession
    write_batch(offer_states(offers), path, name, "last_seen")
    folders = list(layer_state(spark, path).folders)
    if len(folders) > merge_after:
        rewrite_folders(merge_states(stored_states(spark, path)), path, folders, "last_seen")


def maintain_offer_state(spark: SparkSession, offers_landing, path: str, checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None, merge_after: int = MERGE_AFTER) -> StreamingQuery:
    """Keep the table at ``path`` current from offer rows arriving in
    ``offers_landing``, a folder of Parquet files or a streaming DataFrame."""
    stream = file_stream(spark, offers_landing, OFFERS, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        update_states(batch, path, batch_name(batch, checkpoint, batch_id), merge_after)

    return start_batches(stream, handle, checkpoint, available_now)

"""Idempotent micro-batch writes.

``foreachBatch`` is at-least-once: after a failure the last micro-batch runs
again with the same id. Each batch is therefore a load of the layer, named by
the query and the batch, and a layer takes a load only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from offerscope.sources.layers import append_layer


def batch_name(df: DataFrame, checkpoint: str, batch_id: int) -> str:
    """The name of a micro-batch, by the id that Spark keeps in the query's checkpoint.

    The id outlives restarts, and a new checkpoint has a new one, so a query
    that starts over is not taken for a replay.
    """
    query = df.sparkSession.read.schema("id string").json(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    return f"{query}/{batch_id}"


def write_batch(df: DataFrame, path: str, name: str, ts: str = "query_dttm") -> None:
    """Append one micro-batch's rows to a layer, unless it has them already."""
    append_layer(df, path, ts, loads=[name], cluster=False)

"""Alert rows emitted as loads of offer rows arrive, instead of polling.

Each micro-batch is compared with the stored state of its offers (see
:mod:`.offer_state`), which it then updates:

* an offer without a state raises ``new_offer`` with its first row;
* a row whose previous price is positive and higher raises ``price_drop``,
  unless the row is older than the offer's newest observation.

The alerts of a batch are stored before the state that they depend on changes,
and each is stored once, so a replayed batch neither repeats nor loses alerts.
Padding rows are not offers. Alerts already emitted are not retracted.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerscope.operators.history import TS, URL, change_columns
from offerscope.operators.offer_state import merge_states
from offerscope.schemas import ALERTS, OFFERS
from offerscope.streaming.layers import file_stream, start_batches
from offerscope.streaming.offer_state import stored_states, update_states
from offerscope.streaming.sinks import batch_name, write_batch

_ORDER = (TS, "offer_number", "offer_price")


def new_alerts(offers: DataFrame, states: DataFrame) -> DataFrame:
    """Alerts that a batch of offer rows raises, given what is known of offers before it.

    ``states`` may have several states of an offer, and other offers.
    """
    rows = offers.where(F.col(URL) != "")
    known = merge_states(states.join(rows.select(URL).distinct(), URL, "left_semi"))
    last = known.select(URL, F.struct(F.col("last_seen").alias(TS), "offer_number", F.col("current_price").alias("offer_price")).alias("last"))
    before = Window.partitionBy(URL).orderBy(*_ORDER)
    rows = (rows.withColumns({"nth": F.row_number().over(before), "previous": F.lag("offer_price").over(before), "previous_at": F.lag(F.struct(*_ORDER)).over(before)})
            .join(last, URL, "left"))
    # The row before is the batch's or the stored one, whichever is newer.
    stored = F.col("last").isNotNull() & (F.col("previous_at").isNull() | (F.col("previous_at") < F.col("last")))
    previous = F.coalesce(F.when(stored, F.col("last.offer_price")).otherwise(F.col("previous")), F.lit(0))
    is_new = F.col("last").isNull() & (F.col("nth") == 1)
    is_newest = F.col("last").isNull() | (F.struct(*_ORDER) >= F.col("last"))
    rows = rows.withColumn("previous_price", F.when(is_new, 0).otherwise(previous).cast("bigint"))
    change = change_columns(F.col("offer_price"), F.col("previous_price"))
    kind = F.when(is_new, "new_offer").when(is_newest & (change["is_price_drop"] == 1), "price_drop")
    return rows.withColumn("alert_type", kind).where("alert_type is not null").select(
        "alert_type", URL, "brand", "model", "body_id", "product_name", "creator_name", TS, "previous_price",
        F.col("offer_price").alias("current_price"), change["price_change"].alias("price_change"),
        change["price_change_percent"].alias("price_change_percent"))


def stream_alerts(spark: SparkSession, offers_landing, out_path: str, checkpoint: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run the alert stream from offer rows arriving in ``offers_landing`` (a
    folder of Parquet files or a streaming DataFrame of offer rows).

    Alerts are appended to the layer ``{out_path}/alerts``; the offers' states
    are kept in ``{out_path}/states``.
    """
    stream = file_stream(spark, offers_landing, OFFERS, max_files_per_trigger)
    alerts, states = f"{out_path}/alerts", f"{out_path}/states"

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch, checkpoint, batch_id)
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(new_alerts(rows, stored_states(spark, states)).select(*[c for c in ALERTS.fieldNames() if c != "month"]), alerts, name)
            update_states(rows, states, name)
        finally:
            rows.unpersist()

    return start_batches(stream, handle, checkpoint, available_now)

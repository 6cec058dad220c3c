"""Cart reminders: one for each session that filled a cart and then bought nothing for half an hour.

A session's state is the time of its first cart add and of its first purchase.
The reminder falls due half an hour after the cart add, unless a purchase came
before that, even before the cart add. Time passes by the broker's clock: an
event dated in the future sets off no reminders, and purchases count if they
arrive before the watermark has passed the due time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.operators import curation, metrics
from eventide.sources.sinks import TableTarget, ensure_table, write_batch

PATIENCE_MS = 30 * 60 * 1000
# How long a session is remembered once nothing is due, so that it is not reminded again.
MEMORY_MS = 24 * 60 * 60 * 1000
REMINDER = "session_id string, user_id string, carted_at timestamp, due_at timestamp"
# Times in milliseconds; zero for what has not happened.
STATE = "user_id string, carted long, bought long, reminded boolean"


def _earliest(known: int, times: pd.Series) -> int:
    found = [int(times.min()), known] if len(times) else [known]
    return min((t for t in found if t), default=0)


def _follow(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Update one session's state with its new events, or act on its time being up."""
    user_id, carted, bought, reminded = state.get if state.exists else (None, 0, 0, False)
    for events in () if state.hasTimedOut else batches:
        carts, purchases = (events[events["event_type"] == kind] for kind in ("add_to_cart", "purchase"))
        first = _earliest(carted, carts["at"])
        if first != carted:
            carted, user_id = first, carts.loc[carts["at"].idxmin(), "user_id"]
        bought = _earliest(bought, purchases["at"])
    due, now = carted + PATIENCE_MS, state.getCurrentWatermarkMs()
    waiting = carted > 0 and not reminded and not 0 < bought <= due
    if state.hasTimedOut and not waiting:
        state.remove()
        return
    if waiting and due <= now:
        waiting, reminded = False, True
        times = {name: [pd.Timestamp(at, unit="ms", tz="UTC")] for name, at in (("carted_at", carted), ("due_at", due))}
        yield pd.DataFrame({"session_id": [key[0]], "user_id": [user_id]} | times)
    state.update((user_id, carted, bought, reminded))
    state.setTimeoutTimestamp(due if waiting else max(now, carted, bought) + MEMORY_MS)


def cart_reminders(cleaned_stream: DataFrame, lateness: str = metrics.LATENESS) -> DataFrame:
    """The stream of reminders for a stream of cleaned messages; only cart adds and purchases reach the state.

    Sessions compare byte for byte; events without a session or time are left out.
    """
    events = curation.decode_cleaned(cleaned_stream, ["event_type", "session_id", "user_id"])
    events = events.where(F.col("event_type").isin("add_to_cart", "purchase") & F.col("session_id").isNotNull() & F.col("event_ts").isNotNull())
    at = F.unix_millis(F.least("event_ts", "kafka_ts"))
    events = events.select("session_id", "user_id", "event_type", at.alias("at"), "kafka_ts").withWatermark("kafka_ts", lateness)
    return events.groupBy("session_id").applyInPandasWithState(_follow, REMINDER, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def start_cart_reminders(cleaned_stream: DataFrame, target: TableTarget, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append reminders to a table; a batch that runs again after a restart replaces its own rows."""
    spark, reminders = cleaned_stream.sparkSession, cart_reminders(cleaned_stream)
    ensure_table(spark, target, reminders.schema)
    writer = reminders.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, target, batch_id)).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()

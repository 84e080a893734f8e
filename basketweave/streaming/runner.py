"""Exactly-once delivery of micro-batches into a table store."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from basketweave.sources.table_store import Commit, TableStore

Update = Callable[[Commit, DataFrame], object]


def apply_batch(root: str, update: Update, batch: DataFrame, batch_id: int) -> None:
    """Commit a micro-batch, using its batch id as the store version.

    Spark may replay the last batch after a restart; it is skipped if already committed.
    """
    store = TableStore(batch.sparkSession, root)
    expected = store.next_version()
    if batch_id == expected:
        with store.commit() as commit:
            update(commit, batch)
    elif batch_id != expected - 1:
        raise RuntimeError(
            f"{root} is at version {expected}, but its stream at batch {batch_id}"
        )


def start_stream(
    source: DataFrame, root: str, update: Update, interval: str | None = None
) -> StreamingQuery:
    """Start streaming into the store at ``root``, resuming from the last checkpoint.

    Args:
        update: Writes one micro-batch's changes; see the other modules in this package.
        interval: Trigger interval, such as ``"5 minutes"``. If omitted, the query processes all
            available data and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        source.writeStream.foreachBatch(partial(apply_batch, root, update))
        .option("checkpointLocation", f"{root}/_stream")
        .trigger(**trigger)
        .start()
    )

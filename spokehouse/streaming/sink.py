"""An exactly-once streaming sink for the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokehouse.storage.warehouse import Update, Warehouse

PROGRESS_FOLDER = "_streams"
# Without compaction, frequent micro-batches accumulate small files that every later batch has to open.
BATCHES_PER_COMPACTION = 32


def start_stream(
    name: str,
    source: DataFrame,
    warehouse: Warehouse,
    apply_batch: Callable[[Update, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch of ``source`` to the warehouse, resuming from the checkpoint for ``name``.

    A batch's changes to all tables are committed atomically with its batch ID. If Spark replays the
    batch after a failure, it either was never committed or is detected and skipped.

    The stream stops after processing all available data, unless a trigger ``interval`` such as ``"1 minute"`` is set.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart if the checkpoint is lost. Include the query ID so new batches are not skipped as replays.
        stream_id = f"{name}:{warehouse.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        update = warehouse.begin()
        if batch_id > update.stream_batches.get(stream_id, -1):
            previous_tables = dict(update.tables)
            apply_batch(update, batch_df)
            for table in [
                table
                for table, entry in update.tables.items()
                if entry != previous_tables.get(table)
            ]:
                update.compact(table, after=BATCHES_PER_COMPACTION)
            update.stream_batches[stream_id] = batch_id
            update.publish()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = f"{warehouse.root}/{PROGRESS_FOLDER}/{name}"
    return (
        source.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )

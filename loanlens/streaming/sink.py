"""An exactly-once streaming sink for the store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanlens.errors import InputError
from loanlens.session import STATE_STORE_SETTINGS, default_settings
from loanlens.sources.store import Store, Transaction


def write_to_store(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[Transaction, DataFrame], None],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch`` in its own transaction.

    The batch ID is committed atomically with the data, so a batch replayed after a restart is
    either skipped as already committed or written in full. With a trigger ``interval`` such as
    ``'1 minute'`` the query keeps running; otherwise it stops after processing all available data.
    State is kept in RocksDB unless the session configures another state store provider.
    """
    progress_key = f"stream:{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = store.snapshot().marks.get(progress_key, -1)
        if batch_id < last_committed_id:
            raise InputError(
                f"the checkpoint of stream '{name}' is older than {store.root}"
            )
        if batch_id == last_committed_id:
            # Stateful operators only save their state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction() as transaction:
            write_batch(transaction, batch_df)
            transaction.marks[progress_key] = batch_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with default_settings(stream_df.sparkSession, STATE_STORE_SETTINGS):
        return (
            stream_df.writeStream.foreachBatch(commit_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{store.root}/_streams/{name}")
            .trigger(**trigger)
            .start()
        )

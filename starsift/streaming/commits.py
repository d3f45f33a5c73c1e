"""Exactly-once delivery of micro-batches into a ``Store``."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.scratch import working_tables
from starsift.sinks.store import Store, Transaction

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def commit_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` in one transaction per micro-batch.

    The batch ID is committed with the batch's changes, which makes replays after a restart
    idempotent. Temporary tables are cleaned up after each batch.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with working_tables(), store.transaction() as txn:
            last_query_id, last_batch_id = txn.marks.get(name, (query_id, -1))
            if last_query_id != query_id:
                raise RuntimeError(
                    f"The checkpoint of '{name}' in {store.path} was lost. Reading the input again "
                    "would count it twice; restore the checkpoint or start with a new store."
                )
            if batch_id > last_batch_id:
                process_batch(txn, batch)
                txn.marks[name] = (query_id, batch_id)
            else:
                # Spark saves a batch's aggregation state only if the batch is consumed.
                batch.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.path}/checkpoints/{name}")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, so state can exceed memory.

    Settings already configured on the session are not overridden.
    """
    unset_keys = [
        key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

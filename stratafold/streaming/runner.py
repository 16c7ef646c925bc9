"""File stream sources and exactly-once micro-batch writes to tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stratafold.scratch import scratch_scope
from stratafold.sources.schemas import SCHEMAS, to_ddl
from stratafold.tables import Table, TableSpec, Warehouse
from stratafold.tables.table import CommitMetadata

# Commit metadata key for the ID of the last micro-batch written to a table.
LAST_BATCH_KEY = "last_batch"

# State is never evicted, so store it on disk rather than on the executor heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Sink(NamedTuple):
    """A target table and a function that writes a batch and its metadata in a single commit."""

    spec: TableSpec
    apply: Callable[[Table, DataFrame, CommitMetadata], None]


def make_upsert_sink(spec: TableSpec) -> Sink:
    """Create a sink that upserts batches of complete table rows."""
    return Sink(spec, Table.revise)


def read_source_stream(
    spark: SparkSession, source: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from `path`, using the schema of raw table `source`."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[source])).option(
        "recursiveFileLookup", True
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start(
    stream: DataFrame, warehouse: Warehouse, sinks: Sequence[Sink], every: str | None
) -> StreamingQuery:
    """Start a query that writes each micro-batch to `sinks` in order.

    `every` is the trigger interval. If it is None, the query processes available input and stops.

    Spark may replay a batch after a restart. Each table commits the batch ID with its rows, so a
    replay skips tables that already have the batch. The checkpoint is stored in the warehouse and
    must be kept or deleted together with the tables.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        targets = [(sink, warehouse.table(sink.spec)) for sink in sinks]
        pending = [
            (sink, table)
            for sink, table in targets
            if table.marks.get(LAST_BATCH_KEY, -1) < batch_id
        ]
        with scratch_scope():
            for sink, table in pending:
                sink.apply(table, batch_df, {LAST_BATCH_KEY: batch_id})
        if not pending:
            # Force evaluation, since the state store only commits when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(apply_batch)
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        return writer.start(
            checkpointLocation=f"{warehouse.path}/_streams/{sinks[-1].spec.name}"
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply RocksDB defaults for any state store settings not set on the session."""
    unset_keys = [
        key for key in ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

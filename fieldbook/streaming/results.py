"""Result tables kept current by ``foreachBatch``, exactly once.

Each micro-batch merges its rows into the previous version of the result and
writes the merged table as a new version named by the batch id.  Spark
replays a batch with the same id and the same data after a failure; the
replay reads the newest version *older* than that id and overwrites its own
version, so a batch is never counted twice and readers only ever see
complete versions.

Merges are plain DataFrame plans keyed by grouping, so NULL keys form groups
of their own, like in the batch queries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.operators.merge import latest_committed, latest_per_key, read_latest, write_version
from fieldbook.sources.files import delete_path

#: Session settings for streams that de-duplicate all their input: their state grows with it
#: and is kept on local disk with copies in the checkpoint folder, not in executor memory.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def previous_version(spark: SparkSession, root: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The newest committed version written by a batch before ``batch_id``, or an empty table."""
    older = latest_committed(spark, root, below=batch_id)
    if older is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(older[1])


def versioned_sink(root: str, schema: T.StructType, merge: Merge, keep: int = 2) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging each batch into the versioned result at ``root``.

    After a batch commits, versions that this sink wrote earlier in the same
    run are removed, except the newest ``keep``; a replay after a restart only
    needs the version just before it, so storage stays at a few result copies.
    """
    written: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = previous_version(spark, root, batch_id, schema)
        written.append(write_version(merge(previous, batch).select(*schema.fieldNames()), root, batch_id))
        while len(written) > keep:
            delete_path(spark, written.pop(0))

    return handle


def read_result(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The current result table: the newest complete version."""
    return read_latest(spark, root, schema)


def sum_merge(keys: list[str], counters: list[str]) -> Merge:
    """Merge that adds the batch's ``counters`` to the previous ones per key."""

    def merge(previous: DataFrame, batch: DataFrame) -> DataFrame:
        both = previous.select(*keys, *counters).unionByName(batch.select(*keys, *counters))
        return both.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in counters])

    return merge


def best_merge(keys: list[str], order: list[Column | str]) -> Merge:
    """Merge keeping, per key, the row greatest under ``order`` among the previous and the batch rows."""

    def merge(previous: DataFrame, batch: DataFrame) -> DataFrame:
        return latest_per_key(previous.unionByName(batch.select(*previous.columns)), keys, order)

    return merge


def run_available(writer) -> None:
    """Start a stream that processes everything available now, and wait until it stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def start(writer, interval: str = "1 minute"):
    """Start a stream writer continuously, one micro-batch per ``interval``; returns the query.

    Every writer of this package can run this way or catch up once with
    :func:`run_available`; both resume from the same checkpoint.
    """
    return writer.trigger(processingTime=interval).start()

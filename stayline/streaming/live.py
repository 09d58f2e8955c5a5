"""Write a stream to a stored table, committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stayline.schema import STAY_ID
from stayline.session import (
    SHUFFLE_PARTITIONS,
    default_settings,
    get_storage_partition_count,
)
from stayline.sources.scratch import materialize, scratch_scope
from stayline.sources.table_store import (
    Commit,
    KeyedTable,
    StayTable,
    Table,
    TableStore,
)

# Without a watermark, state outgrows the heap, so keep it on disk in RocksDB with changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class LiveTable:
    """A stream and the stored table that it maintains.

    `root` holds the table and the stream's checkpoint. A new `LiveTable` with the same `root`
    resumes from that checkpoint.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        root: str,
        result: Table,
        write_batch: Callable[[Commit, DataFrame], object],
        helpers: Sequence[Table] = (),
    ) -> None:
        self.root = root
        self.store = TableStore(
            stream_df.sparkSession, f"{root}/tables", [result, *helpers]
        )
        self._stream = stream_df
        self._result = result
        self._write_batch = write_batch

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.store.read(self._result)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query, passing any keyword arguments to `DataStreamWriter.trigger`.

        Batches do not compact earlier commits. Call `store.compact()` periodically while the query runs.
        """
        writer = (
            self._stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self._commit_batch)
        )
        spark = self._stream.sparkSession
        with default_settings(
            spark,
            {
                **_STATE_SETTINGS,
                SHUFFLE_PARTITIONS: str(get_storage_partition_count(spark)),
            },
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, stop, and compact small commits if enough have accumulated."""
        self.start(availableNow=True).awaitTermination()
        self.store.compact()

    def _commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if self.store.last_label() == label:
            # Already committed before a restart, but the batch must still run to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), self.store.commit(label) as commit:
            self._write_batch(commit, batch_df)


def define_upsert_table(
    aggregated_df: DataFrame, root: str, name: str, key_columns: Sequence[str]
) -> LiveTable:
    """Define a live table for a streaming aggregation, where each batch upserts only the changed keys."""
    table = KeyedTable(name, dict(aggregated_df.dtypes), tuple(key_columns))
    return LiveTable(
        aggregated_df,
        root,
        table,
        lambda commit, batch_df: commit.write(table, batch_df),
    )


def define_stay_rebuild_table(
    events_df: DataFrame,
    root: str,
    digests: Table,
    digest: Callable[[DataFrame], DataFrame],
    result: StayTable,
    rebuild: Callable[[DataFrame], DataFrame],
) -> LiveTable:
    """Define a live table that recomputes whole stays, for results that depend on event order.

    A new event may change any of its stay's rows. Each batch is pre-aggregated by `digest` and
    appended to `digests`. `rebuild` then receives all partial aggregates for the affected stays,
    and its output replaces their rows. A whole stay is never held in a single state entry.
    """

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        new_partials_df = commit.write(digests, digest(batch_df))
        affected_stays_df = materialize(
            new_partials_df.select(STAY_ID).distinct(), "stays"
        )
        all_partials_df = live_table.store.read(digests, affected_stays_df).unionByName(
            new_partials_df
        )
        commit.write(result, rebuild(all_partials_df), clear=affected_stays_df)

    live_table = LiveTable(events_df, root, result, write_batch, helpers=[digests])
    return live_table

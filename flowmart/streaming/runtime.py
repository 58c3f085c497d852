"""Shared streaming utilities: deduplication and two exactly-once sinks.

A job stores its table and checkpoint under one `target` directory and resumes from there. `every` is
the trigger interval, for example "30 seconds"; with None, the job processes the available data and stops.

By default no job sets a watermark, because rows must be counted however late they arrive. State therefore
grows with the stream, so it is kept on disk in RocksDB unless the session configures another state store.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowmart.sources.files import Folder
from flowmart.sources.store import Snapshot, open_store
from flowmart.sources.tables import literal_table

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SCHEMA_RECORD = "_schema"
_UNMERGED_PARTS = "unmerged"
_BATCH_ID = "batch_id"


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, including across restarts, in a stream that may have heavily skewed keys.

    A streaming `dropDuplicates` shuffles all duplicates of a key to the same task. To limit skew,
    each Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )["_row_min"]
            yield (
                batch
                if len(first_indices) == len(batch)
                else batch.take(first_indices.combine_chunks())
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


def append_to_table(
    stream_df: DataFrame,
    target: str,
    every: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table. The sink's metadata log hides files from uncommitted micro-batches."""
    _write_schema(stream_df, target)
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", f"{target}/rows")
        .partitionBy(list(partition_by))
    )
    return _start_query(stream_df.sparkSession, writer, target, every)


def read_appended(spark: SparkSession, target: str) -> DataFrame:
    """Read the rows committed by `append_to_table`."""
    return spark.read.schema(_read_schema(spark, target)).parquet(f"{target}/rows")


def latest(name: str) -> Column:
    """Take the value from the latest batch. Use as an `UpsertTable` merge rule when batches hold cumulative totals."""
    return max_by(name, _BATCH_ID)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, updated by upserting micro-batches.

    `merges` maps each non-key column to the aggregate that combines its versions. Each batch appends
    only its own rows as a new part; parts are merged on read and compacted every `max_parts` batches.
    The batch ID is committed with the data, so replays are idempotent.
    """

    keys: tuple[str, ...]
    merges: Mapping[str, Callable[[str], Column]]
    max_parts: int = 32

    def read(self, spark: SparkSession, target: str) -> DataFrame:
        """Read the table as of the last committed micro-batch. It is empty before the first commit."""
        snapshot = open_store(spark, target)
        if _UNMERGED_PARTS not in snapshot:
            return literal_table(spark, [], _read_schema(spark, target))
        df = snapshot.read(_UNMERGED_PARTS)
        return (
            self._merge(df) if len(snapshot.folders(_UNMERGED_PARTS)) > 1 else df
        ).drop(_BATCH_ID)

    def feed(
        self,
        stream_df: DataFrame,
        target: str,
        every: str | None = None,
        aggregate: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Upsert a streaming aggregation, or raw rows that `aggregate` reduces to one row per key in each batch."""

        def upsert_batch(df: DataFrame, batch_id: int) -> None:
            self.merge_batch(
                open_store(df.sparkSession, target),
                aggregate(df) if aggregate else df,
                batch_id,
            )

        # Spark checks for unsupported streaming operations only at execution; this plan is used just for its schema.
        _write_schema(
            (aggregate(stream_df) if aggregate else stream_df).select(
                *self.keys, *self.merges
            ),
            target,
        )
        writer = stream_df.writeStream.outputMode(
            "append" if aggregate else "update"
        ).foreachBatch(upsert_batch)
        return _start_query(stream_df.sparkSession, writer, target, every)

    def merge_batch(self, snapshot: Snapshot, df: DataFrame, batch_id: int) -> Snapshot:
        """Publish a new version containing this batch, unless `snapshot` already includes it."""
        last_batch_id = int(snapshot.label or -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{snapshot.root} holds batch {last_batch_id}, but its stream is back at {batch_id}"
            )
        if batch_id == last_batch_id:
            # A replayed batch must still be executed so that the stream rebuilds its own state.
            df.write.format("noop").mode("append").save()
            return snapshot
        df = df.select(
            *self.keys, *self.merges, lit(batch_id).cast("bigint").alias(_BATCH_ID)
        )
        if (
            _UNMERGED_PARTS in snapshot
            and len(snapshot.folders(_UNMERGED_PARTS)) >= self.max_parts
        ):
            return snapshot.publish(
                {
                    _UNMERGED_PARTS: self._merge(
                        snapshot.read(_UNMERGED_PARTS).unionByName(df)
                    )
                },
                label=str(batch_id),
            )
        return snapshot.publish(append={_UNMERGED_PARTS: df}, label=str(batch_id))

    def _merge(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            merge_fn(name).alias(name) for name, merge_fn in self.merges.items()
        )
        return df.groupBy(*self.keys).agg(*agg_exprs, F.max(_BATCH_ID).alias(_BATCH_ID))


def _write_schema(df: DataFrame, target: str) -> None:
    """Save the schema so that the table can be read before it has any data files."""
    folder = Folder(df.sparkSession, target)
    if not folder.has(_SCHEMA_RECORD):
        folder.create_record(_SCHEMA_RECORD, dict(df.dtypes))


def _read_schema(spark: SparkSession, target: str) -> str:
    return ", ".join(
        f"`{name}` {dtype}"
        for name, dtype in Folder(spark, target).read_record(_SCHEMA_RECORD).items()
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, target: str, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config when it starts, so the defaults can be unset afterwards.
    defaults = _get_missing_state_settings(spark)
    for name, value in defaults.items():
        spark.conf.set(name, value)
    try:
        return writer.option("checkpointLocation", f"{target}/_checkpoint").start()
    finally:
        for name in defaults:
            spark.conf.unset(name)


def _get_missing_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the RocksDB defaults missing from the session, or none if it already sets a state store provider."""
    defaults = (
        dict(_ROCKSDB_CONF)
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
        else {}
    )
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }

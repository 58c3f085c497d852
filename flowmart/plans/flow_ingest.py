"""Full and incremental loads of capture files into the cleaned flow table."""

from __future__ import annotations

import logging
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from flowmart.functions.flows import attack_count
from flowmart.network.cleaning import RETYPED_COLUMNS, ColumnTypes, clean_captures
from flowmart.sources.captures import list_captures, read_lines
from flowmart.sources.catalog import register_snapshot_view
from flowmart.sources.store import Snapshot, open_store

FLOWS = "flows"
LOAD_LOG = "load_log"

_log = logging.getLogger(__name__)


class IngestResult(NamedTuple):
    """The cleaned flow table and the load log rows of rejected captures, each with its `reason`."""

    flows: DataFrame
    rejected: DataFrame


def load_all_captures(
    spark: SparkSession,
    input_folder: str,
    target: str,
    types: ColumnTypes = RETYPED_COLUMNS,
) -> Snapshot:
    """Load all valid captures in a folder, replacing the existing `flows` and `load_log` tables."""
    cleaned = clean_captures(read_lines(spark, input_folder), types)
    return open_store(spark, target).publish(
        {FLOWS: cleaned.flows, LOAD_LOG: cleaned.log}
    )


def ingest_flows(
    spark: SparkSession,
    input_folder: str,
    table: str,
    location: str,
    types: ColumnTypes = RETYPED_COLUMNS,
) -> IngestResult:
    """Load a folder of captures as the catalog table `namespace.table`, stored under `location`.

    The catalog is updated only after all rows are written, and the load is idempotent.
    """
    store = load_all_captures(spark, input_folder, location, types)
    return IngestResult(
        register_snapshot_view(store, FLOWS, table),
        store.read(LOAD_LOG).filter(col("status") == "rejected"),
    )


def load_new_captures(
    spark: SparkSession,
    input_folder: str,
    target: str,
    types: ColumnTypes = RETYPED_COLUMNS,
    captures_per_step: int = 20_000,
) -> Snapshot:
    """Append captures that are not yet in `load_log` to `flows`, each exactly once.

    Flows and log rows are committed together in batches of `captures_per_step` captures. An interrupted run
    loses only the current batch, which the next run reprocesses.
    """
    store = open_store(spark, target)
    captures = list_captures(spark, input_folder)
    if LOAD_LOG in store:
        captures = captures.join(store.read(LOAD_LOG), "file_name", "left_anti")
    pending_paths = (row.path for row in captures.toLocalIterator())
    while (
        batch_paths := list(islice(pending_paths, captures_per_step))
    ) or LOAD_LOG not in store:
        cleaned = clean_captures(read_lines(spark, input_folder, batch_paths), types)
        store = store.publish(append={FLOWS: cleaned.flows, LOAD_LOG: cleaned.log})
        _log.info(
            "version %d of %s takes in %d captures",
            store.version,
            target,
            len(batch_paths),
        )
    return store


def ingest_and_register_flows(
    spark: SparkSession,
    input_folder: str,
    table: str,
    location: str,
    types: ColumnTypes = RETYPED_COLUMNS,
) -> Snapshot:
    """Run `load_new_captures` and register all flows loaded so far in the catalog as `namespace.table`."""
    store = load_new_captures(spark, input_folder, location, types)
    register_snapshot_view(store, FLOWS, table)
    return store


def reconcile_load_log(store: Snapshot) -> DataFrame:
    """Join the load log to each capture's actual row and attack counts in the flow table."""
    file_counts = store.read(FLOWS).groupBy("file_name")
    file_counts = file_counts.agg(
        count("*").alias("table_rows"), attack_count().alias("attack_rows")
    )
    load_log = store.read(LOAD_LOG).drop("reason")
    return load_log.join(file_counts, "file_name", "left").fillna(
        0, ["table_rows", "attack_rows"]
    )

"""Apply a batch of incoming writes to the shop and publish the resulting snapshot."""

from __future__ import annotations

import logging
from collections import ChainMap, defaultdict
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from flowmart.functions.numbers import total
from flowmart.functions.times import instant
from flowmart.operators.changes import diff_snapshots
from flowmart.operators.constraints import TableSpec, require_no_new_violations
from flowmart.operators.relational import global_aggregate, union_all
from flowmart.shop import writes
from flowmart.shop.incoming import StageInput
from flowmart.shop.orders import place_orders
from flowmart.shop.schema import ACCOUNTS, CATALOG, ITEMS, ORDERS, REVIEWS, TABLE_SPECS
from flowmart.sources.store import Snapshot, open_store
from flowmart.sources.tables import TableFolder, Tables
from flowmart.sources.workspace import materialize, scratch_scope

# Insert parent rows before child rows, and apply stock deliveries before the orders that depend on them.
BATCH_STAGES = (
    writes.insert_products,
    writes.insert_accounts,
    writes.insert_reviews,
    writes.soft_delete,
    writes.stock_changes_in_order,
    place_orders,
    writes.insert_order_items,
)
_OTHER_STAGES = (
    writes.insert_orders_returning,
    writes.adjust_stock,
    writes.delete_cascade,
    writes.merge_accounts,
)
STAGES = {stage.__name__: stage for stage in (*BATCH_STAGES, *_OTHER_STAGES)}

# The requests that each stage processes. Stages that share a queue are mutually exclusive within a batch.
_STAGE_INPUTS = {
    "insert_products": StageInput("products", "new_products"),
    "insert_accounts": StageInput("accounts", "new_accounts"),
    "insert_reviews": StageInput("reviews", "change_requests", "kind = 'add_review'"),
    "soft_delete": StageInput(
        "soft_deletes", "change_requests", "kind = 'soft_delete'"
    ),
    "delete_cascade": StageInput(
        "deletes", "change_requests", "kind IN ('delete_product', 'delete_account')"
    ),
    "adjust_stock": StageInput("stock", "change_requests", "kind = 'adjust_stock'"),
    "stock_changes_in_order": StageInput(
        "stock", "change_requests", "kind = 'adjust_stock'"
    ),
    "place_orders": StageInput("orders", "new_orders"),
    "insert_orders_returning": StageInput("orders", "new_orders", "order_id IS NULL"),
    "insert_order_items": StageInput("extra_items", "new_orders"),
}

PROCESSED_REQUESTS = "decided_requests"
REJECTED_REQUESTS = "refused_requests"

_log = logging.getLogger(__name__)


def read_current_state(store: Snapshot, base_tables: Tables) -> Tables:
    """Read the shop tables from a snapshot, falling back to `base_tables` for those that no batch has changed."""
    return ChainMap(
        {
            spec.name: store.read(spec.name)
            for spec in TABLE_SPECS
            if spec.name in store
        },
        base_tables,
    )


def apply_batch(
    spark: SparkSession,
    base_tables: Tables,
    incoming: Tables,
    batch_time: datetime,
    target: str,
    stages: Sequence[writes.Stage] = BATCH_STAGES,
    audit: bool = True,
) -> Snapshot:
    """Run the stages in order, each on the previous stage's output, and publish a single new version.

    `base_tables` is the read-only state before the first batch. Later batches start from the latest
    version in `target`. Append-only tables are not copied: the new version references the existing
    folder, which must therefore be retained, plus a new folder with the appended rows.

    Along with the changed tables, each version appends to `decided_requests`, `refused_requests` and an
    outcome table named after each stage. Each request is processed once across all batches, whether or not
    it is applied. The job is therefore safe to retry from any point, and publishes nothing if there are no
    new requests.

    Stages validate the rows that they insert. With `audit`, all changed rows are also validated against
    the new state, and nothing is published if the batch introduces a new constraint violation.
    """
    queues = [
        _STAGE_INPUTS[stage.__name__].queue
        for stage in stages
        if stage.__name__ in _STAGE_INPUTS
    ]
    if len(set(queues)) < len(queues):
        raise ValueError("these stages would apply the same requests twice")
    store = open_store(spark, target)
    before = read_current_state(store, base_tables)
    changed_tables: dict[str, DataFrame] = {}
    state = ChainMap(changed_tables, before)

    with scratch_scope():
        pending = {
            stage: unprocessed
            for stage in stages
            if (
                unprocessed := _filter_unprocessed_requests(
                    store, stage.__name__, incoming
                )
            )
            is not None
        }
        if not pending:
            _log.info("%s has already decided every request of this batch", target)
            return store

        results: dict[str, writes.Change] = {}
        for stage, requests in pending.items():
            result = results[stage.__name__] = stage(state, requests, batch_time)
            is_reused = audit or len(results) < len(pending)
            for name, df in {**result.replaced, **result.added}.items():
                if is_reused and not (
                    name in result.added and result.added_is_materialized
                ):
                    df = materialize(df)
                changed_tables[name] = (
                    state[name].unionByName(df) if name in result.added else df
                )
        append_only_rows = _get_append_only_rows(list(results.values()))
        if audit:
            changed_keys = _get_changed_keys(before, state, list(results.values()))
            require_no_new_violations(
                before, state, TABLE_SPECS, changed_keys, append_only_rows
            )

        for name in append_only_rows.keys() - store.tables.keys():
            if isinstance(base_tables, TableFolder) and (
                folder := base_tables.folder(name)
            ):
                store = store.with_base(name, folder, base_tables[name].schema)
        appends = {name: df for name, df in append_only_rows.items() if name in store}
        overwrites = {
            name: df for name, df in changed_tables.items() if name not in appends
        }
        return store.publish(
            overwrites, appends | _build_log_tables(results, pending, batch_time)
        )


def compute_table_totals(shop: Tables) -> DataFrame:
    """Return the `row_count` and `control_total` per `table_name`, for batch reconciliation."""
    total_exprs = {
        CATALOG.name: total("stock_quantity"),
        REVIEWS.name: total("rank"),
        ACCOUNTS.name: count_if("deleted"),
        ORDERS.name: total("total_amount"),
        ITEMS.name: total("quantity"),
    }
    return union_all(
        shop[name].agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            total_expr.cast("decimal(38,2)").alias("control_total"),
        )
        for name, total_expr in total_exprs.items()
    )


def compute_control_totals(before: Tables, after: Tables) -> DataFrame:
    """Return each table's row counts in `before` and `after`, and its control total in `after`."""
    counts_before = (
        when(
            col("table_name") == spec.name,
            global_aggregate(before[spec.name], count("*")),
        )
        for spec in TABLE_SPECS
    )
    return compute_table_totals(after).select(
        "table_name",
        coalesce(*counts_before).alias("rows_before"),
        col("row_count").alias("rows_after"),
        "control_total",
    )


def build_change_feed(before: Tables, after: Tables, changed_keys: Tables) -> DataFrame:
    """Build a change feed for downstream systems by diffing two states on the given primary keys of each table."""

    def diff_table(spec: TableSpec) -> DataFrame:
        before_df, after_df = (
            state[spec.name].join(
                changed_keys[spec.name], list(spec.primary_key), "left_semi"
            )
            for state in (before, after)
        )
        return diff_snapshots(before_df, after_df, spec).select(
            lit(spec.name).alias("table_name"), "*"
        )

    return union_all(
        diff_table(spec) for spec in TABLE_SPECS if spec.name in changed_keys
    )


def _filter_unprocessed_requests(
    store: Snapshot, stage_name: str, incoming: Tables
) -> Tables | None:
    """Filter out already processed requests. Return None if the stage has run before and has no new requests."""
    stage_input = _STAGE_INPUTS.get(stage_name)
    if stage_input is None or PROCESSED_REQUESTS not in store:
        return incoming
    unprocessed = stage_input.without(
        incoming,
        store.read(PROCESSED_REQUESTS).filter(col("queue") == stage_input.queue),
    )
    return (
        None
        if stage_name in store and stage_input.request_ids(unprocessed).isEmpty()
        else unprocessed
    )


def _get_changed_keys(
    before: Tables, after: Tables, results: Sequence[writes.Change]
) -> Tables:
    """Return the primary keys of all rows that may have been inserted, updated or deleted, by table."""
    changed_keys = {}
    for spec in TABLE_SPECS:
        changed_dfs = [
            result.added[spec.name] for result in results if spec.name in result.added
        ]
        for result in results:
            if spec.name in result.touched:
                changed_dfs.append(result.touched[spec.name])
            elif spec.name in result.replaced:
                changed_dfs += before[spec.name], after[spec.name]
        if changed_dfs:
            keys_df = union_all(df.select(*spec.primary_key) for df in changed_dfs)
            changed_keys[spec.name] = (
                materialize(keys_df)
                if any(spec.name in result.replaced for result in results)
                else keys_df
            )
    return changed_keys


def _get_append_only_rows(results: Sequence[writes.Change]) -> dict[str, DataFrame]:
    """Return the inserted rows for each table that no stage has overwritten."""
    inserts_by_table = defaultdict(list)
    for result in results:
        for name, df in result.added.items():
            inserts_by_table[name].append(df)
    overwritten_tables = {name for result in results for name in result.replaced}
    return {
        name: union_all(dfs)
        for name, dfs in inserts_by_table.items()
        if name not in overwritten_tables
    }


def _build_log_tables(
    results: dict[str, writes.Change],
    requests: dict[writes.Stage, Tables],
    batch_time: datetime,
) -> Tables:
    logs = {stage_name: result.outcomes for stage_name, result in results.items()}
    rejected_dfs = [
        result.refused.toDF("row_id", "reason").select(
            lit(stage_name).alias("stage"), "*"
        )
        for stage_name, result in results.items()
        if result.refused is not None
    ]
    processed_dfs = [
        stage_input.request_ids(incoming).select(
            lit(stage_input.queue).alias("queue"), "request_id"
        )
        for stage, incoming in requests.items()
        if (stage_input := _STAGE_INPUTS.get(stage.__name__))
    ]
    logs |= {
        name: union_all(dfs)
        for name, dfs in {
            REJECTED_REQUESTS: rejected_dfs,
            PROCESSED_REQUESTS: processed_dfs,
        }.items()
        if dfs
    }
    return {
        name: df.withColumn("batch_time", instant(batch_time))
        for name, df in logs.items()
    }

"""End-to-end shop pipeline on one set of catalog tables: load, apply changes and write reports.

All state is stored under one `location`, so each phase can be run separately, even in a new session.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowmart.operators.relational import union_all
from flowmart.plans.shop_changes import BATCH_STAGES, apply_batch, compute_table_totals
from flowmart.plans.shop_load import get_changes_folder, load_shop, open_loaded_shop
from flowmart.plans.shop_reports import compute_report_totals, write_shop_reports
from flowmart.shop.schema import TABLE_SPECS
from flowmart.shop.writes import Stage
from flowmart.sources.catalog import register_snapshot_view
from flowmart.sources.store import open_store
from flowmart.sources.tables import QUALIFIED_NAMES, Tables


def open_shop(spark: SparkSession, location: str, prefix: str = "") -> Tables:
    """Register the latest version of the five shop tables under `location` in the catalog and return them."""
    shop = open_loaded_shop(spark, location, prefix)
    changes_store = open_store(spark, get_changes_folder(location))
    for spec in TABLE_SPECS:
        if spec.name in changes_store:
            register_snapshot_view(
                changes_store, spec.name, prefix + spec.qualified_name
            )
    return shop


def change_shop(
    spark: SparkSession,
    incoming: Tables,
    batch_time: datetime,
    location: str,
    prefix: str = "",
    stages: Sequence[Stage] = BATCH_STAGES,
) -> Tables:
    """Apply a batch to a loaded shop, publish its tables atomically and point the catalog names at the new version."""
    apply_batch(
        spark,
        open_shop(spark, location, prefix),
        incoming,
        batch_time,
        get_changes_folder(location),
        stages,
    )
    return open_shop(spark, location, prefix)


def run_lifecycle(
    spark: SparkSession,
    source: Tables,
    incoming: Tables,
    batch_time: datetime,
    location: str,
    prefix: str = "",
) -> DataFrame:
    """Run the load, change and report phases, resuming from where a previous run stopped.

    Returns the `row_count` and `control_total` of each table or report, by `phase` and `name`.
    """
    progress = open_store(spark, f"{location}/progress")
    if "loaded" not in progress:
        progress = progress.publish(
            {
                "loaded": compute_table_totals(
                    load_shop(spark, source, location, prefix).tables
                )
            }
        )
    shop = change_shop(spark, incoming, batch_time, location, prefix)
    totals_by_phase = {
        "loaded": progress.read("loaded"),
        "changed": compute_table_totals(shop),
        "reported": compute_report_totals(
            write_shop_reports(spark, shop, f"{location}/reports")
        ),
    }
    totals_df = union_all(
        df.toDF("name", "row_count", "control_total").select(
            lit(phase).alias("phase"), "*"
        )
        for phase, df in totals_by_phase.items()
    )
    return totals_df.replace(QUALIFIED_NAMES, subset="name")

"""Export the flow table as CSV files for bulk import into a database.

Every file is UTF-8 with a header. Nulls are written as empty fields and empty strings as `""`. Strings with a
comma, quote or line break are quoted, embedded quotes are doubled, and backslashes are literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowmart.sources.files import escape_glob
from flowmart.sources.store import open_store
from flowmart.sources.tables import FLOW_COLUMNS, SCHEMAS
from flowmart.sources.workspace import make_unique_name

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_flows(
    flows: DataFrame, output_folder: str, rows_per_file: int = 2_000_000
) -> str:
    """Write a new export under `output_folder`, publish it as the current export, and return its path.

    An incomplete export is never published. Multiline CSV files are not splittable
    on read, so each file is capped at `rows_per_file` rows.
    """
    store = open_store(flows.sparkSession, output_folder)
    export_name = make_unique_name("export")
    flows.select(*FLOW_COLUMNS).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=rows_per_file
    ).csv(f"{output_folder}/{export_name}")
    store.publish(label=export_name)
    return f"{output_folder}/{export_name}"


def read_export(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the current export using the flow table's schema."""
    export_name = open_store(spark, output_folder).label
    if export_name is None:
        raise FileNotFoundError(f"{output_folder} holds no finished export")
    # Use a unique nullValue: with the empty default, the reader also parses quoted empty strings as null.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        nullValue=make_unique_name("null"),
    )
    return reader.schema(SCHEMAS["network_traffic"]).csv(
        escape_glob(f"{output_folder}/{export_name}")
    )

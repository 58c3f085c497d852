"""Input table schemas and readers. Each table is a file or folder named `<name>.parquet` in the data folder.

Pass `catalog:<prefix>` instead of a folder to read the loaded catalog tables by their prefixed `QUALIFIED_NAMES`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from flowmart.sources.files import Folder, escape_glob

Tables = Mapping[str, DataFrame]

# The 49 fields of a flow record and their storage types, using the sensor's field names and order.
SENSOR_FIELDS = {
    "srcip": "string",
    "sport": "string",
    "dstip": "string",
    "dsport": "string",
    "proto": "string",
    "state": "string",
    "dur": "float",
    "sbytes": "int",
    "dbytes": "int",
    "sttl": "int",
    "dttl": "int",
    "sloss": "int",
    "dloss": "int",
    "service": "string",
    "Sload": "double",
    "Dload": "double",
    "Spkts": "int",
    "Dpkts": "int",
    "swin": "int",
    "dwin": "int",
    "stcpb": "bigint",
    "dtcpb": "bigint",
    "smeansz": "int",
    "dmeansz": "int",
    "trans_depth": "int",
    "res_bdy_len": "int",
    "Sjit": "double",
    "Djit": "double",
    "Stime": "double",
    "Ltime": "double",
    "Sintpkt": "double",
    "Dintpkt": "double",
    "tcprtt": "double",
    "synack": "double",
    "ackdat": "double",
    "is_sm_ips_ports": "int",
    "ct_state_ttl": "int",
    "ct_flw_http_mthd": "int",
    "is_ftp_login": "int",
    "ct_ftp_cmd": "int",
    "ct_srv_src": "int",
    "ct_srv_dst": "int",
    "ct_dst_ltm": "int",
    "ct_src_ltm": "int",
    "ct_src_dport_ltm": "int",
    "ct_dst_sport_ltm": "int",
    "ct_dst_src_ltm": "int",
    "attack_cat": "string",
    "Label": "int",
}
FLOW_COLUMNS = {
    name.lower(): stored_type for name, stored_type in SENSOR_FIELDS.items()
}

TABLE_COLUMNS = {
    "network_traffic": FLOW_COLUMNS,
    "flow_lines": {"line_id": "bigint", "file_name": "string", "raw_line": "binary"},
    "product_catalog": {
        "id": "bigint",
        "name": "string",
        "description": "string",
        "category": "string",
        "price": "decimal(10,2)",
        "stock_quantity": "int",
    },
    "product_reviews": {
        "id": "bigint",
        "product_id": "bigint",
        "customer_id": "bigint",
        "review": "string",
        "rank": "smallint",
    },
    "customer_accounts": {
        "id": "bigint",
        "name": "string",
        "email": "string",
        "passwd_hash": "string",
        "created_at": "timestamp_ntz",
        "deleted": "boolean",
    },
    "shop_orders": {
        "id": "string",
        "customer_id": "bigint",
        "order_date": "timestamp",
        "total_amount": "decimal(10,2)",
    },
    "order_items": {
        "order_id": "string",
        "product_id": "bigint",
        "quantity": "int",
        "price": "decimal(10,2)",
    },
    "new_products": {
        "request_id": "bigint",
        "name": "string",
        "description": "string",
        "category": "string",
        "price": "decimal(14,2)",
        "stock_quantity": "bigint",
    },
    "new_accounts": {
        "request_id": "bigint",
        "name": "string",
        "email": "string",
        "passwd_hash": "string",
    },
    "new_orders": {
        "request_id": "bigint",
        "sent_at": "timestamp",
        "order_id": "string",
        "customer_id": "bigint",
        "total_amount": "decimal(14,2)",
    },
    "new_order_items": {
        "line_id": "bigint",
        "request_id": "bigint",
        "product_id": "bigint",
        "quantity": "bigint",
        "price": "decimal(14,2)",
    },
    "change_requests": {
        "request_id": "bigint",
        "sent_at": "timestamp",
        "kind": "string",
        "product_id": "bigint",
        "customer_id": "bigint",
        "delta": "int",
        "review": "string",
        "rank": "int",
    },
}
SCHEMAS = {
    table: ", ".join(map(" ".join, columns.items()))
    for table, columns in TABLE_COLUMNS.items()
}

QUALIFIED_NAMES = {
    "network_traffic": "network.network_traffic",
    "product_catalog": "products.catalog",
    "product_reviews": "products.reviews",
    "customer_accounts": "customers.accounts",
    "shop_orders": "sales.orders",
    "order_items": "sales.order_items",
}
CATALOG_PREFIX = "catalog:"

# Approximate input size of each micro-batch when processing a backlog.
BYTES_PER_BATCH = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids opening files for schema inference."""
    if data_dir.startswith(CATALOG_PREFIX):
        return spark.table(
            data_dir.removeprefix(CATALOG_PREFIX) + QUALIFIED_NAMES[name]
        ).select(*TABLE_COLUMNS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def read_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flow table without filling missing `attack_cat` values."""
    return read_table(spark, data_dir, "network_traffic")


class TableFolder(Mapping[str, DataFrame]):
    """A mapping of the named tables in a data folder. Tables load lazily, so unused ones need not exist."""

    def __init__(
        self, spark: SparkSession, data_dir: str, names: Iterable[str]
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._names = tuple(names)
        self._read = cache(partial(read_table, spark, data_dir))

    def folder(self, name: str) -> str | None:
        """Return the table's storage location, or None for a view."""
        if not self._data_dir.startswith(CATALOG_PREFIX):
            return f"{self._data_dir}/{name}.parquet"
        table = self._data_dir.removeprefix(CATALOG_PREFIX) + QUALIFIED_NAMES[name]
        details = self._spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:table)", {"table": table}
        ).collect()
        return next((value for key, value, _ in details if key == "Location"), None)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(name)
        return self._read(name)

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def create_file_stream_reader(
    spark: SparkSession, bytes_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that ingests files of any age. By default, Spark skips files over a week old."""
    return spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream, including files that arrive later."""
    basename = f"{name}.parquet"
    # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
    pattern = (
        f"{{{basename}}}" if Folder(spark, data_dir).has_file(basename) else basename
    )
    return (
        create_file_stream_reader(spark, bytes_per_batch)
        .schema(SCHEMAS[name])
        .parquet(f"{escape_glob(data_dir)}/{pattern}")
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small typed DataFrame, embedded in the query plan as a local relation of known size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )

"""Readers for capture files: headerless Latin-1 CSV with one 49-field flow record per line.

A capture is a file identified by its path relative to the input folder. A large capture may instead be
split across the files of a `<name>.parts` folder. Captures must appear atomically: names starting with
`.` or `_` are ignored, so upload under such a name and then rename. If a capture's own name would be
ignored or rejected for this or any other reason, it is stored under the name from `escape_file_name`.

Lines are read as bytes and parsed with Spark's CSV parser in a second step. This preserves the raw bytes
for quarantine and distinguishes lines with too many fields from lines with too few.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    decode,
    from_csv,
    inline,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    transform,
    trim,
    url_decode,
    when,
)

from flowmart.functions.logic import any_of
from flowmart.operators.columns import (
    apply_inferred_types,
    infer_types,
    normalize_names,
)
from flowmart.sources.files import Folder, escape_glob
from flowmart.sources.tables import (
    BYTES_PER_BATCH,
    FLOW_COLUMNS,
    SENSOR_FIELDS,
    create_file_stream_reader,
    literal_table,
)

# Strings that are parsed as null, like an empty field, whether quoted or not.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_ESCAPED_SUFFIX = ".escaped"

# Without an explicit lineSep, the reader would also split on a carriage return inside a field.
_TEXT_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}
_TEXT_SCHEMA = ", ".join(f"{name} string" for name in SENSOR_FIELDS)
_QUOTED_PATTERN = '(?:"[^"]*+")++'
_NULL_MARKER_PATTERN = (
    rf"""(?<quote>"?)(?:{"|".join(map(re.escape, NULL_MARKERS))})\k<quote>(?=,|\z)"""
)
_NULL_OR_QUOTED_FIELD_PATTERN = (
    rf"(?<comma>\A|,)(?:{_NULL_MARKER_PATTERN}|(?<quoted>{_QUOTED_PATTERN}))"
)
_EXTRA_FIELDS_PATTERN = rf"\A(?:(?:{_QUOTED_PATTERN})?+[^,]*+,){{{len(SENSOR_FIELDS)}}}"


class TextScan(NamedTuple):
    """Flow records with string columns, and the lines rejected for having too many fields."""

    rows: DataFrame
    surplus_lines: DataFrame


class InferredScan(NamedTuple):
    """Flow records cast to their inferred types, and an inference report with one row per column."""

    rows: DataFrame
    columns: DataFrame


def escape_file_name(name: str) -> str:
    """Reversibly encode `name` so that it is valid on any file system and Spark reads the file as plain text."""
    return (
        re.sub(r"\A[._]", lambda match: f"%{ord(match[0]):X}", quote(name, safe=""))
        + _ESCAPED_SUFFIX
    )


def list_captures(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file_name` and relative `path` of every non-empty capture without opening any files."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escape_glob(folder))
    )
    path = regexp_replace(
        _relative_path(spark, folder), r"(?<=\.parts)/[^/]*+\z", ""
    ).alias("path")
    return files.select(_capture_name(spark, folder), path).distinct()


def read_lines(
    spark: SparkSession, folder: str, paths: Iterable[str] | None = None
) -> DataFrame:
    """Read lines as `file_name` and `raw_line` from `paths` relative to `folder`, or from all captures by default."""
    input_paths = [folder] if paths is None else [f"{folder}/{path}" for path in paths]
    return _to_capture_lines(
        spark.read.text([escape_glob(path) for path in input_paths], **_TEXT_OPTIONS),
        folder,
    )


def stream_lines(
    spark: SparkSession, folder: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream capture lines as files arrive, with the same schema as `read_lines`."""
    return _to_capture_lines(
        create_file_stream_reader(spark, bytes_per_batch).text(
            escape_glob(folder), **_TEXT_OPTIONS
        ),
        folder,
    )


def split_fields(lines: DataFrame) -> DataFrame:
    """Parse `raw_line` into 49 string columns and add the `blank` and `surplus` flags.

    Short lines are padded with nulls. All fields are null for blank lines and lines with too many fields.
    """
    text = decode("raw_line", "ISO-8859-1")
    is_blank = trim(col("raw_line").cast("string")) == ""
    flagged = lines.withColumns({"blank": is_blank, "surplus": _has_extra_fields(text)})
    csv_line = when(~col("blank") & ~col("surplus"), _strip_null_markers(text))
    record = from_csv(csv_line, _TEXT_SCHEMA, {"escape": '"'})
    # The generator blocks predicate pushdown, which would re-parse the line for each field a filter references.
    return normalize_names(flagged.select("*", inline(array(record))))


def scan_text(spark: SparkSession, folder: str) -> TextScan:
    """Read captures as `file_name` plus 49 untrimmed string columns."""
    lines = split_fields(read_lines(spark, folder)).filter(~col("blank"))
    return TextScan(
        rows=lines.filter(~col("surplus")).select("file_name", *FLOW_COLUMNS),
        surplus_lines=lines.filter("surplus").select("file_name", "raw_line"),
    )


def scan_inferred(spark: SparkSession, folder: str) -> InferredScan:
    """Read captures and cast each column to the narrowest type that fits all of its values."""
    text_df = scan_text(spark, folder).rows
    report = infer_types(text_df, list(FLOW_COLUMNS))
    report_rows = report.collect()
    typed_df = apply_inferred_types(
        text_df, {row.column_name: row.inferred_type for row in report_rows}
    )
    return InferredScan(typed_df, literal_table(spark, report_rows, report.schema))


def _has_extra_fields(text: Column) -> Column:
    comma_count = octet_length(text) - octet_length(replace(text, lit(",")))
    return (comma_count >= len(SENSOR_FIELDS)) & text.rlike(_EXTRA_FIELDS_PATTERN)


def _strip_null_markers(text: Column) -> Column:
    """Replace null markers with empty fields.

    Few lines contain a marker, so a substring pre-check is much cheaper than testing all 49 fields.
    """
    minimal_markers = [
        marker
        for marker in NULL_MARKERS
        if not any(other in marker for other in NULL_MARKERS if other != marker)
    ]
    stripped = regexp_replace(text, _NULL_OR_QUOTED_FIELD_PATTERN, "${comma}${quoted}")
    return when(
        any_of(text.contains(marker) for marker in minimal_markers), stripped
    ).otherwise(text)


def _to_capture_lines(text_lines: DataFrame, folder: str) -> DataFrame:
    # The text source returns each line's bytes undecoded, so the cast is lossless.
    raw = col("value").cast("binary")
    without_trailing_cr = when(
        col("value").endswith("\r"), substring(raw, 1, length(raw) - 1)
    ).otherwise(raw)
    return text_lines.select(
        _capture_name(text_lines.sparkSession, folder),
        without_trailing_cr.alias("raw_line"),
    )


def _capture_name(spark: SparkSession, folder: str) -> Column:
    def unescape_name(name: Column) -> Column:
        return when(
            name.endswith(_ESCAPED_SUFFIX),
            _percent_decode(left(name, length(name) - len(_ESCAPED_SUFFIX))),
        ).otherwise(name)

    def strip_part_suffix(path: Column) -> Column:
        return when(
            path.contains(".parts/"), regexp_replace(path, r"\.parts/[^/]*+\z", "")
        ).otherwise(path)

    # This runs for every line. Wrapping the value in an array stops Spark from re-evaluating each step in the next.
    return transform(
        transform(array(_relative_path(spark, folder)), strip_part_suffix),
        unescape_name,
    )[0].alias("file_name")


def _relative_path(spark: SparkSession, folder: str) -> Column:
    """Extract the decoded path relative to the input folder from the source file's URL."""
    scheme_pattern = "[^/]*+(?://[^/]*+)?+"
    folder_pattern = "/[^/]++" * Folder(spark, folder).depth
    return _percent_decode(
        regexp_extract(
            "_metadata.file_path", rf"\A{scheme_pattern}{folder_pattern}/(.+)", 1
        )
    )


def _percent_decode(percent_encoded: Column) -> Column:
    return url_decode(replace(percent_encoded, lit("+"), lit("%2B")))

"""Tests for reading capture files. All lines, including the malformed ones, are synthetic."""

import csv
import gzip

from hypothesis import given, settings
from hypothesis import strategies as st

from flowmart.network import lookups
from flowmart.sources.captures import (
    NULL_MARKERS,
    escape_file_name,
    list_captures,
    read_lines,
    scan_inferred,
    scan_text,
    split_fields,
)
from flowmart.sources.tables import FLOW_COLUMNS, literal_table
from tests.support import (
    make_capture_line,
    rows,
    sorted_rows,
    sql_rows,
    write_capture,
    write_tables,
)


def split_by_python(raw_line):
    """Parse a line into 49 fields with Python's CSV reader. Return None if it is blank or has extra fields."""
    fields = next(csv.reader([raw_line.decode("latin-1")]), [])
    if not raw_line.strip(b" ") or len(fields) > 49:
        return None
    return tuple(
        None if field in ("", *NULL_MARKERS) else field
        for field in fields + [""] * (49 - len(fields))
    )


def test_text_scan_preserves_raw_values(spark, tmp_path):
    extra_field_line = make_capture_line(srcip="surplus") + b","
    lines = [
        make_capture_line(srcip="télé", sport='"a,""b"""', dstip=" NA", label="NA"),
        b"",
        b"   ",
        b'#N/A,"",back\\slash',
        b"\t",
        b'"a\rb"',
        extra_field_line,
    ]
    write_capture(tmp_path / "one.csv", lines, line_end=b"\r\n")
    scan = scan_text(spark, str(tmp_path))
    assert scan.rows.columns == ["file_name", *FLOW_COLUMNS]
    assert rows(scan.rows, "srcip", "sport", "dstip", "label") == [
        ("télé", 'a,"b"', " NA", None),
        (None, None, "back\\slash", None),
        ("\t", None, None, None),
        ("a\rb", None, None, None),
    ]
    assert rows(scan.surplus_lines) == [("one.csv", extra_field_line)]


def test_inferred_scan_returns_typed_rows(spark, tmp_path):
    write_capture(tmp_path / "a.csv", [make_capture_line(sport=80, dur=1, sbytes=" 5")])
    write_capture(tmp_path / "b.csv", [make_capture_line(sport="-", dur="2.5")])
    scan = scan_inferred(spark, str(tmp_path))
    assert sorted_rows(scan.rows, "sport", "dur", "sbytes") == [
        ("-", 2.5, None),
        ("80", 1.0, 5),
    ]
    assert rows(scan.columns)[6:8] == [
        (7, "dur", "fractional", 0, 2),
        (8, "sbytes", "integer", 1, 1),
    ]


def test_captures_are_named_by_relative_path(spark, tmp_path):
    input_dir = tmp_path / "in [box]"
    files = ["a b+%41{é}.csv", "day1/part-1.csv", "day1/x.csv", "day2/x.csv"]
    for name in (
        *files,
        "big.csv.parts/0",
        "big.csv.parts/1",
        "_upload",
        "_unfinished.parts/0",
    ):
        write_capture(input_dir / name, [b"line"])
    (input_dir / "packed.csv.gz").write_bytes(gzip.compress(b"line\n"))

    paths = {name: name for name in (*files, "packed.csv.gz")} | {
        "big.csv": "big.csv.parts"
    }
    assert sorted_rows(list_captures(spark, str(input_dir))) == sorted(paths.items())
    expected = [(name, b"line") for name in sorted([*paths, "big.csv"])]
    assert sorted_rows(read_lines(spark, f"file://{input_dir}/")) == expected
    assert (
        sorted_rows(read_lines(spark, str(input_dir), [files[0], "big.csv.parts"]))
        == expected[:3]
    )


_TEXT = st.text(alphabet=" ,\"\\#\t'aé\x85", max_size=4) | st.sampled_from(
    [*NULL_MARKERS, ",NA,"]
)
_QUOTED_FIELD = _TEXT.map(lambda text: '"' + text.replace('"', '""') + '"')
_UNQUOTED_FIELD = _TEXT.map(lambda text: text.replace('"', "").replace(",", ""))
_LINES = st.builds(
    lambda fields, padding: ",".join(fields[:3] + ["x"] * padding + fields[3:]).encode(
        "latin-1"
    ),
    st.lists(_QUOTED_FIELD | _UNQUOTED_FIELD, max_size=6),
    st.sampled_from([0, 44, 46]),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(lines=st.lists(_LINES, min_size=60, max_size=60))
def test_split_fields_matches_python_csv_reader(spark, lines):
    parsed_df = split_fields(
        literal_table(spark, enumerate(lines), "number int, raw_line binary")
    )
    expected = [
        (line_number, *fields)
        for line_number, fields in enumerate(map(split_by_python, lines))
        if fields
    ]
    assert (
        rows(parsed_df.filter("NOT blank AND NOT surplus"), "number", *FLOW_COLUMNS)
        == expected
    )


def test_archived_fields_match_python_csv_reader(spark, folder):
    lines = sql_rows(
        folder, "SELECT line_id, raw_line FROM flow_lines ORDER BY line_id"
    )
    expected = [
        (line_id, *fields)
        for line_id, raw_line in lines
        if (fields := split_by_python(raw_line))
    ]
    assert sorted_rows(lookups.archived_fields(spark, folder)) == expected

    preview = rows(lookups.archive_preview(spark, folder))
    assert len(preview) == 5 and set(preview) <= set(expected)

    assert sorted_rows(lookups.archived_measures(spark, folder), "line_id") == [
        row[:1] for row in expected
    ]


def test_archived_measures_are_cast_to_numeric_types_or_null(spark, tmp_path):
    # The malformed values are synthetic.
    valid_line = make_capture_line(
        dur=" 1.5",
        sbytes="+7",
        dbytes="-2147483648",
        stime="1e9",
        ltime=".25",
        label="1",
    )
    malformed_line = make_capture_line(
        dur="1e50",
        sbytes="12.0",
        dbytes="2147483648",
        stime="0x1f",
        ltime=" ",
        label="yes",
    )
    input_dir = write_tables(
        tmp_path, {"flow_lines": [(1, "a", valid_line), (2, "a", malformed_line)]}
    )
    assert sorted_rows(lookups.archived_measures(spark, input_dir)) == [
        (1, 1.5, 7, -(2**31), 1e9, 0.25, 1),
        (2, *[None] * 6),
    ]


def test_escaped_file_names_round_trip(spark, tmp_path):
    names = sorted(
        [
            "_b.csv",
            ".c.csv",
            "cap-2024-03-04T10:00.csv",
            "a/b %2F+é.gz",
            "x.parts",
            "y.escaped",
        ]
    )
    for name in names:
        write_capture(tmp_path / escape_file_name(name), [b"line"])
    assert sorted_rows(read_lines(spark, str(tmp_path))) == [
        (name, b"line") for name in names
    ]

"""Tests for reading CSV and XLSX files. All corrupt files are synthetic."""

import csv
import io
from contextlib import suppress
from datetime import date, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartload.errors import UnreadableFileError
from cartload.sources import workbook as workbooks
from cartload.sources.delimited import Csv
from cartload.sources.files import Manifest, list_files
from cartload.sources.scan import FileFormat, fail_on_scan_errors, scan_files
from cartload.sources.workbook import Workbook
from tests.support.frames import collect_sorted_tuples
from tests.support.uploads import Cell, csv_file, upload, workbook

SPECIAL_CHAR_TEXT = st.text(alphabet=' ,"\\\n\r\ta<&é\U0001f33f', max_size=8)
LINE_ENDINGS = st.sampled_from(["\n", "\r\n"])
CSV_FRAGMENTS = [
    b"x",
    b" ",
    b",",
    b'"',
    b'""',
    b"\n",
    b"\r",
    b"\r\n",
    b"\xef\xbb\xbf",
    b"\xff",
]
CSV_FRAGMENTS += [b"1,2\n", b'"q","r\r\n"\n', b"\x00"]


@pytest.fixture
def manifest_of(folder, tmp_path):
    def create_manifest(files):
        upload(tmp_path, files)
        return Manifest.freeze(folder, list_files(folder))

    return create_manifest


def scan_to_tuples(manifest, file_format):
    return collect_sorted_tuples(
        fail_on_scan_errors(scan_files(manifest, file_format, ["a", "b"]))
    )


def decode_records(file_format, content):
    return [cells for _, cells in file_format.records(io.BytesIO(content))]


def test_csv_columns_are_resolved_by_header_per_file(manifest_of):
    manifest = manifest_of(
        {
            "1": b'a,b\n007,NA\n\n"",null\n,\nshort\n',
            "2": b'\xef\xbb\xbf"b",extra,a\r\n" x ",?,"1,\r\n""2""\\"\r\n\r\n',
            "3": b"b,a",
        }
    )
    assert [(file, a, b) for file, _, a, b in scan_to_tuples(manifest, Csv())] == [
        ("1", "007", "NA"),
        ("1", "short", None),
        ("1", None, "null"),
        ("1", None, None),
        ("2", '1,\r\n"2"\\', " x "),
    ]


@given(
    st.lists(st.tuples(SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT)),
    st.booleans(),
    LINE_ENDINGS,
)
@settings(deadline=None, derandomize=True)
def test_csv_round_trips_special_characters(rows, bom, line_ending):
    rows = [["a", "b"], *map(list, rows)]
    content = csv_file(rows, bom, lineterminator=line_ending, quoting=csv.QUOTE_ALL)
    assert decode_records(Csv(), content) == rows


@given(st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=12))
@settings(max_examples=3000, deadline=None, derandomize=True)
def test_vectorised_decoding_matches_row_based_decoding(fragments):
    content = b"a,b\n" + b"".join(fragments)

    def try_decode(decode):
        try:
            batches = decode(Csv(), io.BytesIO(content), ["b", "a"], 0, len(content))
            tables = (
                pa.table(list(batch), names=["row", "b", "a"]) for batch in batches
            )
            return [row for table in tables for row in table.to_pylist()]
        except UnreadableFileError:
            return "unreadable"

    assert try_decode(Csv.batches) == try_decode(FileFormat.batches)


@pytest.mark.parametrize("shift", range(3))
def test_embedded_newlines_are_preserved_at_any_offset_in_large_file(shift):
    cells = ["x" * (shift + 1), *["\r\n" * 500] * 3000]
    content = csv_file([["a"], *([cell] for cell in cells)])
    batches = Csv().batches(io.BytesIO(content), ["a"], 0, len(content))
    assert [len(cell.as_py()) for _, column in batches for cell in column] == list(
        map(len, cells)
    )


def test_large_cell_is_not_truncated():
    assert decode_records(Csv(), b"a\n" + b"x" * 3_000_000) == [
        ["a"],
        ["x" * 3_000_000],
    ]


@pytest.mark.parametrize("piece_bytes", [3, 17, 400])
def test_large_csv_files_are_split_on_record_boundaries(manifest_of, piece_bytes):
    rows = [["b", "a"], *([f'line\n"{n}",\r\n' * (n % 4), f"é{n}"] for n in range(150))]
    regular_csv = csv_file(rows, lineterminator="\n")
    manifest = manifest_of(
        {
            "regular": regular_csv,
            "marked": csv_file(rows, bom=True, quoting=csv.QUOTE_ALL),
            "late header": b"\n" * 40 + regular_csv,
            "stray quote": regular_csv + b'12" pan,x\n' + regular_csv,
            "early stray quote": b'b,a\n12" pan,x\n' + regular_csv,
            "only quotes": b"b,a\n" + b'"\n",9""\n"""\n,""\n",x"\n' * 150,
        }
    )
    split_format = Csv(piece_bytes)
    assert (
        min(
            n
            for _, n in split_format.pieces(manifest).groupBy("path").count().collect()
        )
        > 5
    )
    assert scan_to_tuples(manifest, split_format) == scan_to_tuples(manifest, Csv())


@pytest.mark.parametrize(
    ("file_format", "intact", "broken"),
    [
        (
            Csv(),
            b"a,b\n1,2",
            [
                b"",
                b"A,b\n1,2",
                b'a,b\n1,"2',
                b"a,b\n1,\xff",
                b"a,b\n1,2,3",
                b"a,b\n1,2,",
            ],
        ),
        (
            Workbook(),
            workbook([["a", "b"], [1, 2]]),
            [
                b"",
                b"a,b\n1,2",
                workbook([]),
                workbook([["a", "b "]]),
                workbook([["a", "b"]])[:-40],
                workbook([["a", "b"], [Cell('t="s"><v>99</v>')]]),
                workbook([["a", "b"], [Cell("><v>1</w>")]]),
            ],
        ),
    ],
    ids=["csv", "xlsx"],
)
def test_scan_reports_all_malformed_files(manifest_of, file_format, intact, broken):
    files = {f"broken-{index}": content for index, content in enumerate(broken)}
    df = scan_files(manifest_of(files | {"intact": intact}), file_format, ["a", "b"])
    assert {row.source_file for row in df.dropna(subset="_problem").collect()} == set(
        files
    )
    with pytest.raises(Exception, match="broken file: broken-"):
        fail_on_scan_errors(df).count()


@pytest.mark.parametrize("addresses", [True, False])
@pytest.mark.parametrize("from_1904", [True, False])
@pytest.mark.parametrize("shared", [True, False])
def test_workbook_decodes_all_cell_types(shared, from_1904, addresses):
    rich_text_runs = "<r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh>"
    cases = [
        (" text ", " text "),
        (None, None),
        (3_000_000_001, "3000000001"),
        (2**53 + 1, "9007199254740993"),
        (-(2**53) - 1, "-9007199254740993"),
        (-12.5, "-12.5"),
        (True, "1"),
        (date(2025, 4, 1), "2025-04-01T00:00:00"),
        (datetime(2025, 4, 1, 23, 59, 59, 999_600), "2025-04-02T00:00:00"),
        (datetime(2025, 4, 1, 8, 0, 7, 31_250), "2025-04-01T08:00:07.031000"),
        (Cell("><v>3.000000002E9</v>"), "3000000002.0"),
        (Cell('s="3"><v>14</v>'), "14"),
        (Cell('s="1"><v>1E9</v>'), None),
        (Cell('s="1">'), None),
        (Cell("><f>1+1</f><v>2</v>"), "2"),
        (Cell('t="str"><f>"x"</f><v>x</v>'), "x"),
        (Cell('t="e"><f>1/0</f><v>#DIV/0!</v>'), None),
        (Cell('t="d"><v>2025-04-01T10:00:00</v>'), "2025-04-01T10:00:00"),
        (Cell(f't="inlineStr"><is>{rich_text_runs}</is>'), "rich"),
        *[(None, None)] * 10,
        ("a_x000D_b _x005F_x000D_", "a\rb _x000D_"),
    ]
    cells, expected = zip(*cases)
    assert decode_records(
        Workbook(), workbook([cells], shared, from_1904, addresses)
    ) == [list(expected)]


@given(st.lists(SPECIAL_CHAR_TEXT), st.booleans())
@settings(deadline=None, derandomize=True)
def test_workbook_round_trips_special_characters(cells, shared):
    assert decode_records(Workbook(), workbook([["first", *cells]], shared)) == [
        ["first", *cells]
    ]


@given(st.lists(st.tuples(st.integers(0, 10_000), st.integers(0, 255)), max_size=4))
@settings(max_examples=2000, deadline=None, derandomize=True)
def test_corrupt_workbook_decodes_correctly_or_raises_unreadable_file_error(mutations):
    content = bytearray(workbook([["a", "b"], [1.5, date(2025, 4, 1)]]))
    for offset, byte in mutations:
        content[offset % len(content)] = byte
    with suppress(UnreadableFileError):
        assert decode_records(Workbook(), content) == [
            ["a", "b"],
            ["1.5", "2025-04-01T00:00:00"],
        ]


def test_scan_preserves_sheet_row_numbers(manifest_of):
    rows = [
        ["b", "note", "a"],
        [1],
        [],
        [None, ""],
        [None, "only a note"],
        [None, None, 2],
    ]
    manifest = manifest_of({"full": workbook(rows), "bare": workbook(rows[:1])})
    assert scan_to_tuples(manifest, Workbook()) == [
        ("full", 2, None, "1"),
        ("full", 5, None, None),
        ("full", 6, "2", None),
    ]


def test_sheet_is_selected_by_index_or_exact_name():
    content = workbook({"July": [["first"]], "Notes": [["second"]]})
    assert decode_records(Workbook(), content) == [["first"]]
    assert (
        decode_records(Workbook(1), content)
        == decode_records(Workbook("Notes"), content)
        == [["second"]]
    )
    assert decode_records(Workbook("notes", optional=True), content) == []
    with pytest.raises(ValueError, match="no sheet"):
        decode_records(Workbook(2), content)


def test_small_workbooks_are_packed_into_few_partitions(spark, folder):
    paths_df = spark.range(4000).selectExpr("concat(id, '.xlsx') AS path")
    manifest = Manifest(
        folder, paths_df, count=4000, total_bytes=4000 * 5000, largest_bytes=5000
    )
    assert (
        10 < manifest.spread(paths_df, Workbook.task_bytes).rdd.getNumPartitions() < 40
    )


def test_date_conversion_is_cached(monkeypatch):
    calls, convert_date = [], workbooks._moment
    monkeypatch.setattr(
        workbooks, "_moment", lambda *args: calls.append(args) or convert_date(*args)
    )
    content = workbook([[date(2025, 4, 1), date(2025, 4, 2)]] * 50)
    assert (
        decode_records(Workbook(), content)
        == [["2025-04-01T00:00:00", "2025-04-02T00:00:00"]] * 50
    )
    assert len(calls) == 2

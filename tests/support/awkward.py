"""A small edge-case snapshot with ties, nulls, skewed keys, malformed cells and unusual file names.

All data, including the corrupted cells and files, is synthetic.
"""

import csv
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cartload.retail import ORDER_ITEMS, ORDERS, PRODUCTS, RETAIL_DATASETS
from cartload.spec import Dataset
from tests.support.uploads import csv_file, workbook

NAN = float("nan")
DAYS = [
    date(2025, 1, 26) + timedelta(days=n) for n in (0, 5, 6, 33, 34, 64, 65, 65, 85)
]
# The gaps between these runs are 1, 31 and 32 days.
RUN_DATES = [date(2025, 5, 29), date(2025, 5, 30), date(2025, 6, 30), date(2025, 8, 1)]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
DEPARTMENTS = ["Tea", "tea", "Tea ", "NA", None, "\uff5e", "\U0001f33f"]
NAMES = [
    "cup",
    " cup ",
    'a "b", c\\',
    "two\r\nlines\nor\rthree",
    "null",
    "#1",
    " ",
    "x" * 5000,
]
NAMES += ["\uff5e", "\U0001f33f", '"', '""', "\\n"]
FILE_NAMES = [
    "a",
    "B.dat",
    "_first",
    ".hidden",
    "x/y/a",
    "x y%20[1]*.gz",
    "café",
    "1:2=3",
]

RAW_TYPES = {
    PRODUCTS: [pa.string()] * 4,
    ORDERS: [pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 3],
    ORDER_ITEMS: [
        *[pa.int64()] * 3,
        pa.float64(),
        *[pa.int64()] * 2,
        *[pa.string()] * 3,
    ],
}
UPLOAD_COLUMNS = pa.schema(
    {
        "path": pa.string(),
        "uploaded_at": pa.timestamp("us", "UTC"),
        "content": pa.binary(),
    }
)


class _SnapshotGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.85 else self.choice(edge_cases)

    def hot(self, limit: int) -> int:
        """Return the hot key 7 a third of the time, otherwise a random key below ``limit``."""
        return 7 if self.random() < 1 / 3 else self.randrange(limit)

    def moment(self) -> datetime | None:
        start = datetime(2025, 3, 30, tzinfo=timezone.utc)
        offset = timedelta(
            minutes=self.pick(0, 20, 50, 150), microseconds=self.pick(0, 0, 125_000)
        )
        return self.mostly(start + offset, None)

    def row(self, dataset: Dataset, key: int) -> list:
        if dataset is PRODUCTS:
            return [
                key,
                self.pick(1, 2, None),
                self.choice(DEPARTMENTS),
                self.choice(NAMES),
            ]
        if dataset is ORDERS:
            amount = self.mostly(self.randrange(1, 40) * 1.005, None, NAN, 0.0, 2500.75)
            amount = amount and round(amount, 3)
            day = self.choice(DAYS)
            return [
                key,
                self.pick(1, 2, None),
                self.hot(25),
                self.moment(),
                amount,
                day,
            ]
        return [
            key,
            self.hot(330),
            self.mostly(self.hot(25), None),
            self.mostly(self.pick(0, 1, 5), None),
            self.hot(self.pick(12, 190)),
            self.mostly(self.randrange(1, 4), None),
            self.mostly(self.pick(0, 1), None, 2, -9),
            self.moment(),
            self.mostly(self.choice(DAYS), None, date(2099, 12, 31)),
        ]

    def spelled(self, value) -> str | None:
        """Format a value as exported text, occasionally using an alternative or malformed form."""
        if isinstance(value, datetime):
            text = value.replace(tzinfo=None).isoformat(self.pick(" ", "T"))
            variants = [text + "Z", text + "+05:30", text[:16] + "-02:00"]
            variants += [text[:10], text[:11] + "25:00"]
        elif isinstance(value, date):
            text = value.isoformat()
            variants = [
                f"2025-{value.month}-{value.day}",
                text + "Tx",
                "2025-02-30",
                "2025/04/01",
            ]
            variants += ["2025-08-01", "2025-08-02"]
        elif isinstance(value, float):
            text = str(value)
            variants = ["-" + text, "$" + text, text + "e1", "12,50", ".5"]
        elif isinstance(value, int):
            text = str(value)
            variants = [
                f"{value:04}",
                f"{value:+}",
                text + ".9",
                "1e3",
                "9" * 20,
                "yes",
            ]
        else:
            return self.mostly(value, None, "")
        return self.mostly(text, *variants, f" {text}\t", "NA", "", None)

    def delivery(self, dataset: Dataset, num_rows: int) -> list[list]:
        limit = {PRODUCTS: 185, ORDERS: 325, ORDER_ITEMS: 1600}[dataset]
        return [
            self.row(dataset, limit - 1 - self.hot(limit // 4)) for _ in range(num_rows)
        ]

    def raw_row(self, dataset: Dataset, row: list) -> list:
        def to_raw_value(value, data_type: pa.DataType):
            if data_type == pa.string():
                return self.spelled(value)
            if data_type == pa.float64():
                return self.mostly(value, NAN, -6.75, 3e9)
            return value if self.random() < 0.95 else self.pick(None, 2**40)

        return [
            to_raw_value(value, data_type)
            for value, data_type in zip(row, RAW_TYPES[dataset])
        ]

    def file(self, dataset: Dataset, num_rows: int) -> bytes:
        column_order = self.sample(
            range(len(dataset.columns) + 1), len(dataset.columns) + 1
        )

        def build_sheet(rows: list[list]) -> list[list]:
            def format_cell(value):
                keep_type = (
                    dataset is not PRODUCTS and value == value and self.random() < 0.6
                )
                return value if keep_type else self.spelled(value)

            cells = [
                [*dataset.columns, "note"],
                *([*map(format_cell, row), "x"] for row in rows),
            ]
            return [[row[index] for index in column_order] for row in cells]

        rows = build_sheet(self.delivery(dataset, num_rows))
        if dataset is PRODUCTS:
            quoting = self.pick(csv.QUOTE_ALL, csv.QUOTE_MINIMAL)
            newline = self.pick("\n", "\r\n")
            return csv_file(
                rows, self.pick(True, False), quoting=quoting, lineterminator=newline
            )
        extra_sheets = {
            self.pick("Adjustments", "adjustments"): build_sheet(
                self.delivery(dataset, 3)
            )
        }
        return workbook(
            {"Data": rows, **extra_sheets},
            self.pick(True, False),
            self.pick(True, False),
        )

    def uploads(self) -> list[list]:
        files = {}
        for dataset in RETAIL_DATASETS:
            for name, num_rows in zip(FILE_NAMES, (60, 0, 9, 9, 9, 9, 9, 9)):
                files[f"{dataset.name}/{name}"] = self.file(dataset, num_rows)
            files[f"{dataset.name}/a (1)"] = files[f"{dataset.name}/a"]
        files["orders_old/a"] = files["Orders/a"] = files["orders/a"]
        files["held/orders/cut.xlsx"] = files["orders/a"][:900]
        files["held/orders/renamed.xlsx"] = workbook(
            [["Order_ID", *ORDERS.columns[1:], "", "z"]]
        )
        files["held/products/empty.csv"] = b""
        files["held/products/latin.csv"] = "café,b\n".encode("latin-1")
        start = datetime(2025, 8, 1, tzinfo=timezone.utc)
        return [
            [path, start + timedelta(hours=self.randrange(1, 6)), content]
            for path, content in files.items()
        ]

    def corrections(self, landing_files: list[list]) -> list[list]:
        """Generate follow-up uploads: unchanged, re-exported, appended and new files."""
        originals = {path: content for path, _, content in landing_files}
        files = {}
        for dataset in RETAIL_DATASETS:
            files[f"{dataset.name}/a (1)"] = originals[f"{dataset.name}/a (1)"]
            for name in ("a", "_new/.b"):
                files[f"{dataset.name}/{name}"] = self.file(dataset, 20)
        files[f"products/{FILE_NAMES[0]}"] = (
            originals[f"products/{FILE_NAMES[0]}"] + b'7,9" wide\n'
        )
        uploaded_at = datetime(2025, 8, 1, 15, tzinfo=timezone.utc)
        return [[path, uploaded_at, content] for path, content in files.items()]


def write_snapshot(output_dir: Path, seed: int = 1, empty: bool = False) -> None:
    """Write all snapshot tables as Parquet. If ``empty`` is set, write them with no rows."""
    generator = _SnapshotGenerator(seed)

    def write_table(name: str, rows: list[list], schema: pa.Schema) -> None:
        records = [] if empty else [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )

    sizes = (PRODUCTS, 160, 12), (ORDERS, 290, 14), (ORDER_ITEMS, 1400, 70)
    for dataset, num_stored_rows, rows_per_file in sizes:
        rows = [generator.row(dataset, key) for key in range(num_stored_rows)]
        write_table(f"dwh_{dataset.name}", rows, to_arrow_schema(dataset.schema))

        run_dates = RUN_DATES[::2] if dataset is PRODUCTS else RUN_DATES
        rows = [
            [*generator.raw_row(dataset, row), run_date, name]
            for run_date in run_dates
            for name in generator.sample(["a", "B", "\uff5e", "\U0001f33f"], 3)
            for row in generator.delivery(
                dataset, rows_per_file * generator.pick(1, 2, 5) // 2
            )
        ]
        columns = [*zip(dataset.columns, RAW_TYPES[dataset])]
        columns += [("run_date", pa.date32()), ("source_file", pa.string())]
        write_table(
            f"raw_{dataset.name}", rows + generator.sample(rows, 20), pa.schema(columns)
        )
    landing_files = generator.uploads()
    write_table("landing_files", landing_files, UPLOAD_COLUMNS)
    write_table("followup_files", generator.corrections(landing_files), UPLOAD_COLUMNS)

"""Pure-Python reference loads that run file by file and row by row, independent of library logic."""

import io
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from xml.dom.minidom import parseString
from zipfile import ZipFile

import pandas as pd
import pyarrow.parquet as pq

from cartload.retail import ORDER_ITEMS, ORDERS, PRODUCTS, RETAIL_DATASETS
from cartload.spec import Dataset

TODAY = date(2025, 8, 1)
REQUIRED_COLUMNS = {
    PRODUCTS: ("product_id", "product_name"),
    ORDERS: ("order_id", "user_id", "date"),
    ORDER_ITEMS: ("id", "order_id", "product_id"),
}


def table(folder: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    return [
        {name: value if value == value else None for name, value in r.items()}
        for r in rows
    ]


def uploads(folder: str, prefix: str, delivery: str = "landing_files") -> list[dict]:
    files = (
        file for file in table(folder, delivery) if file["path"].startswith(prefix)
    )
    return sorted(files, key=lambda file: file["path"])


def read_cells(
    content: bytes, dataset: Dataset, sheet: str | None = None
) -> dict[int, dict]:
    """Return a file's cells keyed by row number, then by column. Row 1 is the header."""
    if dataset is PRODUCTS:
        pdf = pd.read_csv(
            io.BytesIO(content), header=None, dtype=str, keep_default_na=False
        )
        return dict(enumerate(pdf.fillna("").to_dict("records"), 1))

    archive = ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        exists = f"xl/{part}" in archive.namelist()
        return (
            parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)
            if exists
            else []
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            c.data for elem in node.getElementsByTagName(tag) for c in elem.childNodes
        )

    def map_attributes(nodes: list, key_attr: str, value_attr: str) -> dict[str, str]:
        return {
            node.getAttribute(key_attr): node.getAttribute(value_attr) for node in nodes
        }

    sheet_rel_ids = map_attributes(
        find_elements("workbook.xml", "sheet"), "name", "r:id"
    )
    if sheet is not None and sheet not in sheet_rel_ids:
        return {}
    targets = map_attributes(
        find_elements("_rels/workbook.xml.rels", "Relationship"), "Id", "Target"
    )
    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    format_codes = map_attributes(
        find_elements("styles.xml", "numFmt"), "numFmtId", "formatCode"
    )
    styles = find_elements("styles.xml", "cellXfs")[0].getElementsByTagName("xf")
    from_1904 = (
        find_elements("workbook.xml", "workbookPr")[0].getAttribute("date1904") == "1"
    )
    epoch = datetime(
        *((1904, 1, 1) if from_1904 else (1899, 12, 30)), tzinfo=timezone.utc
    )

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type in ("inlineStr", "s", "str"):
            return (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else get_text(cell, "t") or raw_value
            )
        if cell_type == "e" or not raw_value:
            return None
        format_id = styles[int(cell.getAttribute("s") or 0)].getAttribute("numFmtId")
        if format_id in ("14", "22") or "yyyy" in format_codes.get(format_id, ""):
            return epoch + timedelta(
                milliseconds=round(Decimal(raw_value) * 86_400_000)
            )
        return Decimal(raw_value)

    rows = {}
    for row in find_elements(
        targets[sheet_rel_ids[sheet or next(iter(sheet_rel_ids))]], "row"
    ):
        cells = row.getElementsByTagName("c")
        values = {
            re.sub(r"\d", "", cell.getAttribute("r")): parse_cell(cell)
            for cell in cells
        }
        if any(value not in (None, "") for value in values.values()):
            rows[int(row.getAttribute("r"))] = values
    return rows


def read_records(
    content: bytes, dataset: Dataset, sheet: str | None = None
) -> dict[int, dict]:
    """Return a file's data rows keyed by row number, then by schema column name."""
    rows = read_cells(content, dataset, sheet)
    positions = {name: position for position, name in rows.pop(1, {}).items()}
    return {
        row_number: {name: row.get(positions[name]) for name in dataset.columns}
        for row_number, row in rows.items()
    }


def cast_cell(cell, data_type: str):
    if cell is None or data_type == "string":
        return cell or None
    try:
        if isinstance(cell, str):
            cell = _parse(cell.strip(" \t\n\r\f\v"), data_type)
        if data_type in ("date", "timestamp"):
            timestamp = cell.astimezone(timezone.utc)
            return timestamp.date() if data_type == "date" else timestamp
        if data_type == "double":
            return float(cell)
        limit = 2**31 if data_type == "int" else 2**63
        return int(cell) if -limit <= int(cell) < limit else None
    except (ValueError, TypeError, AttributeError, ArithmeticError):
        return None


def _parse(text: str, data_type: str):
    if data_type not in ("date", "timestamp"):
        allowed_chars = "0123456789+-." + ("eE" if data_type == "double" else "")
        return Decimal(text) if set(text) <= set(allowed_chars) else None
    date_part, *time_parts = re.split("[ T]", text, maxsplit=1)
    date_part = datetime.strptime(date_part, "%Y-%m-%d").date()
    if data_type == "date" or not time_parts:
        time_parts = ["00:00"]
    timestamp = datetime.fromisoformat(f"{date_part} {time_parts[0]}")
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def cast_row(record: dict, dataset: Dataset) -> dict:
    return {
        f.name: cast_cell(record[f.name], f.dataType.simpleString())
        for f in dataset.schema
    }


class ReferenceWarehouse:
    """In-memory warehouse that stores rows by key and tracks rejects and each row's source file."""

    def __init__(self, folder: str, stored: Iterable[Dataset] = RETAIL_DATASETS):
        self.folder = folder
        self.tables: dict[Dataset, dict] = defaultdict(dict)
        self.rejects: dict[Dataset, list] = defaultdict(list)
        self.sources: dict[Dataset, dict] = defaultdict(dict)
        self.unmended: dict[tuple, list] = defaultdict(list)
        for dataset in stored:
            rows = table(folder, f"dwh_{dataset.name}")
            self.tables[dataset] = {row[dataset.key[0]]: row for row in rows}

    def rows(self, dataset: Dataset) -> list[dict]:
        return list(self.tables[dataset].values())

    def load_uploads(
        self, dataset: Dataset, by: str = "path", delivery="landing_files"
    ) -> Counter:
        files = sorted(
            uploads(self.folder, f"{dataset.name}/", delivery),
            key=lambda file: file[by],
        )
        records = {
            file["path"]: read_records(file["content"], dataset).values()
            for file in files
        }
        return self.load(dataset, records)

    def load_run(self, dataset: Dataset, run_date: date) -> Counter:
        files = defaultdict(list)
        for row in table(self.folder, f"raw_{dataset.name}"):
            if row["run_date"] == run_date:
                files[row["source_file"]].append(row)
        return self.load(dataset, dict(sorted(files.items())))

    def load(self, dataset: Dataset, files: dict[str, Iterable[dict]]) -> Counter:
        target = self.tables[dataset]
        metrics = Counter(files=len(files))
        upserted_keys = set()
        previous_rows = dict(target)
        for source_file, records in files.items():
            rows = [cast_row(record, dataset) for record in records]
            deduplicated = {}
            for row in sorted(
                rows, key=lambda row: [(v is None, v) for v in row.values()]
            ):
                deduplicated.setdefault(row[dataset.key[0]], row)
            metrics.update(
                rows_read=len(rows), duplicates=len(rows) - len(deduplicated)
            )
            for key, row in deduplicated.items():
                reason = self._reason(dataset, row)
                metrics["rejected" if reason else "valid"] += 1
                if reason:
                    self.rejects[dataset].append(row | {"_rejection_reason": reason})
                    self.unmended[dataset, key].append((source_file, reason, row))
                else:
                    self.unmended.pop((dataset, key), None)
                    target[key], self.sources[dataset][key] = row, source_file
                    upserted_keys.add(key)
        for key in upserted_keys:
            outcome = (
                "unchanged" if previous_rows.get(key) == target[key] else "changed"
            )
            metrics[outcome if key in previous_rows else "inserted"] += 1
        metrics["stored_rows"] = len(target)
        return metrics

    def _reason(self, dataset: Dataset, row: dict) -> str | None:
        if any(row[name] is None for name in REQUIRED_COLUMNS[dataset]):
            return "null_required_field"
        if dataset is ORDERS and (row["total_amount"] or 0) < 0:
            return "negative_total_amount"
        if dataset is ORDERS and row["date"] > TODAY:
            return "future_order_date"
        if dataset is ORDER_ITEMS and row["order_id"] not in self.tables[ORDERS]:
            return "orphan_order_id"
        if dataset is ORDER_ITEMS and row["product_id"] not in self.tables[PRODUCTS]:
            return "orphan_product_id"
        return None

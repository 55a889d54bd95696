"""Compare file scans and incremental loads against a file-by-file reference load in pure Python."""

from collections import defaultdict
from datetime import timedelta
from hashlib import sha256
from zipfile import BadZipFile

import pytest

from cartload.plans import drills, queries
from cartload.quality.queries import open_rejects
from cartload.retail import ORDER_ITEMS, ORDERS, PRODUCTS, RETAIL_DATASETS
from cartload.streaming.queries import (
    stream_and_batch_orders,
    stream_load_product_files,
)
from cartload.uploads import queries as scans
from tests.support import by_hand
from tests.support.by_hand import TODAY, ReferenceWarehouse
from tests.support.frames import assert_rows, collect_sorted_tuples


def label_counts(counts, **labels):
    for name, value in labels.items():
        counts[name] = value
    return counts


def with_labels_and_null_defaults(rows, **labels):
    return [defaultdict(lambda: None, row | labels) for row in rows]


def archived(file, suffix=""):
    location = f"archived/{TODAY}/{file['path']}{suffix}"
    checksum = sha256(file["content"])
    return {
        "path": file["path"],
        "location": location,
        "checksum": checksum.hexdigest(),
    }


def backlog_files(data_dir, dataset):
    rows_by_file = defaultdict(list)
    for row in by_hand.table(data_dir, f"raw_{dataset.name}"):
        rows_by_file[row["run_date"], row["source_file"]].append(row)
    return dict(sorted(rows_by_file.items()))


def read_typed_sheets(data_dir, dataset, sheet=None):
    return [
        {"source_file": file["path"], "sheet_row": row_number}
        | by_hand.cast_row(record, dataset)
        for file in by_hand.uploads(data_dir, f"{dataset.name}/")
        for row_number, record in by_hand.read_records(
            file["content"], dataset, sheet
        ).items()
    ]


@pytest.mark.parametrize("query", [scans.csv_scan])
def test_csv_scan(result, data_dir):
    expected = [
        {"source_file": file["path"]}
        | {name: cell or None for name, cell in record.items()}
        for file in by_hand.uploads(data_dir, "products/")
        for record in by_hand.read_records(file["content"], PRODUCTS).values()
    ]
    assert_rows(result, expected)


@pytest.mark.parametrize("query", [scans.xlsx_scan])
def test_xlsx_scan(result, data_dir):
    assert_rows(result, read_typed_sheets(data_dir, ORDER_ITEMS))


@pytest.mark.parametrize("query", [scans.xlsx_named_sheet_scan])
def test_xlsx_named_sheet_scan(result, data_dir):
    expected = read_typed_sheets(data_dir, ORDERS, "Adjustments")
    assert expected
    assert_rows(result, expected)


@pytest.mark.parametrize("query", [scans.file_schema_check])
def test_file_schema_check(result, data_dir):
    def validate_header(content, dataset):
        try:
            header = set(by_hand.read_cells(content, dataset)[1].values()) - {""}
        except (ValueError, BadZipFile):
            return "unreadable", None, None
        missing = sorted(set(dataset.columns) - header)
        extra = sorted(header - {*dataset.columns})
        return (
            "missing_columns" if missing else "extra_columns" if extra else "ok",
            missing,
            extra,
        )

    expected = [
        (file["path"], dataset.name, *validate_header(file["content"], dataset))
        for dataset in RETAIL_DATASETS
        for prefix in ("", "held/")
        for file in by_hand.uploads(data_dir, f"{prefix}{dataset.name}/")
    ]
    assert collect_sorted_tuples(result) == sorted(expected)


@pytest.mark.parametrize(
    ("query", "dataset"),
    [
        (getattr(queries, f"load_{dataset.name}"), dataset)
        for dataset in RETAIL_DATASETS
    ],
)
def test_load_single_dataset(result, data_dir, dataset):
    warehouse = ReferenceWarehouse(data_dir)
    for required_dataset in (*dataset.parents, dataset):
        warehouse.load_uploads(required_dataset)
    assert_rows(result, warehouse.rows(dataset))


@pytest.mark.parametrize("query", [queries.load_all])
def test_load_all(result, data_dir):
    warehouse = ReferenceWarehouse(data_dir)
    expected = [
        label_counts(warehouse.load_uploads(dataset), dataset=dataset.name)
        for dataset in RETAIL_DATASETS
    ]
    assert_rows(result, expected)


@pytest.mark.parametrize("query", [queries.load_replay])
def test_load_replay(result, data_dir):
    warehouse = ReferenceWarehouse(data_dir)
    expected = [
        label_counts(
            warehouse.load_uploads(dataset), dataset=dataset.name, run_date=run_date
        )
        for run_date in (TODAY, TODAY + timedelta(days=1))
        for dataset in RETAIL_DATASETS
    ]
    assert not any(counts["inserted"] or counts["changed"] for counts in expected[3:])
    assert_rows(result, expected)


@pytest.mark.parametrize("query", [queries.backfill_runs])
def test_backfill_runs(result, data_dir):
    warehouse = ReferenceWarehouse(data_dir)
    rows = (
        row
        for dataset in RETAIL_DATASETS
        for row in by_hand.table(data_dir, f"raw_{dataset.name}")
    )
    expected = [
        label_counts(
            warehouse.load_run(dataset, run_date),
            dataset=dataset.name,
            run_date=run_date,
        )
        for run_date in sorted({row["run_date"] for row in rows})
        for dataset in RETAIL_DATASETS
    ]
    assert_rows(result, expected)


@pytest.mark.parametrize("query", [drills.load_restart_after_stop])
def test_load_restart_after_stop(result, data_dir):
    warehouse = ReferenceWarehouse(data_dir)
    warehouse.load_uploads(ORDERS)
    stored_rows = [row | {"_rejection_reason": None} for row in warehouse.rows(ORDERS)]
    assert_rows(result, stored_rows + warehouse.rejects[ORDERS])


@pytest.mark.parametrize("query", [drills.load_by_dataset_name])
def test_load_by_dataset_name(result, data_dir):
    warehouse = ReferenceWarehouse(data_dir, stored=())
    product_counts, order_counts, item_counts = (
        warehouse.load_uploads(dataset) for dataset in RETAIL_DATASETS
    )
    assert collect_sorted_tuples(result) == [
        (1, "order_items", "missing_parent", 0, None),
        (2, "Orders", "unknown_dataset", 0, None),
        (
            3,
            "products",
            "loaded",
            product_counts["files"],
            product_counts["stored_rows"],
        ),
        (4, "orders", "loaded", order_counts["files"], order_counts["stored_rows"]),
        (5, "order_items", "loaded", item_counts["files"], item_counts["stored_rows"]),
        (6, "orders", "nothing_pending", 0, order_counts["stored_rows"]),
    ]


@pytest.mark.parametrize("query", [stream_load_product_files])
def test_stream_load_product_files(result, data_dir):
    warehouse = ReferenceWarehouse(data_dir)
    warehouse.load_uploads(PRODUCTS, by="uploaded_at")
    sources = warehouse.sources[PRODUCTS]
    expected = [
        row | {"source_file": sources.get(row["product_id"])}
        for row in warehouse.rows(PRODUCTS)
    ]
    assert_rows(result, expected)


@pytest.mark.parametrize("query", [drills.enforce_stored_schema])
def test_enforce_stored_schema(result, data_dir):
    warehouse = ReferenceWarehouse(data_dir)
    columns = sorted(ORDERS.columns)
    initial_row_count = len(warehouse.rows(ORDERS))
    counts = warehouse.load(ORDERS, backlog_files(data_dir, ORDERS))
    assert collect_sorted_tuples(result) == [
        (1, "refused", ["total_amount"], columns, initial_row_count, 0),
        (2, "refused", ["order_num", "user_id"], columns, initial_row_count, 0),
        (3, "refused", ["total_amount"], columns, initial_row_count, 0),
        (
            4,
            "merged",
            [],
            columns,
            counts["stored_rows"],
            counts["inserted"] + counts["changed"],
        ),
    ]


@pytest.mark.parametrize("query", [drills.load_restart_while_archiving])
def test_load_restart_while_archiving(result, data_dir):
    warehouse = ReferenceWarehouse(data_dir)
    warehouse.load_uploads(ORDERS)
    files = enumerate(reversed(by_hand.uploads(data_dir, "orders/")))
    expected = [
        *with_labels_and_null_defaults(warehouse.rows(ORDERS), zone="table"),
        *with_labels_and_null_defaults(warehouse.rejects[ORDERS], zone="rejects"),
        *with_labels_and_null_defaults(
            (archived(file) | {"attempt": 1 + n % 2} for n, file in files),
            zone="archive",
        ),
    ]
    assert_rows(result, expected)


@pytest.mark.parametrize("query", [queries.load_twice_on_one_run_date])
def test_load_twice_on_one_run_date(result, data_dir):
    warehouse = ReferenceWarehouse(data_dir)
    expected = []
    for delivery in ("landing_files", "followup_files"):
        for dataset in RETAIL_DATASETS:
            warehouse.load_uploads(dataset, delivery=delivery)
    for dataset in RETAIL_DATASETS:
        name = dataset.name
        initial_files = {
            file["path"]: file for file in by_hand.uploads(data_dir, f"{name}/")
        }
        followup_archive_rows = [
            archived(file, "~2" * (file["path"] in initial_files))
            for file in by_hand.uploads(data_dir, f"{name}/", "followup_files")
            if file["content"] != initial_files.get(file["path"], {}).get("content")
        ]
        expected += with_labels_and_null_defaults(
            warehouse.rows(dataset), zone="table", dataset=name
        )
        expected += with_labels_and_null_defaults(
            warehouse.rejects[dataset], zone="rejects", dataset=name
        )
        expected += with_labels_and_null_defaults(
            [*map(archived, initial_files.values()), *followup_archive_rows],
            zone="archive",
            dataset=name,
        )
    assert_rows(result, expected)


@pytest.mark.parametrize("query", [open_rejects])
def test_open_rejects(result, data_dir):
    warehouse = ReferenceWarehouse(data_dir)
    expected = []
    for dataset in RETAIL_DATASETS:
        warehouse.load(dataset, backlog_files(data_dir, dataset))
    for (dataset, key), rejects in warehouse.unmended.items():
        ((first_rejected_on, _), *_), (file, reason, row) = rejects[0], rejects[-1]
        null_columns = [
            name for name in by_hand.REQUIRED_COLUMNS[dataset] if row[name] is None
        ]
        invalid_columns = null_columns or [
            name for name in dataset.columns[1:] if reason.endswith(name)
        ]
        effect = "stale" if key in warehouse.tables[dataset] else "missing"
        if key is not None:
            expected.append(
                (
                    dataset.name,
                    key,
                    len(rejects),
                    first_rejected_on,
                    *file,
                    reason,
                    invalid_columns,
                    effect,
                )
            )
    assert collect_sorted_tuples(result) == sorted(expected)


@pytest.mark.parametrize("query", [stream_and_batch_orders])
def test_stream_and_batch_orders(result, data_dir):
    warehouse = ReferenceWarehouse(data_dir)
    rejected_rows = []
    for run_date in sorted(
        {run_date for run_date, _ in backlog_files(data_dir, ORDERS)}
    ):
        warehouse.load_run(ORDERS, run_date)
        rejected_rows += with_labels_and_null_defaults(
            warehouse.rejects.pop(ORDERS, []), run_date=run_date
        )
    warehouse.load_uploads(ORDERS)
    rejected_rows += with_labels_and_null_defaults(
        warehouse.rejects[ORDERS], run_date=TODAY
    )
    assert_rows(
        result, with_labels_and_null_defaults(warehouse.rows(ORDERS)) + rejected_rows
    )

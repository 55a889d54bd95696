"""Run loads, upkeep and reports on a lakehouse from the command line."""

import argparse
import json
import sys
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import SparkSession

from cartload.errors import CartloadError
from cartload.plans import load
from cartload.plans.archive import restore_files
from cartload.plans.lakehouse import DEFAULT_DATABASE, Lakehouse
from cartload.reports import customers, orders, products
from cartload.retail import ORDER_ITEMS, ORDERS, PRODUCTS
from cartload.session import create_cluster_session
from cartload.storage.compaction import compact

_ALL_TABLES = (ORDERS, ORDER_ITEMS, PRODUCTS)

# Maps each report name to its function and input tables, in argument order.
REPORTS = {
    "top_orders_for_date": (orders.top_orders_for_date, [ORDERS]),
    "revenue_summary": (orders.revenue_summary, [ORDERS]),
    "avg_basket_size": (orders.avg_basket_size, [ORDER_ITEMS]),
    "daily_revenue_trend": (orders.daily_revenue_trend, [ORDERS]),
    "department_revenue_rollup": (orders.department_revenue_rollup, _ALL_TABLES),
    "order_baskets": (orders.order_baskets, _ALL_TABLES),
    "products_per_department": (products.products_per_department, [PRODUCTS]),
    "top_products": (products.top_products, [ORDER_ITEMS, PRODUCTS]),
    "top_products_per_department": (
        products.top_products_per_department,
        [ORDER_ITEMS, PRODUCTS],
    ),
    "items_by_department": (products.items_by_department, [ORDER_ITEMS, PRODUCTS]),
    "reorder_rate_by_department": (
        products.reorder_rate_by_department,
        [ORDER_ITEMS, PRODUCTS],
    ),
    "unsold_products": (products.unsold_products, [ORDER_ITEMS, PRODUCTS]),
    "monthly_department_ranking": (products.monthly_department_ranking, _ALL_TABLES),
    "customer_summary": (customers.customer_summary, _ALL_TABLES),
    "cohort_retention": (customers.cohort_retention, [ORDERS]),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    zones = args.raw, args.warehouse, args.archive, args.rejects
    house = Lakehouse.at(spark or create_cluster_session(), *zones, args.database)
    try:
        args.command(house, args)
    except CartloadError as error:
        print(f"cartload: {error}", file=sys.stderr)
        return 1
    return 0


def _load(house: Lakehouse, args: argparse.Namespace) -> None:
    if args.dataset:
        results = [load.load_named(house, args.dataset, args.run_date, args.today)]
    else:
        results = load.load_all(house, args.run_date, args.today)
    for result in results:
        print(json.dumps(asdict(result), default=str))


def _quarantine_corrupt(house: Lakehouse, args: argparse.Namespace) -> None:
    print(
        f"held {load.quarantine_corrupt_files(house, house.dataset(args.dataset))} file(s)"
    )


def _restore(house: Lakehouse, args: argparse.Namespace) -> None:
    print(f"restored {restore_files(house, args.run_date)} file(s)")


def _compact(house: Lakehouse, args: argparse.Namespace) -> None:
    dataset = house.dataset(args.dataset)
    print(f"compacted {compact(house.table(dataset))} partition(s)")
    house.register(dataset)


def _rejects(house: Lakehouse, args: argparse.Namespace) -> None:
    dataset = house.dataset(args.dataset)
    house.rejects.register(dataset, house.database)
    house.rejects.count_by_reason(dataset).show(truncate=False)


def _report(house: Lakehouse, args: argparse.Namespace) -> None:
    report, datasets = REPORTS[args.name]
    options = {"day": args.day} if report is orders.top_orders_for_date else {}
    result = report(*(house.table(dataset).read() for dataset in datasets), **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cartload", description=__doc__, fromfile_prefix_chars="@"
    )
    for zone in ("raw", "warehouse", "archive", "rejects"):
        parser.add_argument(
            f"--{zone}", required=True, help=f"path or URI of the {zone} zone"
        )
    parser.add_argument(
        "--database", default=DEFAULT_DATABASE, help="where tables are registered"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: object, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        return subparser

    parse_date = date.fromisoformat
    today = load.utc_today()
    subparser = add_command(
        "load", _load, "load the pending files of one dataset, or of all"
    )
    subparser.add_argument("dataset", nargs="?")
    subparser.add_argument(
        "--run-date", type=parse_date, default=today, help="names the output folders"
    )
    subparser.add_argument(
        "--today", type=parse_date, default=today, help="later orders are rejected"
    )

    add_command(
        "hold-broken", _quarantine_corrupt, "move broken files to held/"
    ).add_argument("dataset")
    add_command("compact", _compact, "merge a table's small files").add_argument(
        "dataset"
    )
    add_command(
        "rejects", _rejects, "register the rejects and count them"
    ).add_argument("dataset")
    subparser = add_command(
        "restore", _restore, "copy a run's archived files back to the raw zone"
    )
    subparser.add_argument("run_date", type=parse_date)

    subparser = add_command("report", _report, "show a report, or write it as Parquet")
    subparser.add_argument("name", choices=REPORTS)
    subparser.add_argument(
        "--day", type=parse_date, default=today, help="for top_orders_for_date"
    )
    subparser.add_argument("--rows", type=int, default=50, help="how many rows to show")
    subparser.add_argument("--output", help="a new folder to write the whole report to")
    return parser

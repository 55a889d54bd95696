from datetime import date

from pyspark.sql import functions as F

from cartload.changes import orphans, summaries
from cartload.plans.backlog import Backlog
from cartload.retail import ORDER_ITEMS, ORDERS, PRODUCTS
from cartload.storage.table import UpsertResult
from tests.support.deliveries import DAY, RUN, order, raw
from tests.support.frames import collect_sorted_tuples
from tests.support.uploads import read_zone_files

MON, TUE, WED = (date(2025, 4, day) for day in (7, 8, 9))
JUNE, JULY = date(2025, 6, 1), date(2025, 7, 1)


def test_refresh_updates_only_affected_days_and_is_idempotent(spark, folder, tmp_path):
    def create_orders_df(*rows):
        return spark.createDataFrame([order(*row) for row in rows], ORDERS.schema)

    existing_df = create_orders_df((1, 9, 1.0, MON), (2, 9, 2.0, TUE), (3, 9, 4.0, WED))
    batch_df = create_orders_df((1, 9, 1.0, MON), (2, 9, 2.5, WED), (4, 9, None, WED))
    daily_table = summaries.daily_revenue_table(folder / "daily")
    daily_table.replace(summaries.daily_revenue(existing_df))

    assert summaries.refresh_daily_revenue(
        daily_table, existing_df, batch_df
    ) == UpsertResult(changed=2)
    assert collect_sorted_tuples(daily_table.read()) == [
        (MON, 1, 1.0),
        (TUE, 0, 0.0),
        (WED, 3, 6.5),
    ]
    files_before_rerun = read_zone_files(tmp_path)
    assert summaries.refresh_daily_revenue(
        daily_table, existing_df, batch_df
    ) == UpsertResult(unchanged=2)
    assert read_zone_files(tmp_path) == files_before_rerun


def test_refresh_handles_mistyped_year(spark, folder):
    mistyped_date = date(25, 4, 1)
    batch_df = spark.createDataFrame([order(1, 9, 1.0, mistyped_date)], ORDERS.schema)
    daily_table = summaries.daily_revenue_table(folder / "daily")
    summaries.refresh_daily_revenue(daily_table, batch_df.limit(0), batch_df)
    assert collect_sorted_tuples(daily_table.read()) == [(mistyped_date, 1, 1.0)]


def test_recovered_orphans_are_written_and_unresolved_orphans_stay_rejected(
    spark, folder, house
):
    june_items = [(JUNE, "a", values) for values in ((1, 1, 1), (2, 1, 2), (3, 5, 1))]
    raw_dfs = {
        PRODUCTS: raw(spark, PRODUCTS, (JUNE, "a", (1, "cup")), (RUN, "a", (2, "pot"))),
        ORDERS: raw(
            spark, ORDERS, (JUNE, "a", (1, 9, -1, DAY)), (JULY, "a", (1, 9, 1, DAY))
        ),
        ORDER_ITEMS: raw(spark, ORDER_ITEMS, *june_items, (JULY, "a", (4, 1, 1))),
    }
    backlog = Backlog(
        raw_dfs.get, lambda dataset: spark.createDataFrame([], dataset.schema), RUN
    )
    orphans_df = orphans.trace_orphans(backlog, ORDER_ITEMS)
    recovered_df = orphans.write_recovered_orphans(
        orphans_df, ORDER_ITEMS, folder / "recovered", house.rejects
    ).read()

    assert collect_sorted_tuples(recovered_df.select("id", "recovered_on")) == [
        (1, JULY),
        (2, RUN),
    ]
    assert collect_sorted_tuples(
        recovered_df.drop("recovered_on").select(*backlog.typed(ORDER_ITEMS).columns)
    ) == (collect_sorted_tuples(backlog.typed(ORDER_ITEMS).filter(F.col("id") < 3)))
    assert collect_sorted_tuples(
        house.rejects.read(ORDER_ITEMS).select("run_date", "id")
    ) == [(JUNE, 3)]

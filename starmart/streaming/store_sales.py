"""A streaming report of the orders placed per store and hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import MONEY, or_zero
from starmart.loading.layout import KEY_BLOCK, with_key_block
from starmart.loading.versioned import VersionedTable
from starmart.operators.cleaning import keep_first
from starmart.retail.source import Status, has_status
from starmart.scratch import materialize
from starmart.sources.warehouse import Warehouse
from starmart.streaming.consumer import StreamConsumer

ORDER_KEY = ["order_id"]
STORE_HOUR_KEY = ["event_date", "hour_start", "store_id"]
MONTH_COLUMN = "event_month"


class StoreSales(StreamConsumer):
    """Counts each order once, in the hour and store of its earliest 'placed' message.

    A late message can move an order to an earlier hour, so both its old and new store-hour groups
    are recomputed. Orders are stored both by store-hour and by order ID. The latter table is
    written last, so a batch retried after a partial write still sees each order's previous group.
    """

    table = "hourly_store_sales"

    def __init__(self, warehouse: Warehouse, stores: DataFrame):
        super().__init__(warehouse)
        self._stores = stores.select("store_id", "store_name")
        self._report = VersionedTable(
            warehouse, self.table, STORE_HOUR_KEY, MONTH_COLUMN
        )
        self._by_cell = VersionedTable(
            warehouse, "placements_by_hour", [*STORE_HOUR_KEY, *ORDER_KEY], MONTH_COLUMN
        )
        self._by_id = VersionedTable(
            warehouse, "order_placements", ORDER_KEY, KEY_BLOCK
        )

    def read(self) -> DataFrame:
        return self._report.read()

    def absorb(self, batch_df: DataFrame, batch_no: int) -> None:
        earliest_df = placements_df = materialize(
            _keep_earliest_per_order(_extract_placements(batch_df))
        )
        candidates_df = store_hours_df = None
        if self._by_id.exists():
            candidates_df = materialize(
                earliest_df.unionByName(self._by_id.matching(earliest_df))
            )
            earliest_df = _keep_earliest_per_order(candidates_df)
        self._by_cell.upsert(
            earliest_df.select(*STORE_HOUR_KEY, *ORDER_KEY, "amount", MONTH_COLUMN),
            delete=candidates_df,
        )
        if candidates_df is not None:
            store_hours_df = materialize(
                candidates_df.select(*STORE_HOUR_KEY, MONTH_COLUMN).distinct()
            )
            placements_df = self.placed_in(store_hours_df)
        report_df = (
            placements_df.groupBy(*STORE_HOUR_KEY, MONTH_COLUMN)
            .agg(
                F.count("*").alias("order_count"),
                or_zero(F.sum("amount")).cast(MONEY).alias("amount"),
            )
            .join(self._stores, "store_id", "left")
        )
        self._report.upsert(report_df, delete=store_hours_df)
        self._by_id.upsert(earliest_df)

    def placed_in(self, store_hours_df: DataFrame) -> DataFrame:
        """Return the stored orders for these store-hours, scanning only their months and dates."""
        return self._by_cell.matching(store_hours_df, STORE_HOUR_KEY)


def _extract_placements(messages_df: DataFrame) -> DataFrame:
    event_date = F.to_date("event_at")
    hour_start = event_date.cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour("event_at")
    )
    placed_df = messages_df.where(
        F.col("order_id").isNotNull() & has_status(Status.PLACED)
    )
    return with_key_block(placed_df, "order_id").select(
        *("order_id", "event_at", "message_id", "store_id", "amount", KEY_BLOCK),
        hour_start.alias("hour_start"),
        event_date.alias("event_date"),
        F.trunc(event_date, "month").alias("event_month"),
    )


def _keep_earliest_per_order(placements_df: DataFrame) -> DataFrame:
    return keep_first(placements_df, ORDER_KEY, ["event_at", "message_id"])

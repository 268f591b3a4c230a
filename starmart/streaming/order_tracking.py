"""Track order status from point-of-sale messages that may arrive out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import local_timestamp
from starmart.loading.layout import KEY_BLOCK, with_key_block
from starmart.loading.versioned import VersionedTable
from starmart.retail.source import Status, has_status
from starmart.scratch import materialize
from starmart.sources.warehouse import Warehouse
from starmart.streaming.consumer import StreamConsumer

ORDER_KEY = ["order_id"]
MILESTONES = {
    "placed_at": Status.PLACED,
    "started_at": Status.IN_PROGRESS,
    "rejected_at": Status.REJECTED,
    "shipped_at": Status.SHIPPED,
}


class OrderMilestones(StreamConsumer):
    """Accumulating snapshot of each order's current status and first time at each milestone.

    Messages are deduplicated into a journal, from which the orders in each batch are recomputed.
    """

    table = "fact_order_milestones"
    journal = "order_messages"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._milestones = VersionedTable(warehouse, self.table, ORDER_KEY, KEY_BLOCK)

    def read(self) -> DataFrame:
        return self._milestones.read()

    def absorb(self, batch_df: DataFrame, batch_no: int) -> None:
        events_df = _filter_status_messages(batch_df, *Status).select(
            "message_id", *ORDER_KEY, "order_status", "event_at"
        )
        events_df = materialize(with_key_block(events_df.distinct(), "order_id"))
        has_history = self.journal in self.warehouse
        self.warehouse.insert_missing(
            self.journal, events_df, [*ORDER_KEY, "message_id"], KEY_BLOCK
        )
        if has_history:
            order_keys_df = materialize(
                events_df.select(*ORDER_KEY, KEY_BLOCK).distinct()
            )
            events_df = self.warehouse.matching(self.journal, order_keys_df, ORDER_KEY)
        milestones_df = events_df.groupBy(*ORDER_KEY, KEY_BLOCK).agg(
            *(
                _first_event_time(status).alias(name)
                for name, status in MILESTONES.items()
            ),
            F.max(F.struct("event_at", "order_status"))["order_status"].alias(
                "current_status"
            ),
            F.count("*").alias("message_count"),
        )
        self._milestones.upsert(milestones_df)


class OverdueOrders(StreamConsumer):
    """Alerts for orders that were neither shipped nor rejected by their deadline.

    The current time is the latest event time seen. Each batch re-evaluates the orders it contains,
    so a late message can retract an alert, plus newly due orders from a month-partitioned schedule.
    """

    table = "overdue_orders"
    schedule = "orders_by_due_date"

    def __init__(self, warehouse: Warehouse, allowed_hours: int = 72):
        super().__init__(warehouse)
        self._allowed_hours = allowed_hours
        self._alerts = VersionedTable(warehouse, self.table, ORDER_KEY, KEY_BLOCK)
        self._times = VersionedTable(warehouse, "order_deadlines", ORDER_KEY, KEY_BLOCK)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def absorb(self, batch_df: DataFrame, batch_no: int) -> None:
        state_key = f"{self.table}.clock"
        previous_time = self.warehouse.read_state(state_key)
        max_event_time = F.greatest(F.max("event_at"), local_timestamp(previous_time))
        (current_time,) = batch_df.agg(max_event_time.cast("string")).first()

        candidates_df = self._update_times(batch_df)
        pending_df = self._not_closed_in_time(candidates_df).where(
            F.col("due_at") >= local_timestamp(current_time)
        )
        due_columns = F.to_date("due_at").alias("due_date"), F.trunc(
            "due_at", "month"
        ).alias("due_month")
        schedule_df = pending_df.select(*ORDER_KEY, KEY_BLOCK, *due_columns)
        self.warehouse.insert_missing(
            self.schedule, schedule_df, ["due_date", *ORDER_KEY], "due_month"
        )
        if previous_time is not None:
            newly_due_df = self._times.matching(
                materialize(self.due_between(previous_time, current_time))
            )
            candidates_df = candidates_df.unionByName(newly_due_df).distinct()
        alerts_df = self._not_closed_in_time(candidates_df).where(
            F.col("due_at") < local_timestamp(current_time)
        )
        self._alerts.upsert(alerts_df, delete=candidates_df)
        self.warehouse.write_state(state_key, current_time)

    def due_between(self, start_time: str, end_time: str) -> DataFrame:
        """Return the keys of orders, open when scheduled, that are due in an inclusive date range."""
        date_bounds = [
            F.to_date(local_timestamp(time)) for time in (start_time, end_time)
        ]
        month_filter = F.col("due_month").between(
            *(F.trunc(day, "month") for day in date_bounds)
        )
        due_df = self.warehouse[self.schedule].where(
            month_filter & F.col("due_date").between(*date_bounds)
        )
        return due_df.select(*ORDER_KEY, KEY_BLOCK).distinct()

    def _update_times(self, messages_df: DataFrame) -> DataFrame:
        """Upsert and return the earliest placed and closed timestamps of the orders in a batch."""
        events_df = _filter_status_messages(
            messages_df, Status.PLACED, Status.REJECTED, Status.SHIPPED
        )
        batch_times_df = events_df.groupBy(*ORDER_KEY).agg(
            _first_event_time(Status.PLACED).alias("placed_at"),
            _first_event_time(Status.REJECTED, Status.SHIPPED).alias("closed_at"),
        )
        order_times_df = materialize(with_key_block(batch_times_df, "order_id"))
        if self._times.exists():
            min_exprs = (F.min(name).alias(name) for name in ("placed_at", "closed_at"))
            combined_df = order_times_df.unionByName(
                self._times.matching(order_times_df)
            )
            order_times_df = materialize(
                combined_df.groupBy(*ORDER_KEY, KEY_BLOCK).agg(*min_exprs)
            )
        self._times.upsert(order_times_df)
        return order_times_df

    def _not_closed_in_time(self, orders_df: DataFrame) -> DataFrame:
        due_at = F.col("placed_at") + F.make_dt_interval(
            hours=F.lit(self._allowed_hours)
        )
        return orders_df.withColumn("due_at", due_at).where(
            "(closed_at <= due_at) IS NOT TRUE"
        )


def _filter_status_messages(messages_df: DataFrame, *statuses: Status) -> DataFrame:
    return messages_df.where(F.col("order_id").isNotNull() & has_status(*statuses))


def _first_event_time(*statuses: Status) -> Column:
    return F.min(F.when(has_status(*statuses), F.col("event_at")))

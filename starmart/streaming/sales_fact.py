"""Load order lines into the sales fact table as their files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.errors import LoadError
from starmart.retail.source import line_net, order_month
from starmart.sources.database import Database
from starmart.sources.warehouse import Warehouse
from starmart.streaming.consumer import StreamConsumer


class LiveSalesFact(StreamConsumer):
    """Appends each order line exactly once, enriched with its order date and product category.

    Lines have no unique key for deduplicating replays. Each batch therefore writes its own
    subpartitions under the order months, and a replayed batch overwrites only those.
    """

    table = "fact_sales_live"

    def __init__(self, warehouse: Warehouse, source: Database):
        super().__init__(warehouse)
        self._orders = source["shop_orders"].select("order_id", "order_date")
        self._products = source["products"].select("product_id", "category_id")

    def absorb(self, batch_df: DataFrame, batch_no: int) -> None:
        state_key = f"{self.table}.batch"
        if batch_no < (self.warehouse.read_state(state_key) or 0):
            raise LoadError(
                f"{self.table} is ahead of its stream, whose progress must be lost"
            )
        self.warehouse.write_state(state_key, batch_no)

        # Incoming lines belong to recent orders, so filtering on their ID range avoids a full scan.
        min_id, max_id = batch_df.agg(F.min("order_id"), F.max("order_id")).first()
        fact_df = (
            batch_df.select(
                "order_id", "line_no", "product_id", "quantity", line_net().alias("net")
            )
            .join(self._products, "product_id", "left")
            .join(
                self._orders.where(F.col("order_id").between(min_id, max_id)),
                "order_id",
                "left",
            )
            .withColumns({"order_month": order_month(), "batch_no": F.lit(batch_no)})
        )
        self.warehouse.create_table(
            self.table, fact_df.schema, ["order_month", "batch_no"]
        )
        self.warehouse.overwrite_partitions(self.table, fact_df)

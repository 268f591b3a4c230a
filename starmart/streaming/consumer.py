"""Base class for streaming loads."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.frames import empty_dataframe
from starmart.sources.warehouse import Warehouse


class StreamConsumer(ABC):
    """Updates warehouse tables from a stream. `table` names the main output table.

    Rows can arrive days late and must not be dropped, so a watermark could never evict state from
    a state store. State is kept in partitioned warehouse tables instead: each micro-batch reads
    only the relevant partitions and appends only its changes. The streaming checkpoint is also
    stored in the warehouse.
    """

    table: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_no: int) -> None:
        """Process one micro-batch. Must be idempotent, even after a failure at any point."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. "1 minute"), or else availableNow."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(self.absorb)
            .option(
                "checkpointLocation", f"{self.warehouse.location}/_streams/{self.table}"
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the main table (empty if none arrived)."""
        self.start(stream_df).awaitTermination()
        if self.table not in self.warehouse:
            self.absorb(
                empty_dataframe(self.warehouse.spark, stream_df.schema), batch_no=0
            )
        return self.read()

    def read(self) -> DataFrame:
        """Return the current contents of the main table."""
        return self.warehouse[self.table]

"""Parse and validate point-of-sale messages and load them into staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import json_integer, json_string, parse_json_object
from starmart.retail.source import Status, has_status
from starmart.scratch import materialize
from starmart.streaming.consumer import StreamConsumer


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Add the parsed payload fields and `reject_reason` (first failed check, or null if valid)."""
    payload_json = F.col("_document")
    reject_reason = (
        F.when(F.col("order_id").isNull(), "no_order")
        .when(~has_status(*Status).eqNullSafe(True), "bad_status")
        .when(payload_json.isNull(), "bad_payload")
    )
    fields = {
        "till": json_string(payload_json, "$.till"),
        "carrier": json_string(payload_json, "$.shipment.carrier"),
        "parcels": json_integer(payload_json, "$.shipment.parcels"),
        "reject_reason": reject_reason,
    }
    parsed_df = messages_df.withColumn("_document", parse_json_object("payload"))
    return parsed_df.withColumns(fields).drop("_document")


class FeedIngest(StreamConsumer):
    """Deduplicates messages, staging valid ones parsed and quarantining invalid ones raw.

    Duplicates share an event time, so only that month's partition is checked for them.
    """

    table = "staged_messages"
    quarantine = "quarantined_messages"

    def absorb(self, batch_df: DataFrame, batch_no: int) -> None:
        parsed_df = parse_messages(batch_df.distinct())
        parsed_df = materialize(
            parsed_df.withColumn("event_month", F.trunc("event_at", "month"))
        )
        is_valid = F.col("reject_reason").isNull()
        outputs = {
            self.quarantine: parsed_df.where(~is_valid).drop(
                "till", "carrier", "parcels"
            ),
            self.table: parsed_df.where(is_valid).drop("payload", "reject_reason"),
        }
        for table, df in outputs.items():
            self.warehouse.insert_missing(table, df, ["message_id"], "event_month")

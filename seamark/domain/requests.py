"""Edit form requests. Each inserts, updates or deletes one operation and carries the three form fields."""

from pyspark.sql import DataFrame, SparkSession

from seamark.domain.columns import ALERT_TIME
from seamark.functions import utc
from seamark.sources.tables import read_table

EDITS_TABLE = "operation_edits"
EDIT_SCHEMA = (
    "edit_id bigint, operation_id bigint, edit_type string, submitted_at timestamp, submitted_by string, "
    "evenement string, centre string, alert_date date"
)

# Requests are applied in this order, regardless of arrival order.
EDIT_ORDER = ("submitted_at", "edit_id")
FORM_FIELDS = ("evenement", "centre", ALERT_TIME)


def to_edit_requests(edits: DataFrame) -> DataFrame:
    """Replace `alert_date` with an alert timestamp at midnight UTC. A request may appear as duplicate rows."""
    return edits.withColumn(ALERT_TIME, utc.start_of_day("alert_date")).drop(
        "alert_date"
    )


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pending edit requests in `folder`, without validating or deduplicating them."""
    return to_edit_requests(read_table(spark, folder, EDITS_TABLE, EDIT_SCHEMA))

"""Track changes between application versions and detect duplicate requests submitted under different ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from lendmill import schemas
from lendmill.functions import times
from lendmill.operators.applications import (
    filter_valid_event_times,
    aggregate_submissions,
)
from lendmill.operators.ordered import with_previous
from lendmill.operators.rows import changed_columns
from lendmill.operators.skew import detect_hot_keys
from lendmill.scratch import materialize

DUPLICATE_WINDOW_SEC = times.DAY

# A customer's applications count as the same request if they match on all of these columns.
_REQUEST_COLUMNS = ("product_type", "requested_amount", "term_months")


def diff_versions(applications: DataFrame) -> DataFrame:
    """Return an audit trail of each version after an application's first, with ``changed_columns`` in schema order.

    A version is a distinct row with a valid event time. Versions in the same second are sorted in ascending
    order of their remaining columns.
    """
    keys = ["application_id"]
    value_columns = [
        name for name in schemas.APPLICATION.names if name not in (*keys, "event_time")
    ]
    order_by = ["event_timestamp", *value_columns]
    previous = col("previous")
    valid_rows = filter_valid_event_times(applications.dropna(subset=keys)).select(
        *keys, *order_by
    )
    lagged = with_previous(
        valid_rows, keys, order_by, detect_hot_keys(applications, keys)
    )
    # Exact duplicates are adjacent after sorting, so this filter deduplicates without an extra shuffle.
    return lagged.filter(previous != struct(*order_by)).select(
        *keys,
        col("previous.event_timestamp").alias("previous_at"),
        col("event_timestamp").alias("changed_at"),
        changed_columns(previous, struct(*value_columns), value_columns).alias(
            "changed_columns"
        ),
        col("previous.decision_status").alias("previous_status"),
        "decision_status",
    )


def find_duplicate_requests(
    applications: DataFrame, within_sec: int = DUPLICATE_WINDOW_SEC
) -> DataFrame:
    """Find submissions that repeat a customer's request (product, amount and term) under a new id in ``within_sec``.

    Each submission's request comes from its earliest complete row. Submissions in the same second are ordered by id.
    """
    keys = ["customer_id", *_REQUEST_COLUMNS]
    submissions = aggregate_submissions(
        applications.dropna(subset=list(_REQUEST_COLUMNS)),
        first=F.min(struct("event_timestamp", *_REQUEST_COLUMNS)),
    )
    requests = submissions.select(
        "customer_id",
        "application_id",
        "filed_at",
        *(f"first.{name}" for name in _REQUEST_COLUMNS),
    )
    requests = materialize(requests, "requests")
    lagged = with_previous(
        requests, keys, ["filed_at", "application_id"], detect_hot_keys(requests, keys)
    )
    gap_sec = times.seconds_between(col("previous.filed_at"), col("filed_at"))
    return lagged.filter(gap_sec <= within_sec).select(
        *requests.columns,
        col("previous.application_id").alias("repeats_id"),
        gap_sec.alias("gap_sec"),
    )

"""Detect manual reviews that miss their deadline.

Detection uses *marks*: partial aggregates of events per application and time bucket (``slot``). Marks from
separate batches can be unioned, and an application has few buckets regardless of its event count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when

from lendmill import schemas
from lendmill.functions import times

DEADLINE_SEC = 72 * times.HOUR


def marks(decoded: DataFrame) -> DataFrame:
    """Aggregate the first review time and the first and last decision times per application and time bucket.

    All other messages are grouped under a null id, because their ``last_at`` still advances event time.
    """
    msg_timestamp = col("msg_timestamp")
    status = col("decision_status")
    decided_at = when(status.isin(*schemas.FINAL_DECISIONS), msg_timestamp)
    return decoded.groupBy(
        when(status.isin(*schemas.DECISIONS), col("application_id")).alias(
            "application_id"
        ),
        times.time_bucket(msg_timestamp, DEADLINE_SEC).alias("slot"),
    ).agg(
        F.min(when(status == "manual_review", msg_timestamp)).alias("first_review"),
        F.min(decided_at).alias("first_decision"),
        F.max(decided_at).alias("last_decision"),
        F.max(msg_timestamp).alias("last_at"),
    )


def find_overdue_reviews(partial_aggregates: DataFrame) -> DataFrame:
    """Return the applications whose first review has no decision by its ``deadline``, with any late decision time.

    A time bucket is ``DEADLINE_SEC`` long, so a decision that follows a review in the same bucket is always
    on time. The first and last decision of each bucket are therefore enough to find a late one.
    """
    reviews = partial_aggregates.filter(col("application_id").isNotNull()).withColumn(
        "review_started",
        F.min("first_review").over(Window.partitionBy("application_id")),
    )
    started_at = col("review_started")
    subsequent_decisions = [
        when(col(name) >= started_at, col(name))
        for name in ("first_decision", "last_decision")
    ]
    deadline = times.add_seconds(started_at, DEADLINE_SEC)
    return (
        reviews.filter(started_at.isNotNull())
        .groupBy("application_id", started_at, deadline.alias("deadline"))
        .agg(F.min(least(*subsequent_decisions)).alias("decided_at"))
        .filter("decided_at IS NULL OR decided_at > deadline")
    )

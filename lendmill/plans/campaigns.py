"""Marketing call queries: campaign performance, follow-ups and call centre load."""

from pyspark.sql import DataFrame, SparkSession

from lendmill.operators import campaigns
from lendmill.operators.frequency_cap import apply_cap
from lendmill.plans import tables
from lendmill.plans.sql_views import FILINGS_SQL, TIMED_CALLS_SQL


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct clients called, reached and interested per campaign and region.

    A client is reached if they answered a call. ``interest_rate`` is the ratio of interested to reached clients,
    and ``talk_sec`` is the total duration of answered calls.
    """
    return campaigns.build_funnel(tables.calls(spark, data_dir))


CAMPAIGN_FUNNEL_SQL = """
    SELECT campaign_type, region_code, count(*) AS calls_count, count(*) FILTER (answered) AS answered_count,
        count(DISTINCT client_id) AS clients_called,
        count(DISTINCT client_id) FILTER (answered) AS clients_reached,
        count(DISTINCT client_id) FILTER (answered AND client_response = 'interested') AS clients_interested,
        sum(if(answered AND duration_sec > 0, duration_sec, 0))::BIGINT AS talk_sec,
        clients_interested / nullif(clients_reached, 0) AS interest_rate
    FROM (SELECT *, call_status = 'answered' AS answered FROM calls)
    GROUP BY campaign_type, region_code"""


def call_follow_up_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next call and its delay for each call that requires a follow-up.

    The follow-up is the client's first call with a strictly later timestamp (in seconds), regardless of campaign or
    outcome; ties are broken by lowest call ID. The follow-up columns are null if there is no match.
    """
    return campaigns.compute_follow_up_delays(tables.calls(spark, data_dir))


CALL_FOLLOW_UP_DELAY_SQL = f"""
    WITH timed AS (SELECT * FROM {TIMED_CALLS_SQL} WHERE client_id IS NOT NULL AND called_at IS NOT NULL)
    SELECT earlier.call_id, earlier.client_id, earlier.called_at, later.call_id AS next_call_id,
        later.call_status AS next_call_status, date_diff('second', earlier.called_at, later.called_at) AS delay_sec
    FROM timed AS earlier
    LEFT JOIN timed AS later ON later.client_id = earlier.client_id AND later.called_at > earlier.called_at
    WHERE earlier.follow_up_required
    QUALIFY row_number() OVER (PARTITION BY earlier.call_id ORDER BY later.called_at, later.call_id) = 1"""


def call_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent calls per region and day.

    A call is active over the half-open interval [start, end), which may cross midnight. ``peak_at`` is the day's
    earliest call start time at which the peak was reached.
    """
    return campaigns.compute_peak_concurrency(tables.calls(spark, data_dir))


CALL_PEAK_CONCURRENCY_SQL = f"""
    WITH timed AS (SELECT * FROM {TIMED_CALLS_SQL} WHERE called_at IS NOT NULL AND duration_sec > 0),
    levels AS (
        SELECT own.call_id, own.region_code, own.called_at, count(*) AS in_progress
        FROM timed AS own JOIN timed AS other ON own.region_code IS NOT DISTINCT FROM other.region_code
            AND other.called_at <= own.called_at AND own.called_at < other.called_at + to_seconds(other.duration_sec)
        GROUP BY ALL)
    SELECT region_code, called_at::DATE AS call_date, count(*) AS calls_count, max(in_progress) AS peak_calls,
        first(called_at ORDER BY in_progress DESC, called_at) AS peak_at
    FROM levels GROUP BY ALL"""


def call_to_application_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each application to the customer's last answered call in the preceding week.

    One row per customer and application; ``filed_at`` is its earliest valid timestamp. The 168-hour lookback window
    includes both bounds, and ties are broken by lowest call ID. The call columns are null if there is no match.
    """
    return campaigns.attribute_applications(
        tables.applications(spark, data_dir), tables.calls(spark, data_dir)
    )


CALL_TO_APPLICATION_ATTRIBUTION_SQL = f"""
    SELECT filing.customer_id, application_id, filed_at, call_id, campaign_type,
        date_diff('second', called_at, filed_at) AS lag_sec
    FROM {FILINGS_SQL} AS filing
    LEFT JOIN (SELECT * FROM {TIMED_CALLS_SQL} WHERE call_status = 'answered') AS contact
        ON contact.customer_id = filing.customer_id AND called_at BETWEEN filed_at - INTERVAL 168 HOURS AND filed_at
    QUALIFY row_number() OVER (PARTITION BY filing.customer_id, application_id ORDER BY called_at DESC, call_id) = 1"""


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the seven-day application conversion rates of answered and unanswered calls.

    One row per campaign. ``uplift`` is the difference between the two rates, and ``z_score`` is that difference
    divided by its standard error.
    """
    return campaigns.compute_uplift(
        tables.applications(spark, data_dir), tables.calls(spark, data_dir)
    )


CAMPAIGN_UPLIFT_SQL = f"""
    WITH filings AS {FILINGS_SQL},
    attempts AS (
        SELECT campaign_type, coalesce(call_status = 'answered', false) AS answered,
            EXISTS (
                SELECT 1 FROM filings WHERE filings.customer_id = attempt.customer_id
                    AND filed_at BETWEEN called_at AND called_at + INTERVAL 168 HOURS)::INT AS applied
        FROM {TIMED_CALLS_SQL} AS attempt WHERE customer_id IS NOT NULL AND called_at IS NOT NULL)
    SELECT campaign_type, count(*) FILTER (answered) AS answered_count,
        count(*) FILTER (NOT answered) AS unanswered_count,
        avg(applied) FILTER (answered) AS answered_rate, avg(applied) FILTER (NOT answered) AS unanswered_rate,
        answered_rate - unanswered_rate AS uplift,
        uplift / nullif(sqrt(var_pop(applied) * count(*) / nullif(answered_count * unanswered_count, 0)), 0) AS z_score
    FROM attempts GROUP BY campaign_type"""


def call_frequency_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a cap of one call per client per 24 hours, flagging each blocked call and the call that blocked it.

    A call is allowed if at least 24 hours have passed since the client's last allowed call; blocked calls do not
    reset the window. Calls in the same second are processed in ID order.
    """
    return apply_cap(tables.calls(spark, data_dir))


CALL_FREQUENCY_CAP_SQL = f"""
    WITH RECURSIVE timed AS (
        SELECT call_id, client_id, called_at,
            row_number() OVER (PARTITION BY client_id ORDER BY called_at, call_id) AS no
        FROM {TIMED_CALLS_SQL} WHERE client_id IS NOT NULL AND called_at IS NOT NULL),
    walk AS (
        SELECT *, call_id AS allowed_id, called_at AS allowed_at FROM timed WHERE no = 1
        UNION ALL
        SELECT timed.*,
            if(timed.called_at >= allowed_at + INTERVAL 24 HOURS, timed.call_id, allowed_id),
            if(timed.called_at >= allowed_at + INTERVAL 24 HOURS, timed.called_at, allowed_at)
        FROM walk JOIN timed ON timed.client_id = walk.client_id AND timed.no = walk.no + 1)
    SELECT call_id, client_id, called_at, call_id = allowed_id AS allowed, nullif(allowed_id, call_id) AS blocked_by
    FROM walk"""

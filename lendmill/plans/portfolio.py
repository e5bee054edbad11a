"""Application portfolio analytics over time and by credit score."""

from pyspark.sql import DataFrame, SparkSession

from lendmill.operators import portfolio, scorecard
from lendmill.plans import tables
from lendmill.plans.applications import APPLICATIONS_LATEST_VERSION_SQL
from lendmill.plans.rules import SCORE_BAND_SQL
from lendmill.plans.sql_views import CLEANED_SQL, cleaned_sql


def monthly_product_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly volume, share of the monthly total, growth and cumulative requested amount.

    Growth is the ratio to the previous calendar month's volume, or null if the product had no rows that month. Rows
    without a valid timestamp are excluded.
    """
    return portfolio.compute_monthly_product_trend(
        tables.read_cleaned_applications(spark, data_dir)
    )


MONTHLY_PRODUCT_TREND_SQL = f"""
    WITH months AS (
        SELECT event_month, date_trunc('month', event_date) AS first_day, product_type,
            count(*) AS applications_count, fsum(requested_amount) AS requested_amount_total
        FROM {CLEANED_SQL} WHERE event_date IS NOT NULL GROUP BY ALL)
    SELECT event_month, product_type, applications_count, requested_amount_total,
        applications_count / sum(applications_count) OVER (PARTITION BY event_month) AS month_share,
        CASE WHEN lag(first_day) OVER history + INTERVAL 1 MONTH = first_day
            THEN applications_count / lag(applications_count) OVER history END AS growth_ratio,
        sum(requested_amount_total) OVER history AS running_amount
    FROM months
    WINDOW history AS (PARTITION BY product_type ORDER BY first_day)"""


def rolling_approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's approval rate over trailing 7-day and 28-day windows.

    Returns one row per region and day with data. Windows span calendar days, and rates are computed over all rows in
    the window rather than by averaging daily rates.
    """
    return portfolio.compute_rolling_approval_rate(
        tables.read_cleaned_applications(spark, data_dir)
    )


ROLLING_APPROVAL_RATE_SQL = f"""
    SELECT DISTINCT region_code, event_date, count(*) OVER (PARTITION BY region_code, event_date) AS applications_count,
        count(*) OVER one_week AS count_7d, count(*) OVER four_weeks AS count_28d,
        sum(is_approved) OVER one_week / count_7d AS rate_7d, sum(is_approved) OVER four_weeks / count_28d AS rate_28d
    FROM {CLEANED_SQL}
    WHERE event_date IS NOT NULL
    WINDOW one_week AS (PARTITION BY region_code ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING),
        four_weeks AS (PARTITION BY region_code ORDER BY event_date RANGE INTERVAL 27 DAYS PRECEDING)"""


def score_cutoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the application volume and requested amount that would pass each credit score cutoff, per product.

    Cutoffs range from 300 to 850 in steps of 10. ``approvals_lost`` counts the approved rows below the cutoff.
    Out-of-range scores are excluded.
    """
    return portfolio.compute_score_cutoff_curve(
        tables.read_cleaned_applications(spark, data_dir)
    )


SCORE_CUTOFF_CURVE_SQL = f"""
    SELECT product_type, cutoff::INT AS cutoff,
        count(*) FILTER (credit_score >= cutoff) AS passing_count,
        passing_count / count(*) AS passing_share,
        fsum(if(credit_score >= cutoff, requested_amount, 0)) AS passing_amount,
        count(*) FILTER (credit_score < cutoff AND is_approved = 1) AS approvals_lost
    FROM (SELECT *, unnest(range(300, 851, 10)) AS cutoff FROM {CLEANED_SQL} WHERE credit_score BETWEEN 300 AND 850)
    GROUP BY product_type, cutoff"""


def score_stability_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each product's monthly score distribution, using its first month as the baseline.

    ``psi`` is the population stability index over eleven 50-point bins, with additive smoothing of 0.5 per bin.
    Values above about 0.25 usually indicate a significant shift.
    """
    return portfolio.compute_score_stability_index(
        tables.read_cleaned_applications(spark, data_dir)
    )


SCORE_STABILITY_INDEX_SQL = f"""
    WITH bins AS (
        SELECT product_type, event_month, bin_no, count(*) AS scores_count,
            (count(*) FILTER (least((credit_score - 300) // 50, 10) = bin_no) + 0.5) / (count(*) + 5.5) AS share
        FROM (SELECT *, unnest(range(11)) AS bin_no FROM {CLEANED_SQL})
        WHERE event_month IS NOT NULL AND credit_score BETWEEN 300 AND 850
        GROUP BY product_type, event_month, bin_no),
    compared AS (
        SELECT *, first(event_month) OVER history AS baseline_month, first(share) OVER history AS baseline
        FROM bins WINDOW history AS (PARTITION BY product_type, bin_no ORDER BY event_month))
    SELECT product_type, event_month, baseline_month, scores_count,
        sum((share - baseline) * ln(share / baseline)) AS psi
    FROM compared GROUP BY ALL"""


def processing_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact percentiles of the processing time by channel and employee review.

    Percentiles are interpolated between neighbouring values. Missing, negative and infinite times are left out.
    """
    return portfolio.processing_time_percentiles(tables.applications(spark, data_dir))


PROCESSING_TIME_PERCENTILES_SQL = """
    SELECT channel, employee_review_flag, count(*) AS timed_count,
        quantile_cont(processing_time_sec, 0.5) AS p50_sec,
        quantile_cont(processing_time_sec, 0.9) AS p90_sec,
        quantile_cont(processing_time_sec, 0.99) AS p99_sec,
        max(processing_time_sec) AS max_sec
    FROM applications
    WHERE isfinite(processing_time_sec) AND processing_time_sec >= 0
    GROUP BY ALL"""


def risk_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk band transition matrix across each customer's successive months with applications.

    A customer's monthly band comes from the first valid score of their last application submitted that month. Later
    versions of an application do not count as transitions. ``move_share`` is the share of all transitions from
    ``from_band``.
    """
    return portfolio.compute_risk_migration(tables.applications(spark, data_dir))


RISK_MIGRATION_SQL = f"""
    WITH filings AS (
        SELECT customer_id, min(event_timestamp) AS filed_at, min(event_month) AS event_month,
            first(credit_score ORDER BY event_timestamp, credit_score) FILTER (credit_score BETWEEN 300 AND 850)
                AS credit_score
        FROM {CLEANED_SQL} WHERE customer_id IS NOT NULL AND application_id IS NOT NULL AND event_month IS NOT NULL
        GROUP BY customer_id, application_id),
    months AS (
        SELECT customer_id, event_month, {SCORE_BAND_SQL} AS to_band FROM filings WHERE credit_score IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id, event_month ORDER BY filed_at DESC, credit_score DESC) = 1)
    SELECT from_band, to_band, count(*) AS moves_count,
        moves_count / sum(moves_count) OVER (PARTITION BY from_band) AS move_share
    FROM (SELECT *, lag(to_band) OVER (PARTITION BY customer_id ORDER BY event_month) AS from_band FROM months)
    WHERE from_band IS NOT NULL
    GROUP BY from_band, to_band"""


def portfolio_runoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the monthly principal due and outstanding balance of approved loans, to plan funding.

    A loan is an application whose latest version is approved. It is repaid in equal instalments starting the next
    month, without interest. Loans that lack a valid timestamp or a term of 1 to 600 months are grouped under a null
    month.
    """
    return portfolio.compute_runoff(tables.applications(spark, data_dir))


PORTFOLIO_RUNOFF_SQL = f"""
    WITH loans AS (
        SELECT *, CASE WHEN event_date IS NOT NULL AND term_months BETWEEN 1 AND 600 THEN term_months END AS term
        FROM {cleaned_sql(f"({APPLICATIONS_LATEST_VERSION_SQL})")}
        WHERE is_approved = 1 AND approved_amount > 0 AND isfinite(approved_amount))
    SELECT product_type, strftime(event_date + to_months(no::INT), '%Y-%m') AS due_month, count(*) AS loans_count,
        fsum(approved_amount / coalesce(term, 1)) AS principal_due,
        fsum(approved_amount * (term - no) / term) AS outstanding
    FROM (SELECT *, unnest(coalesce(range(1, term + 1), [NULL])) AS no FROM loans)
    GROUP BY ALL"""


def approval_rate_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the month-over-month change in approval rate into applicant mix and rate effects.

    For each pair of consecutive months with data, returns one row per region, product and risk level present in
    either month. A month's ``mix_effect`` and ``rate_effect`` values sum to the change in its overall rate.
    """
    return portfolio.decompose_approval_rate_change(
        tables.read_cleaned_applications(spark, data_dir)
    )


APPROVAL_RATE_DRIVERS_SQL = f"""
    WITH sides AS (
        SELECT *, strftime(event_date + to_months(shift), '%Y-%m') AS compared_in
        FROM (SELECT *, unnest([0, 1]) AS shift FROM {CLEANED_SQL} WHERE event_date IS NOT NULL)),
    segments AS (
        SELECT compared_in AS event_month, region_code, product_type, risk_level,
            count(*) FILTER (shift = 0) AS applications_count, count(*) FILTER (shift = 1) AS previous_count,
            coalesce(avg(is_approved) FILTER (shift = 0), avg(is_approved)) AS rate,
            coalesce(avg(is_approved) FILTER (shift = 1), avg(is_approved)) AS old_rate,
            applications_count / nullif(sum(applications_count) OVER (PARTITION BY compared_in), 0) AS share,
            previous_count / nullif(sum(previous_count) OVER (PARTITION BY compared_in), 0) AS old_share
        FROM sides GROUP BY compared_in, region_code, product_type, risk_level)
    SELECT * EXCLUDE (rate, old_rate, share, old_share),
        (share - old_share) * (rate + old_rate) / 2 AS mix_effect,
        (rate - old_rate) * (share + old_share) / 2 AS rate_effect
    FROM segments WHERE mix_effect IS NOT NULL"""


def score_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the credit score separates approvals from rejections (AUC, Gini, KS) per product and month.

    Includes only final decisions with an in-range score. All three metrics are null unless both classes are present.
    """
    return scorecard.compute_score_discrimination(tables.applications(spark, data_dir))


SCORE_DISCRIMINATION_SQL = f"""
    WITH ranked AS (
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank,
            sum(is_approved) OVER by_score / nullif(sum(is_approved) OVER whole, 0)
                - sum(is_rejected) OVER by_score / nullif(sum(is_rejected) OVER whole, 0) AS gap
        FROM {CLEANED_SQL}
        WHERE event_month IS NOT NULL AND credit_score BETWEEN 300 AND 850 AND is_approved + is_rejected = 1
        WINDOW whole AS (PARTITION BY product_type, event_month), by_score AS (whole ORDER BY credit_score))
    SELECT product_type, event_month, sum(is_approved)::BIGINT AS approved_count,
        sum(is_rejected)::BIGINT AS rejected_count,
        (sum(is_approved * mean_rank) - approved_count * (approved_count + 1) / 2)
            / nullif(approved_count * rejected_count, 0) AS auc,
        2 * auc - 1 AS gini, max(abs(gap)) AS ks
    FROM ranked GROUP BY product_type, event_month"""


def approval_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight of evidence (WoE) and information value (IV) to show which features best predict approval.

    Returns one row per feature and bin. A positive ``weight`` favours approval, and ``information_value`` is the
    total for the feature.
    """
    return scorecard.compute_weights_of_evidence(tables.applications(spark, data_dir))


APPROVAL_EVIDENCE_SQL = f"""
    WITH traits AS (
        SELECT decision_status,
            unnest(['credit_score', 'requested_amount', 'term_months', 'product_type', 'channel', 'region_code'])
                AS trait,
            unnest([
                if(credit_score BETWEEN 300 AND 850, credit_score // 50 * 50, NULL)::VARCHAR,
                list_max([
                    lowest FOR lowest IN {list(scorecard.AMOUNT_BINS)}
                    IF lowest <= requested_amount AND NOT isnan(requested_amount)])::VARCHAR,
                term_months::VARCHAR, product_type, channel, region_code]) AS bin
        FROM applications WHERE decision_status IN ('approved', 'rejected')),
    bins AS (
        SELECT trait, bin, count(*) FILTER (decision_status = 'approved') AS approved_count,
            count(*) FILTER (decision_status = 'rejected') AS rejected_count,
            (approved_count + 0.5) / sum(approved_count + 0.5) OVER (PARTITION BY trait) AS approvals,
            (rejected_count + 0.5) / sum(rejected_count + 0.5) OVER (PARTITION BY trait) AS rejections
        FROM traits GROUP BY trait, bin)
    SELECT trait, bin, approved_count, rejected_count, ln(approvals / rejections) AS weight,
        sum((approvals - rejections) * weight) OVER (PARTITION BY trait) AS information_value
    FROM bins"""

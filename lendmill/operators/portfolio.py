"""How the application portfolio develops: trends, score distributions and processing times.

Each report first aggregates the rows. Its windows then run over months, days or score bins only.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    floor,
    lag,
    least,
    lit,
    ln,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform,
    trunc,
    unix_date,
    unix_seconds,
    when,
    zeroifnull,
    zip_with,
)

from lendmill.functions import money, rules, times
from lendmill.operators.applications import (
    filter_valid_event_times,
    aggregate_submissions,
    get_latest_versions,
    with_event_times,
)
from lendmill.operators.percentiles import compute_duration_percentiles
from lendmill.operators.rows import prepend_key_hash, union_all
from lendmill.operators.skew import look_up
from lendmill.scratch import materialize

ROLLING_DAYS = (7, 28)
CUTOFF_STEP = 10
SEGMENT_COLUMNS = ("region_code", "product_type", "risk_level")

# Longer loan terms are treated as data errors.
MAX_TERM_MONTHS = 600

# The stability index uses eleven 50-point score bins, with additive smoothing of 0.5 per bin.
_STABILITY_BINS = 11
_STABILITY_BIN_WIDTH = 50
_SMOOTHING = 0.5

# Multiplier for packing an epoch second and a score into one number. Unlike a struct, its max needs no sort.
_SCORE_SLOTS = rules.MAX_SCORE + 1


def compute_monthly_product_trend(cleaned: DataFrame) -> DataFrame:
    """Compute each product's monthly volume, share of the month, month-over-month growth and cumulative amount."""
    count = col("applications_count")
    month_index = times.month_index(col("event_date"))
    monthly_totals = (
        filter_valid_event_times(cleaned)
        .groupBy("event_month", month_index.alias("month_no"), "product_type")
        .agg(
            F.count("*").alias("applications_count"),
            money.exact_sum(col("requested_amount")).alias("requested"),
        )
    )
    product_window = Window.partitionBy("product_type").orderBy("month_no")
    requested_total = money.sum_to_number(col("requested"))
    return monthly_totals.select(
        "event_month",
        "product_type",
        count,
        requested_total.alias("requested_amount_total"),
        (count / F.sum(count).over(Window.partitionBy("event_month"))).alias(
            "month_share"
        ),
        (count / F.sum(count).over(product_window.rangeBetween(-1, -1))).alias(
            "growth_ratio"
        ),
        F.sum(requested_total).over(product_window).alias("running_amount"),
    )


def compute_rolling_approval_rate(cleaned: DataFrame) -> DataFrame:
    """Compute each region's row count and approval rate over the trailing 7 and 28 calendar days."""
    daily_totals = (
        filter_valid_event_times(cleaned)
        .groupBy("region_code", "event_date")
        .agg(
            F.count("*").alias("applications_count"),
            F.sum("is_approved").alias("approved"),
        )
    )

    def rolling_sum(column: str, days: int) -> Column:
        return F.sum(column).over(
            Window.partitionBy("region_code")
            .orderBy("day_no")
            .rangeBetween(1 - days, 0)
        )

    return daily_totals.withColumn("day_no", unix_date("event_date")).select(
        "region_code",
        "event_date",
        "applications_count",
        *(
            rolling_sum("applications_count", days).alias(f"count_{days}d")
            for days in ROLLING_DAYS
        ),
        *(
            (
                rolling_sum("approved", days) / rolling_sum("applications_count", days)
            ).alias(f"rate_{days}d")
            for days in ROLLING_DAYS
        ),
    )


def compute_score_cutoff_curve(cleaned: DataFrame) -> DataFrame:
    """Compute the passing volume and amount, and the approvals lost, per product and score cutoff."""
    score = col("credit_score")
    bins = (
        cleaned.filter(rules.is_score_in_range(score))
        .groupBy(
            "product_type",
            (floor(score / CUTOFF_STEP) * CUTOFF_STEP).alias("lowest_score"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.sum("is_approved").alias("approved"),
            money.exact_sum(col("requested_amount")).alias("requested"),
        )
    )
    cutoffs = sequence(lit(rules.MIN_SCORE), lit(rules.MAX_SCORE), lit(CUTOFF_STEP))
    meets_cutoff = col("lowest_score") >= col("cutoff")
    passing_count = F.sum(when(meets_cutoff, col("rows")).otherwise(0))
    return (
        bins.withColumn("cutoff", explode(cutoffs))
        .groupBy("product_type", "cutoff")
        .agg(
            passing_count.alias("passing_count"),
            (passing_count / F.sum("rows")).alias("passing_share"),
            zeroifnull(
                money.sum_to_number(
                    money.merge_sums(when(meets_cutoff, col("requested")))
                )
            ).alias("passing_amount"),
            F.sum(when(meets_cutoff, 0).otherwise(col("approved"))).alias(
                "approvals_lost"
            ),
        )
    )


def compute_score_stability_index(cleaned: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each product's monthly scores against its first month."""
    score = col("credit_score")
    bin_index = least(
        floor((score - rules.MIN_SCORE) / _STABILITY_BIN_WIDTH),
        lit(_STABILITY_BINS - 1),
    )
    scored = filter_valid_event_times(cleaned.filter(rules.is_score_in_range(score)))
    monthly_histograms = (
        scored.groupBy(
            "product_type", "event_month", bin_index.cast("int").alias("bin_no")
        )
        .count()
        .groupBy("product_type", "event_month")
        .agg(
            F.sum("count").alias("scores_count"),
            map_from_entries(collect_list(struct("bin_no", "count"))).alias("bins"),
        )
    )
    shares = transform(
        sequence(lit(0), lit(_STABILITY_BINS - 1)),
        lambda i: (zeroifnull(col("bins")[i]) + _SMOOTHING)
        / (col("scores_count") + _SMOOTHING * _STABILITY_BINS),
    )
    baseline = F.min(struct("event_month", "shares")).over(
        Window.partitionBy("product_type")
    )
    psi_terms = zip_with(
        "shares",
        "baseline.shares",
        lambda actual, expected: (actual - expected) * ln(actual / expected),
    )
    return (
        monthly_histograms.withColumn("shares", shares)
        .withColumn("baseline", baseline)
        .select(
            "product_type",
            "event_month",
            col("baseline.event_month").alias("baseline_month"),
            "scores_count",
            aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term).alias("psi"),
        )
    )


def processing_time_percentiles(applications: DataFrame) -> DataFrame:
    """Exact percentiles of the finite, non-negative processing times per channel and review flag."""
    duration_sec = col("processing_time_sec")
    valid_df = applications.filter((duration_sec >= 0) & (duration_sec < float("inf")))
    return compute_duration_percentiles(
        valid_df, ["channel", "employee_review_flag"], duration_sec, "timed_count"
    )


def compute_risk_migration(applications: DataFrame) -> DataFrame:
    """Count risk band transitions between the successive months in which each customer applies.

    Each application counts once, in its submission month and with its first valid score. A customer's monthly band
    comes from their latest such application, so each window partition has one row per month. ``move_share`` is the
    share of all transitions from ``from_band``.
    """
    score = when(rules.is_score_in_range(col("credit_score")), col("credit_score"))
    first_score = pmod(
        F.min(unix_seconds("event_timestamp") * _SCORE_SLOTS + score), _SCORE_SLOTS
    )
    last_score = pmod(
        F.max(unix_seconds("filed_at") * _SCORE_SLOTS + col("score")), _SCORE_SLOTS
    )
    monthly_bands = (
        aggregate_submissions(applications, score=first_score)
        .dropna(subset="score")
        .groupBy(
            "customer_id",
            times.month_label(times.utc_date(col("filed_at"))).alias("event_month"),
        )
        .agg(rules.risk_band(last_score).alias("to_band"))
    )
    previous_band = lag("to_band").over(
        Window.partitionBy(*prepend_key_hash("customer_id")).orderBy("event_month")
    )
    transitions = (
        monthly_bands.withColumn("from_band", previous_band)
        .filter(col("from_band").isNotNull())
        .groupBy("from_band", "to_band")
        .agg(F.count("*").alias("moves_count"))
    )
    from_band_total = F.sum("moves_count").over(Window.partitionBy("from_band"))
    return transitions.withColumn("move_share", col("moves_count") / from_band_total)


def compute_runoff(applications: DataFrame) -> DataFrame:
    """Compute the principal due on approved loans and the remaining ``outstanding`` balance, per product and month.

    A loan is an application whose latest version is approved. It is repaid in equal instalments from the next
    month. Loans are aggregated by month and term first, so schedules are generated per cohort rather than per loan.
    Loans without a valid time or term have no schedule; their full principal is reported under a null month.
    """
    amount = col("approved_amount")
    term = col("term_months")
    instalment_no = col("instalment_no")
    is_approved_loan = (
        (col("decision_status") == "approved") & (amount > 0) & (amount < float("inf"))
    )
    is_scheduled = term.between(1, MAX_TERM_MONTHS) & col("event_date").isNotNull()
    cohorts = (
        with_event_times(get_latest_versions(applications).filter(is_approved_loan))
        .withColumn("term_months", when(is_scheduled, term))
        .groupBy("product_type", trunc("event_date", "month").alias("granted_in"), term)
        .agg(
            F.count("*").alias("loans"),
            money.sum_to_number(money.exact_sum(amount)).alias("principal"),
        )
    )
    due_month = times.month_label(add_months("granted_in", instalment_no))
    return (
        cohorts.withColumn("instalment_no", explode_outer(sequence(lit(1), term)))
        .groupBy("product_type", due_month.alias("due_month"))
        .agg(
            F.sum("loans").alias("loans_count"),
            F.sum(col("principal") / coalesce(term, lit(1))).alias("principal_due"),
            F.sum(col("principal") * (term - instalment_no) / term).alias(
                "outstanding"
            ),
        )
    )


def decompose_approval_rate_change(cleaned: DataFrame) -> DataFrame:
    """Decompose the month-over-month approval rate change into each segment's ``mix_effect`` and ``rate_effect``.

    Uses the Kitagawa decomposition: share change times mean rate, and rate change times mean share.
    A segment missing from one of the two months uses the other month's rate, so it has only a mix effect.
    """
    month = trunc("event_date", "month").alias("month")
    measures = F.count("*").alias("rows"), avg("is_approved").alias("rate")
    segments = (
        filter_valid_event_times(cleaned)
        .groupBy(month, *SEGMENT_COLUMNS)
        .agg(*measures)
    )
    current = materialize(segments, "segments")
    previous = current.select(add_months("month", 1), *SEGMENT_COLUMNS, "rows", "rate")
    combined = union_all(
        [
            current,
            previous.toDF("month", *SEGMENT_COLUMNS, "rows_before", "rate_before"),
        ]
    )
    monthly_totals = combined.groupBy("month").agg(
        F.sum("rows").alias("total"), F.sum("rows_before").alias("total_before")
    )
    paired = combined.groupBy("month", *SEGMENT_COLUMNS).agg(
        zeroifnull(F.max("rows")).alias("applications_count"),
        zeroifnull(F.max("rows_before")).alias("previous_count"),
        coalesce(F.max("rate"), F.max("rate_before")).alias("rate"),
        coalesce(F.max("rate_before"), F.max("rate")).alias("rate_before"),
    )
    share = col("applications_count") / col("total")
    previous_share = col("previous_count") / col("total_before")
    rate = col("rate")
    previous_rate = col("rate_before")
    return look_up(
        paired, materialize(monthly_totals.dropna(), "months"), ["month"]
    ).select(
        times.month_label(col("month")).alias("event_month"),
        *SEGMENT_COLUMNS,
        "applications_count",
        "previous_count",
        ((share - previous_share) * (rate + previous_rate) / 2).alias("mix_effect"),
        ((rate - previous_rate) * (share + previous_share) / 2).alias("rate_effect"),
    )

"""The three reporting marts over cleaned applications.

A mart is built in two steps. Rows are first aggregated into additive *totals*, which can be stored and
merged without loss of precision. The mart's rounded measures are then derived from those totals.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, when

from lendmill import schemas
from lendmill.functions import money
from lendmill.operators.applications import ZERO_FILL_COLUMNS

_COUNT_COLUMNS = (
    "applications_count",
    *(f"{decision}_count" for decision in schemas.DECISIONS),
)
_AMOUNT_COLUMNS = ("requested_amount", "approved_amount")


@dataclass(frozen=True)
class Mart:
    """A mart definition: its name, grouping keys and whether it reports amount totals, means or both."""

    name: str
    keys: tuple[str, ...]
    amount_totals: bool = True
    amount_means: bool = True
    in_key_order: bool = False


BY_REGION_PRODUCT = Mart(
    "agg_by_region_product", ("region_code", "product_type", "risk_level")
)
BY_DAY = Mart("agg_by_day", ("event_date",), amount_means=False, in_key_order=True)
BY_CHANNEL = Mart(
    "agg_by_channel", ("channel", "employee_review_flag"), amount_totals=False
)
MARTS = (BY_REGION_PRODUCT, BY_DAY, BY_CHANNEL)


def build(cleaned: DataFrame, mart: Mart) -> DataFrame:
    """Build one mart from cleaned applications."""
    return build_from_totals(aggregate_totals(cleaned, mart.keys), mart)


def aggregate_totals(cleaned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate cleaned applications into additive totals per key."""
    return cleaned.groupBy(*keys).agg(*_total_aggregates())


def aggregate_combined_totals(
    cleaned: DataFrame,
    marts: Sequence[Mart],
    extra_keys: Sequence[str] = (),
    extra_aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate totals for several marts in a single scan; the ``mart`` column identifies each row's mart.

    ``extra_keys`` and ``extra_aggregates`` are added to every mart.
    """
    keys = [*extra_keys, *(key for mart in marts for key in mart.keys)]
    mart_name = coalesce(
        *(when(grouping(mart.keys[0]) == 0, mart.name) for mart in marts)
    )
    grouped = cleaned.groupingSets([(*extra_keys, *mart.keys) for mart in marts], *keys)
    return grouped.agg(mart_name.alias("mart"), *_total_aggregates(), *extra_aggregates)


def select_mart_totals(combined_totals: DataFrame, mart: Mart) -> DataFrame:
    """Filter the output of ``aggregate_combined_totals`` to one mart."""
    return combined_totals.filter(col("mart") == mart.name)


def merge_totals(partial_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge separately computed partial totals by key."""
    return partial_totals.groupBy(*keys).agg(
        *(
            F.sum(name).alias(name)
            for name in (*_COUNT_COLUMNS, "score_sum", "score_count")
        ),
        *(money.merge_sums(col(name)).alias(name) for name in ZERO_FILL_COLUMNS),
    )


def build_from_totals(totals: DataFrame, mart: Mart) -> DataFrame:
    """Apply ``compute_measures``, then sort by key (nulls first) if ``mart.in_key_order`` is set."""
    result = compute_measures(totals, mart)
    return result.orderBy(*mart.keys) if mart.in_key_order else result


def compute_measures(totals: DataFrame, mart: Mart) -> DataFrame:
    """Derive a mart's columns from totals, rounding amounts and means to two decimals and the approval rate to four."""
    row_count = col("applications_count")
    measures = {}
    if mart.amount_totals:
        measures |= {
            f"{name}_total": money.rounded_sum(col(name)) for name in _AMOUNT_COLUMNS
        }
    if mart.amount_means:
        measures |= {
            f"avg_{name}": money.rounded_sum(col(name), row_count)
            for name in _AMOUNT_COLUMNS
        }
    measures |= {
        "avg_credit_score": money.rounded_ratio(
            col("score_sum"), col("score_count"), 2
        ),
        "avg_processing_time_sec": money.rounded_sum(
            col("processing_time_sec"), row_count
        ),
    }
    measure_columns = (value.alias(name) for name, value in measures.items())
    return with_approval_rate(
        totals.select(*mart.keys, *_COUNT_COLUMNS, *measure_columns)
    )


def with_approval_rate(counts: DataFrame) -> DataFrame:
    """Add ``approval_rate`` as ``approved_count / applications_count``, rounded half-up to four decimals."""
    rate = money.rounded_ratio(col("approved_count"), col("applications_count"), 4)
    return counts.withColumn("approval_rate", rate)


def _total_aggregates() -> list[Column]:
    return [
        count("*").alias("applications_count"),
        *(
            F.sum(f"is_{decision}").alias(f"{decision}_count")
            for decision in schemas.DECISIONS
        ),
        F.sum("credit_score").alias("score_sum"),
        count("credit_score").alias("score_count"),
        *(money.exact_sum(col(name)).alias(name) for name in ZERO_FILL_COLUMNS),
    ]

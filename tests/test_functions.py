"""Boundary-value tests for column expressions."""

import json
import math
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, lit, timestamp_micros
from pyspark.sql.types import BooleanType, DoubleType, IntegerType

from lendmill.functions import csv_text, identifiers, json_text, money, rules, times

pytestmark = pytest.mark.fast
from tests.compare import to_rows


@pytest.fixture
def value(spark):
    """Return the input column that ``evaluate_expression`` populates."""
    return col("value")


def evaluate_expression(spark, expression, values, arrow_type=pa.string()):
    """Return a dict mapping each input value to the expression's result."""
    df = spark.createDataFrame(pa.table({"value": pa.array(list(values), arrow_type)}))
    return dict(zip(values, (row[0] for row in to_rows(df.select(expression)))))


def test_parse_plain_time_requires_exact_format(spark, value):
    expected = {
        "2025-03-01 09:05:00": datetime(2025, 3, 1, 9, 5),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "0001-01-01 00:00:00": datetime(1, 1, 1),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
        # This local time falls in a DST gap in the session time zone.
        "2025-10-05 02:15:00": datetime(2025, 10, 5, 2, 15),
    }
    invalid = [
        "2025-02-29 00:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01 09:05:60",
        "0000-01-01 00:00:00",
        "2025-03-01",
    ]
    malformed = [
        "2025-3-1 9:5:0",
        " 2025-03-01 09:05:00",
        "2025-03-01 09:05:00\n",
        "2025-03-01 09:05:00.5",
        "",
        None,
    ]
    expected |= dict.fromkeys(
        [*invalid, *malformed, "2025-03-01T09:05:00", "２025-03-01 09:05:00"]
    )
    assert (
        evaluate_expression(spark, times.parse_plain_time(value), expected) == expected
    )


def test_parse_iso_time_applies_utc_offset(spark, value):
    expected_by_zone = {
        "Z": datetime(2025, 3, 1, 10),
        "+03": datetime(2025, 3, 1, 7),
        "-0530": datetime(2025, 3, 1, 15, 30),
    }
    expected_by_zone |= dict.fromkeys(
        ["+03:00", "", ".5Z", "z", "+3", "+99", "+0360", " UTC"]
    )
    expected = {
        f"2025-03-01T10:00:00{zone}": timestamp
        for zone, timestamp in expected_by_zone.items()
    }
    assert evaluate_expression(spark, times.parse_iso_time(value), expected) == expected


def test_formatted_timestamps_drop_fractional_seconds_and_round_trip(spark, value):
    expected = {
        1_999_999: "1970-01-01 00:00:01",
        -1: "1969-12-31 23:59:59",
        1_759_630_500_000_000: "2025-10-05 02:15:00",
    }
    timestamp = timestamp_micros(value)
    assert (
        evaluate_expression(
            spark, times.format_plain_time(timestamp), expected, pa.int64()
        )
        == expected
    )
    round_tripped = times.format_plain_time(
        times.parse_iso_time(times.format_iso_time(timestamp))
    )
    assert evaluate_expression(spark, round_tripped, expected, pa.int64()) == expected


def test_sequence_ids_are_zero_padded_but_never_truncated(spark, value):
    expected = {
        0: "loan_000000000",
        42: "loan_000000042",
        5_000_000_000: "loan_5000000000",
        -1: None,
        None: None,
    }
    assert (
        evaluate_expression(
            spark, identifiers.sequence_id("loan_", value), expected, pa.int64()
        )
        == expected
    )


def test_client_to_customer_id_replaces_only_leading_prefix(spark, value):
    expected = {
        "client_7": "cust_7",
        "client_client_7": "cust_client_7",
        "client_": "cust_",
    }
    expected |= dict.fromkeys(["Client_7", "clientX7", " client_7", "cust_7", None])
    assert (
        evaluate_expression(spark, identifiers.client_to_customer_id(value), expected)
        == expected
    )


def test_risk_bands_change_at_620_and_720(spark, value):
    expected = {
        -5: "high",
        619: "high",
        620: "medium",
        719: "medium",
        720: "low",
        999: "low",
        None: None,
    }
    assert (
        evaluate_expression(spark, rules.risk_band(value), expected, pa.int32())
        == expected
    )


def test_scores_are_clamped_and_truncated(spark, value):
    expected = {299.9: 300, 700.9: 700, 900.0: 850, math.inf: 850, None: None}
    assert (
        evaluate_expression(spark, rules.clamp_score(value), expected, pa.float64())
        == expected
    )


def test_granted_amounts_are_truncated_in_double_arithmetic(spark, value):
    expected = {
        5500.0: 3849,
        -15.0: -10,
        1e19: 7 * 10**18,
        1e20: None,
        math.nan: None,
        math.inf: None,
        None: None,
    }
    assert (
        evaluate_expression(
            spark,
            rules.granted_amount(lit("manual_review"), value, 0.7),
            expected,
            pa.float64(),
        )
        == expected
    )
    rejected_amounts = evaluate_expression(
        spark, rules.granted_amount(lit("rejected"), value, 0.7), expected, pa.float64()
    )
    assert set(rejected_amounts.values()) == {0}


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            IntegerType(),
            {
                "+7": 7,
                "-007": -7,
                "2147483647": 2**31 - 1,
                "2147483648": None,
                "1.5": None,
                " 7": None,
            },
        ),
        (
            DoubleType(),
            {
                "1.5": 1.5,
                "-2e3": -2000.0,
                "7,500": None,
                "5d": None,
                "NaN": None,
                "1.5 ": None,
            },
        ),
        (
            BooleanType(),
            {
                "true": True,
                "FALSE": False,
                "yes": None,
                "1": None,
                "t": None,
                "true ": None,
            },
        ),
    ],
    ids=["integer", "double", "boolean"],
)
def test_csv_fields_are_cast_strictly(spark, value, kind, expected):
    assert (
        evaluate_expression(spark, csv_text.cast_field(value, kind), expected)
        == expected
    )


def test_is_json_object_matches_strict_parser(spark, value):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=reject_constant), dict)
        except ValueError:
            return False

    # Generate fuzz inputs by randomly mutating one valid JSON object.
    rng = Random(1)
    valid_json = '{"id":"a\\"b","n":[1,-2.5e3,{"x":null}],"é":true} '
    replacements = [
        "",
        " ",
        ",",
        "]",
        "}",
        "{",
        '"',
        "'",
        "0",
        "\\",
        ":",
        "\t",
        "/**/",
        ",1",
        "NaN",
        "],[",
        "\x0c",
    ]
    spans = [
        (rng.randrange(len(valid_json) + 1), rng.randrange(3)) for _ in range(3000)
    ]
    texts = {
        valid_json[:start] + rng.choice(replacements) + valid_json[start + length :]
        for start, length in spans
    }
    expected = {text: is_object(text) for text in texts}
    assert 100 < sum(expected.values()) < len(expected) - 100
    assert (
        evaluate_expression(spark, json_text.is_json_object(value), expected)
        == expected
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_and_means_round_half_up_regardless_of_partitioning(
    spark, value, partitions
):
    rng = Random(2)
    groups = {
        group_id: [Decimal(rng.randrange(-99_999, 99_999)) / 100 for _ in range(8)]
        for group_id in range(300)
    }
    groups |= {
        -1: [Decimal("1.005")],
        -2: [Decimal("-0.125")],
        -3: [Decimal("0.1")] * 999 + [Decimal("1e11")],
    }
    rows = [
        (group_id, float(amount))
        for group_id, amounts in groups.items()
        for amount in amounts
    ]
    df = spark.createDataFrame(rows, "no int, value double").repartition(partitions)
    total = money.exact_sum(value)
    actual_df = df.groupBy("no").agg(
        money.rounded_sum(total), money.rounded_sum(total, count("*"))
    )

    def round_half_up(amount):
        return float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP))

    expected = [
        (group_id, round_half_up(sum(values)), round_half_up(sum(values) / len(values)))
        for group_id, values in groups.items()
    ]
    assert sorted(to_rows(actual_df)) == sorted(expected)


def test_ratios_round_exact_halves_up(spark, value):
    expected = {32: 0.0313, 3: 0.3333, 20_000: 0.0001, 0: None}
    assert (
        evaluate_expression(
            spark, money.rounded_ratio(lit(1), value, 4), expected, pa.int64()
        )
        == expected
    )

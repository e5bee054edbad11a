"""Tests for skew-handling operators, checked against plain Python reference implementations."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    least,
    lit,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
    zeroifnull,
)

from lendmill.operators import bursts, ordered, skew
from lendmill.operators.frequency_cap import apply_cap
from lendmill.operators.identity import build_identity_groups
from lendmill.operators.percentiles import compute_duration_percentiles
from lendmill.operators.rows import get_max_row_per_key
from lendmill.scratch import materialize
from tests import samples
from tests.compare import assert_rows_equal, assert_results_equal, to_rows

pytestmark = pytest.mark.usefixtures("cluster_paths")


def skewed_keys(rng, count):
    """Return ``count`` random keys, of which about a third are ``hot`` and a sixth are null."""
    return [
        rng.choice(("hot", "hot", None, *(f"k{rng.randrange(60)}" for _ in range(3))))
        for _ in range(count)
    ]


def test_detect_hot_keys_flags_only_high_frequency_keys(spark):
    df = spark.createDataFrame(
        [(key,) for key in skewed_keys(Random(1), 900)], "key string"
    )
    assert_rows_equal(
        df.filter(skew.detect_hot_keys(df, ["key"])).distinct(), [("hot",), (None,)]
    )
    assert skew.detect_hot_keys(spark.range(900), ["id"]) is None
    assert skew.detect_hot_keys(spark.range(0), ["id"]) is None


@pytest.mark.parametrize("split", [True, False], ids=["split", "whole"])
def test_running_aggregates_cover_preceding_rows_per_key(spark, split):
    rng = Random(2)
    rows = [
        (key, row_no, rng.choice((None, *range(-5, 9))))
        for row_no, key in enumerate(skewed_keys(rng, 500))
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, no int, value int"
    )
    aggregates = {"total": (F.sum, col("value")), "least": (F.min, col("value"))}
    result = ordered.with_running_aggregates(
        df,
        ["key"],
        ["no"],
        aggregates,
        skew.detect_hot_keys(df, ["key"]) if split else None,
    )

    def aggregate_preceding(key, row_no):
        values = [
            value
            for other_key, other_no, value in rows
            if other_key == key and other_no < row_no and value is not None
        ]
        return (sum(values), min(values)) if values else (None, None)

    assert_rows_equal(result, [(*row, *aggregate_preceding(*row[:2])) for row in rows])


def test_running_aggregates_distribute_hot_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(4000).withColumn("key", lit("hot"))
    result = ordered.with_running_aggregates(
        df,
        ["key"],
        ["id"],
        {"before": (F.sum, lit(1))},
        skew.detect_hot_keys(df, ["key"]),
    )
    partition_rows = to_rows(
        result.select(spark_partition_id(), col("id") == zeroifnull("before"))
    )
    assert all(is_correct for _, is_correct in partition_rows)
    assert max(Counter(partition_rows).values()) < 4000 / 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    df = spark.createDataFrame(
        [(key,) for key in skewed_keys(Random(7), 600) + ["unlisted"] * 300],
        "key string",
    )
    lookup_rows = [
        (key, i) for i, key in enumerate(("hot", None, "k1", "k2", "unused"))
    ]
    lookup_df = materialize(
        spark.createDataFrame(lookup_rows, "key string, no int"), "table"
    )
    assert_results_equal(
        skew.look_up(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_salts_duplicate_rows_unless_table_can_be_broadcast(
    spark, configure, capsys
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = spark.range(0, 6400, 1, 64).select(least("id", lit(0)).alias("key"))
    lookup_df = materialize(
        spark.createDataFrame([(0, "found")], "key int, value string"), "table"
    )
    partition_rows = to_rows(
        skew.look_up(duplicates_df, lookup_df, ["key"]).select(
            spark_partition_id(), "value"
        )
    )
    assert (
        len(partition_rows) == 6400 and max(Counter(partition_rows).values()) < 6400 / 3
    )

    configure("spark.sql.autoBroadcastJoinThreshold", "1MB")
    skew.look_up(duplicates_df, lookup_df, ["key"]).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "salt" not in plan


@pytest.mark.parametrize(
    ("later", "same_second"),
    [(True, True), (True, False), (False, True), (False, False)],
)
def test_asof_join_matches_brute_force_search(spark, later, same_second):
    rng = Random(3)
    left_rows, right_rows = (
        [
            (key, row_no, rng.randrange(40))
            for row_no, key in enumerate(skewed_keys(rng, 200))
        ]
        for _ in "ab"
    )

    def make_df(rows, prefix):
        df = spark.createDataFrame(rows, f"key string, {prefix}_no int, second int")
        return df.select(
            "key", f"{prefix}_no", timestamp_seconds("second").alias(f"{prefix}_at")
        )

    left_df = make_df(left_rows, "ask")
    right_df = make_df(right_rows, "offer")
    is_hot_key = skew.detect_hot_keys(left_df, ["key"])
    result = ordered.asof_join(
        left_df,
        right_df,
        "key",
        "ask_at",
        "offer_at",
        busy=is_hot_key,
        later=later,
        same_second=same_second,
        within_sec=5,
    )

    def find_nearest(key, second):
        gaps = [
            ((right_sec - second) * (1 if later else -1), row_no)
            for right_key, row_no, right_sec in right_rows
            if key and right_key == key
        ]
        return min(
            (gap for gap in gaps if (0 if same_second else 1) <= gap[0] <= 5),
            default=(None, None),
        )[1]

    assert_rows_equal(
        result.select("ask_no", "offer_no"),
        [(row_no, find_nearest(key, second)) for key, row_no, second in left_rows],
    )


def test_max_row_per_key_returns_entire_row(spark):
    rows = [
        ("a", 2, None),
        ("a", 1, "z"),
        ("b", None, "z"),
        ("b", 0, "a"),
        ("b", 0, "b"),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "key string, rank int, note string")
    result = get_max_row_per_key(df, ["key"], ["rank"], copies=F.count("*"))
    assert_rows_equal(
        result, [("a", 2, None, 2), ("b", 0, "b", 3), (None, None, None, 1)]
    )


def test_percentiles_are_exact(spark):
    rng = Random(4)
    rows = [
        (key, rng.choice((1.0, rng.random() * 100))) for key in skewed_keys(rng, 900)
    ]
    result = compute_duration_percentiles(
        spark.createDataFrame(rows, "key string, value double"),
        ["key"],
        col("value"),
        "n",
    )
    groups = {
        key: [value for other_key, value in rows if other_key == key] for key, _ in rows
    }
    expected = [
        (key, len(values), *np.percentile(values, [50, 90, 99, 100]).tolist())
        for key, values in groups.items()
    ]
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("wait_sec", [64, 100, 1000])
def test_frequency_cap_matches_sequential_reference(spark, wait_sec):
    rng = Random(5)
    calls = [
        (rng.randrange(3000), f"call_{i}", client)
        for i, client in enumerate(skewed_keys(rng, 1500))
    ]
    rows = (
        samples.call(
            call_id, client_id=client, call_time=samples.csv_timestamp(call_sec)
        )
        for call_sec, call_id, client in calls
    )
    expected, last_allowed = [], {}
    for second, call_id, client in sorted(call for call in calls if call[2]):
        if client not in last_allowed or second >= last_allowed[client][0] + wait_sec:
            last_allowed[client] = (second, call_id)
        is_allowed = last_allowed[client][1] == call_id
        expected.append(
            (
                call_id,
                client,
                samples.timestamp_at(second),
                is_allowed,
                None if is_allowed else last_allowed[client][1],
            )
        )
    assert_rows_equal(apply_cap(samples.calls(spark, *rows), wait_sec), expected)


def test_identity_groups_resolve_long_chains_and_shared_applications(spark):
    chain = Random(6).sample([f"chain_{i:03}" for i in range(150)], 150)
    edges = [
        (f"link_{i}", customer) for i in range(149) for customer in chain[i : i + 2]
    ]
    edges += [("shared", f"star_{i:02}") for i in range(40)] * 2
    edges += [(None, "alone"), (None, "apart"), ("own", "apart"), ("own", None)]
    df = samples.applications(
        spark,
        *(
            samples.application(app_id, customer_id=customer)
            for app_id, customer in edges
        ),
    )
    expected = [(customer, "chain_000", 150) for customer in chain] + [
        ("alone", "alone", 1),
        ("apart", "apart", 1),
    ]
    expected += [(f"star_{i:02}", "star_00", 40) for i in range(40)]
    assert_rows_equal(build_identity_groups(df), expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_incremental_bursts_match_sequential_sessionization(spark, seed):
    rng = Random(seed)
    customers = [key or "sparse" for key in skewed_keys(rng, 450)]
    event_rows = [
        (key, rng.randrange(300) * 600 + rng.randrange(2), rng.randrange(6))
        for key in customers
    ]

    def make_activity(rows):
        df = spark.createDataFrame(
            rows, "customer_id string, second int, loan_amount int"
        )
        derived_columns = {
            "application_id": col("loan_amount").cast("string"),
            "submitted_at": timestamp_seconds("second"),
        }
        return materialize(bursts.marks(df.withColumns(derived_columns)), "marks")

    prior_activity = make_activity(event_rows[:300])
    existing_bursts = materialize(bursts.find_bursts(prior_activity), "known")

    # Both lookups return only the requested rows, so the test fails if extend() does not request a row it needs.
    def get_activity_in_intervals(intervals):
        bounds_df = intervals.selectExpr(
            "customer_id AS owner", "first_at AS since", "last_at AS until"
        )
        return prior_activity.join(
            bounds_df,
            expr("customer_id = owner AND last_at BETWEEN since AND until"),
            "left_semi",
        )

    def get_activity_for_applications(applications):
        return prior_activity.join(applications, "application_id", "left_semi")

    new_bursts, replaced_bursts = bursts.extend(
        existing_bursts,
        make_activity(event_rows[300:]),
        get_activity_in_intervals,
        get_activity_for_applications,
    )
    result = existing_bursts.join(
        replaced_bursts, bursts.BURST_KEY, "left_anti"
    ).unionByName(new_bursts)

    sessions = []
    for customer, second, amount in sorted(event_rows):
        if (
            not sessions
            or sessions[-1][0] != customer
            or second > sessions[-1][1][-1] + bursts.SESSION_GAP_SEC
        ):
            sessions.append((customer, [], set()))
        sessions[-1][1].append(second)
        sessions[-1][2].add(amount)
    assert_rows_equal(
        result.withColumns(
            {name: unix_seconds(name) for name in ("burst_start", "burst_end")}
        ),
        [
            (customer, seconds[0], seconds[-1], len(amounts), max(amounts))
            for customer, seconds, amounts in sessions
        ],
    )

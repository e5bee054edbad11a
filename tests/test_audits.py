"""Tests for reconciliation audits that detect missing, duplicate and changed rows."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from lendmill.operators import audits, events
from tests import samples
from tests.compare import assert_rows_equal
from tests.samples import event, message


def table(spark, rows):
    return spark.createDataFrame(
        rows, "key string, left string, right string, amount double"
    )


def test_diff_reports_only_changed_keys(spark):
    unchanged = [
        ("nan", None, None, math.nan),
        (None, "a", "b", 1.0),
        ("twice", "a", "b", 1.0),
    ]
    before = [
        *unchanged,
        ("moved", "a", None, 1.0),
        ("emptied", "", "b", 1.0),
        ("gone", None, None, None),
    ]
    after = [
        *unchanged,
        unchanged[2],
        ("moved", None, "a", 1.0),
        ("emptied", None, "b", 1.0),
        ("new", None, None, None),
    ]
    reordered_df = table(spark, after).select("amount", "right", "left", "key")

    assert_rows_equal(
        audits.diff_by_key(table(spark, before), reordered_df, ["key"]),
        [
            ("moved", "updated", "left,right"),
            ("emptied", "updated", "left"),
            ("gone", "deleted", None),
            ("new", "inserted", None),
            ("twice", "inserted", None),
        ],
    )


@pytest.mark.usefixtures("cluster_paths")
@pytest.mark.parametrize("buckets", [1, 50])
def test_diff_matches_multiset_difference(spark, buckets):
    rng = Random(1)

    def generate_rows(count):
        keys = (
            rng.choice(("hot", None, f"k{rng.randrange(200)}")) for _ in range(count)
        )
        return [
            (key, rng.choice(("a", None)), rng.choice(("a", None)), 1.0) for key in keys
        ]

    common_rows = generate_rows(600)
    before = common_rows + generate_rows(60)
    after = common_rows + generate_rows(60)
    removed_keys = {key for key, *_ in Counter(before) - Counter(after)}
    added_keys = {key for key, *_ in Counter(after) - Counter(before)}
    keys_by_change = {
        "deleted": removed_keys - added_keys,
        "inserted": added_keys - removed_keys,
        "updated": removed_keys & added_keys,
    }

    diff_df = audits.diff_by_key(
        table(spark, before), table(spark, after), ["key"], buckets
    )

    assert_rows_equal(
        diff_df.select("key", "change_type"),
        [(key, change) for change, keys in keys_by_change.items() for key in keys],
    )


def test_diff_rejects_schema_mismatch_and_unknown_key_column(spark):
    df = table(spark, [("a", None, None, 1.0)])
    with pytest.raises(ValueError, match="different columns"):
        audits.diff_by_key(df, df.withColumn("amount", lit(1)), ["key"])
    with pytest.raises(ValueError, match="must be among"):
        audits.diff_by_key(df, df, ["id"])


def test_audit_distinguishes_missing_incomplete_duplicate_and_orphaned_messages(spark):
    def make_messages(*offsets, documents=2, partition=0):
        return [
            message(offset, event(documents=[None] * documents), partition=partition)
            for offset in offsets
        ]

    matching_messages = [
        *make_messages(1),
        message(2, " "),
        message(3, "cut off on purpose"),
        *make_messages(7, partition=1),
    ]
    log_df = samples.messages(spark, *matching_messages, *make_messages(4, 5, 6))
    flat_df = events.flatten_messages(
        samples.messages(
            spark,
            *matching_messages,
            *make_messages(0),
            *make_messages(5, documents=1),
            *make_messages(6, 6),
        )
    )

    assert_rows_equal(
        audits.audit_flat_table(log_df, flat_df),
        [("loans", 0, 5, 1, 2, 1, 4), ("loans", 1, 1, 0, 0, 0, None)],
    )

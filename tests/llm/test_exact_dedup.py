"""Test block-based exact deduplication against a reference implementation that groups by the full text."""

import random
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from lendmill.llm import exact_dedup
from lendmill.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, "a"),
    (3, "A"),
    (3, "A"),
    (3, "b"),
    (4, "É"),
    (5, "é"),
    (6, "a "),
    (None, "z"),
]


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text.encode().lower()].append(doc_id)
    return [
        (member_id, max(ids), len(ids), member_id == max(ids))
        for ids in ids_by_text.values()
        for member_id in ids
    ]


def test_distinguishes_texts_with_shared_blocks_prefixes_or_pairs(spark, cluster_paths):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["ab", "AB", "é", "a", "\0"], k=rng.randrange(7)))
        for _ in range(300)
    ]
    texts += ["ab" * count for count in range(9)] + [
        "abcdefgh",
        "cdabefgh",
        "efghabcd",
        "ABCDEFGH",
    ]
    rows = list(enumerate(texts))
    assert_rows_equal(
        mark_exact_duplicates(make_documents_df(spark, rows), block_bytes=2).drop(
            "text"
        ),
        reference_exact_dedup(rows),
    )


def test_distinguishes_long_texts_differing_by_one_byte(spark):
    long_text = generate_text(1, 100_000)
    rows = list(
        enumerate(
            [
                long_text,
                long_text.upper(),
                long_text[:500_000] + "#" + long_text[500_001:],
                long_text + " ",
            ]
        )
    )
    assert_rows_equal(
        mark_exact_duplicates(make_documents_df(spark, rows), block_bytes=1 << 17).drop(
            "text"
        ),
        reference_exact_dedup(rows),
    )


def test_sorts_hot_key_duplicates_across_multiple_tasks(spark, monkeypatch):
    captured_dfs = []
    materialize = exact_dedup.materialize
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda *args: captured_dfs.append(materialize(*args)) or captured_dfs[-1],
    )
    rows = [(doc_id, "Hot" if doc_id % 2 else str(doc_id)) for doc_id in range(1200)]
    blocks_with_ids = exact_dedup._assign_block_ids(
        exact_dedup._split_into_blocks(make_documents_df(spark, rows), lower, 16)
    )
    (max_duplicates_per_task,) = (
        captured_dfs[0].groupBy("name").count().agg(F.max("count")).first()
    )
    assert (
        blocks_with_ids.select("name").distinct().count() == 601
        and max_duplicates_per_task < 300
    )


def test_marks_duplicates_in_edge_case_rows(spark):
    marked = check_and_drop_conflicting_columns(
        mark_exact_duplicates(
            with_conflicting_columns(
                make_documents_df(spark, EDGE_CASE_ROWS), "keep_id"
            )
        )
    )
    expected = [
        (1, None, 2, 2, False),
        (2, "", 2, 2, True),
        (None, "a", 3, 3, False),
        *[(3, "A", 3, 3, True)] * 2,
    ]
    assert_rows_equal(
        marked,
        expected
        + [(doc_id, text, doc_id, 1, True) for doc_id, text in EDGE_CASE_ROWS[5:]],
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    deduplicated = check_and_drop_conflicting_columns(
        drop_exact_duplicates(
            with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
        )
    )
    assert_rows_equal(deduplicated, [(2, ""), (3, "A"), *EDGE_CASE_ROWS[5:]])


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_rows(mark_exact_duplicates(make_documents_df(spark, []))) == []

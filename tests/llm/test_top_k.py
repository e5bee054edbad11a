"""Test the pruned top-k inner product search against brute-force scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from lendmill.llm import top_k
from lendmill.llm.top_k import quantise, top_inner_products
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import with_conflicting_columns


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(3)


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def make_skewed_vectors(count):
    """Generate vectors with widely varying norms and most of their variance in a few non-axis-aligned directions."""
    rng = np.random.default_rng(5)
    rotation = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    directions = rng.normal(size=(count, 12)) * 0.6 ** np.arange(12) @ rotation
    return (directions * rng.lognormal(4, 1, (count, 1))).astype(int)


def test_block_search_matches_brute_force_with_duplicate_vectors_and_ties(spark):
    matrix = make_skewed_vectors(2400)
    matrix[::3], matrix[40] = matrix[7] * 9, 0
    rows = list(enumerate(matrix.tolist()))
    top_k_df = top_inner_products(
        vectors(spark, rows[::40]), vectors(spark, rows), k=5, block_cells=12 * 50
    )
    assert_rows_equal(top_k_df, brute_force_top_k(rows[::40], rows, 5))


def test_bounds_prune_most_exact_score_computations(spark, monkeypatch):
    score_counts, original_scores = [], top_k._scores
    monkeypatch.setattr(
        top_k,
        "_scores",
        lambda *args: score_counts.append(len(args[1])) or original_scores(*args),
    )
    rows = list(enumerate(make_skewed_vectors(10_000).tolist()))
    table = pa.table(
        {"vec_id": range(len(rows)), "vector": [vector for _, vector in rows]}
    )
    search = top_k._Search.fit(spark.createDataFrame(table), 12, 5)

    actual = search.best(table[:10].append_column("floor", [[-math.inf] * 10]), table)

    assert_rows_equal(
        actual,
        [
            (query_id, vec_id, score)
            for query_id, _, vec_id, score in brute_force_top_k(rows[:10], rows, 5)
        ],
    )
    assert search.leading < 6 and sum(score_counts) < 0.1 * 10 * len(rows)


def test_handles_edge_case_rows(spark):
    large_value = 2**31
    valid_rows = [
        (1, [1, -2]),
        (2, [-3]),
        (3, []),
        (4, [0, 0, 5]),
        (5, [large_value, 1]),
        (6, [large_value, 2]),
        (7, [large_value, 3]),
    ]
    ignored_rows = [
        (None, [1]),
        (8, None),
        (9, [1, None]),
        (10, [2**62]),
        (1, [1, -2]),
        (2, [-9, 9]),
    ]
    vectors_df = with_conflicting_columns(
        vectors(spark, valid_rows + ignored_rows),
        "length",
        "score",
        "rank",
        "floor",
        "band",
    )
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df),
        brute_force_top_k(valid_rows, valid_rows, 20),
    )


@pytest.mark.parametrize("sizes", [(0, 1), (1, 0)], ids=["no queries", "no candidates"])
def test_empty_queries_or_candidates_return_no_rows(spark, sizes):
    assert (
        to_sorted_rows(
            top_inner_products(
                *(vectors(spark, [(size, [1])] * size) for size in sizes)
            )
        )
        == []
    )


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    embedding = lit([0.5, -0.001, 0.0156, math.nan, math.inf, -math.inf, None]).cast(
        "array<float>"
    )
    assert spark.range(1).select(quantise(embedding)).first()[0] == [
        32,
        -1,
        0,
        None,
        None,
        None,
        None,
    ]

"""Test circulant MinHash and near-duplicate clustering against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lendmill.llm import minhash, near_dedup
from lendmill.llm.minhash import SimilarityConfig
from lendmill.llm.near_dedup import mark_near_duplicates
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    replace_random_words,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
    generate_words,
)


def shingle_set(text):
    words = text.encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_similar_pairs(rows):
    shingles = {doc_id: shingle_set(text) for doc_id, text in rows}
    pairs = combinations(sorted(shingles), 2)
    return {
        (a, b)
        for a, b in pairs
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    }


def reference_near_dedup(rows):
    component_labels = {doc_id: doc_id for doc_id, _ in rows}
    for pair in find_similar_pairs(rows):
        min_label, max_label = sorted(component_labels[node] for node in pair)
        component_labels = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in component_labels.items()
        }
    return [
        (
            doc_id,
            len(shingle_set(text)),
            component_labels[doc_id],
            component_labels[doc_id] == doc_id,
        )
        for doc_id, text in rows
    ]


def make_near_threshold_documents():
    """Build document groups where about half the pairs meet the similarity threshold and no member matches all others."""
    words = generate_words("chain", 130)
    overlapping_texts = [
        " ".join(words[start : start + 70]) for start in range(0, 60, 6)
    ]
    mutated_texts = [
        replace_random_words(generate_words(group, 80), (group, i), 1 + i % 3)
        for group in range(4)
        for i in range(14)
    ]
    return list(enumerate(overlapping_texts + mutated_texts))


@pytest.fixture
def compared(monkeypatch):
    """Record the number of text pairs compared in each step."""
    pair_counts = []
    original_confirmed = near_dedup._confirmed
    monkeypatch.setattr(
        near_dedup,
        "_confirmed",
        lambda *args: pair_counts.append(args[0].count()) or original_confirmed(*args),
    )
    return pair_counts


def test_signature_is_minimum_under_each_circular_shift():
    first_perm, shifts = minhash._build_permutations(0, 240)
    second_perm = shifts[:, 0]
    assert np.array_equal(np.sort(first_perm), np.sort(second_perm)) and len(
        np.unique(second_perm)
    ) == len(second_perm)
    # The last shingle maps to the final index, which exercises the shift wraparound.
    shingles = np.array([*range(0, 70_000, 100), first_perm.argmax()])
    for subset in (shingles, shingles[-1:]):
        expected = [
            second_perm[(first_perm[subset] + shift) % len(second_perm)].min()
            for shift in range(240)
        ]
        assert SimilarityConfig().signatures([subset])[0].tolist() == expected


def test_signatures_estimate_jaccard_and_lsh_bands_find_all_pairs_at_threshold():
    rng = np.random.default_rng(3)
    shingle_hashes = rng.integers(1 << 62, size=(300, 200))
    left, right = (
        SimilarityConfig().signatures(list(subsets))
        for subsets in (shingle_hashes[:, :175], shingle_hashes[:, 25:])
    )
    assert (left == right).mean() == pytest.approx(0.75, abs=0.01)
    assert (left == right).reshape(300, 48, 5).all(axis=2).any(axis=1).all()


def test_similarity_threshold_is_inclusive():
    words = generate_words(1, 13)
    texts = [" ".join(words[:count]) for count in (10, 12, 13)]
    assert SimilarityConfig().confirm(
        pa.array(texts[:1] * 2), pa.array(texts[1:])
    ).to_pylist() == [True, False]


def test_components_match_brute_force_with_few_comparisons_for_large_clusters(
    spark, cluster_paths, compared
):
    base_words = generate_words("hot", 120)
    shared_passage = generate_text("passage", 60)
    rows = make_near_threshold_documents()
    rows += [(100 + i, replace_random_words(base_words, i, 2)) for i in range(200)] + [
        (300, " ".join(base_words))
    ]
    rows += [
        (400 + i, f"{shared_passage} {generate_text(('own', i), 16)}")
        for i in range(200)
    ]

    assert_rows_equal(
        mark_near_duplicates(make_documents_df(spark, rows)).drop("text"),
        reference_near_dedup(rows),
    )
    assert sum(compared) < 8 * len(rows)


def test_prefix_filtering_has_no_false_negatives(spark):
    rows = make_near_threshold_documents()
    labeled_rows = [
        (doc_id, doc_id // 3, len(shingle_set(text)), text) for doc_id, text in rows
    ]
    nodes_df = spark.createDataFrame(
        labeled_rows, "node long, label long, n_shingles long, text string"
    ).coalesce(2)
    candidates_df = near_dedup._filter_candidate_prefixes(
        near_dedup._prefixes(nodes_df, SimilarityConfig()), SimilarityConfig()
    )
    pairs = {
        tuple(sorted(row[:2]))
        for row in to_sorted_rows(
            near_dedup._build_prefix_pairs(
                candidates_df, candidates_df, SimilarityConfig()
            )
        )
    }
    expected_pairs = {(a, b) for a, b in find_similar_pairs(rows) if a // 3 != b // 3}
    assert (
        expected_pairs
        and expected_pairs <= pairs
        and all(a // 3 != b // 3 for a, b in pairs)
    )


def test_exact_search_merges_large_cluster_iteratively_without_comparing_all_pairs(
    spark, compared
):
    rows = [
        (doc_id, replace_random_words(generate_words("cloud", 120), doc_id, 1))
        for doc_id in range(1000)
    ]
    labeled_rows = [
        (doc_id, doc_id, len(shingle_set(text)), text) for doc_id, text in rows
    ]
    nodes_df = spark.createDataFrame(
        labeled_rows, "node long, label long, n_shingles long, text string"
    ).coalesce(2)

    labels = set(range(len(rows)))
    for merges_df in near_dedup._iter_remaining_merges(
        near_dedup._prefixes(nodes_df, SimilarityConfig()), nodes_df, SimilarityConfig()
    ):
        label_mapping = dict(to_sorted_rows(merges_df))
        labels = {label_mapping.get(label, label) for label in labels}

    assert len(labels) == 1 and sum(compared) < 60 * len(rows)


def test_handles_edge_case_rows(spark):
    words = generate_words("long", 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a B"),
        (5, "A\tb\n"),
        (5, "A\tb\n"),
        (6, "a b c"),
        (None, "a b"),
    ]
    rows += [
        (7, "É"),
        (8, "é"),
        (None, "z"),
        (9, " ".join(words)),
        (10, replace_random_words(words, 1, 100)),
        (11, "x " * 50),
    ]
    marked_table = check_and_drop_conflicting_columns(
        mark_near_duplicates(
            with_conflicting_columns(make_documents_df(spark, rows), "n_shingles")
        )
    )
    expected = [(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)] + [
        (doc_id, 1, doc_id, True) for doc_id in (4, 6, 7, 8, None, 11)
    ]
    expected += [(doc_id, 1, 4, False) for doc_id in (5, 5, None)] + [
        (9, 149_996, 9, True),
        (10, 149_996, 9, False),
    ]
    assert_rows_equal(marked_table.drop_columns("text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_rows(mark_near_duplicates(make_documents_df(spark, []))) == []


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="percentage"):
        SimilarityConfig(percent=101)

"""Test the count-min sketch prefilter and substring deduplication against a pure-Python reference implementation."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st

from lendmill.llm import count_min
from lendmill.llm.substring_dedup import remove_repeated_passages
from lendmill.llm.words import Words
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def sliding_windows(text, width):
    words = text.encode().split()
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def reference_substring_dedup(rows, width):
    first_doc_ids, deduped_rows = {}, []
    for doc_id, text in sorted(rows):
        duplicate_starts = [
            i
            for i, window in enumerate(sliding_windows(text, width))
            if first_doc_ids.setdefault(window, doc_id) < doc_id
        ]
        removed_indices, words = {
            start + offset for start in duplicate_starts for offset in range(width)
        }, text.encode().split()
        deduped_rows.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed_indices],
                len(words),
                len(removed_indices),
            )
        )
    return deduped_rows


def build_sharded_sketches(texts, shards):
    documents_table = pa.table({"doc_id": range(len(texts)), "text": texts})
    sketch_parts = pa.Table.from_batches(
        count_min.sketch_parts(documents_table.to_batches(100), 3, shards)
    )
    return [sketch_parts.filter(pc.field("shard") == shard) for shard in range(shards)]


@given(
    st.lists(
        st.none() | st.text("ab é\0\t\n\x0b\x0c\r\x1c\xa0", max_size=90), max_size=6
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    texts += [
        "x" * length + suffix for length in (7, 8, 15, 31, 32, 40) for suffix in "aba"
    ]
    words = Words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in (text or "").encode().split()]
    assert [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ] == expected
    assert (
        len(set(expected))
        == len(set(words.hashes()))
        == len(set(zip(expected, words.hashes())))
    )


def test_sketch_has_no_false_negatives_and_few_false_positives():
    texts = [generate_text(seed, 60, vocabulary=70) for seed in range(500)]
    window_counts = Counter(
        window for text in texts for window in sliding_windows(text, 3)
    )
    windows = {
        (doc_id, start): window
        for doc_id, text in enumerate(texts)
        for start, window in enumerate(sliding_windows(text, 3))
    }
    duplicates = {
        position for position, window in windows.items() if window_counts[window] > 1
    }
    repeat_batches = [
        batch
        for shard in build_sharded_sketches(texts, 4)
        for batch in count_min.estimated_repeats(shard.to_batches(), 1)
    ]
    (candidate_batch,) = count_min.gathered_suspects(repeat_batches)
    candidates = {
        (row["doc_id"], start)
        for row in candidate_batch.to_pylist()
        for start in row["suspects"]
    }
    assert (
        duplicates
        and duplicates <= candidates
        and len(candidates - duplicates) < 0.03 * len(windows)
    )


def test_hot_key_does_not_skew_shards():
    shard_sizes = [
        pc.sum(pc.binary_length(shard["keys"])).as_py()
        for shard in build_sharded_sketches(["the same window"] * 1000, 4)
    ]
    assert sum(shard_sizes) == 4 * 1000 and max(shard_sizes) < sum(shard_sizes) / 3


def test_matches_reference_on_random_and_long_input(spark, cluster_paths):
    rng = random.Random(4)
    texts = [
        generate_text(seed, rng.randrange(40), vocabulary=7).replace(
            " ", rng.choice(" \t\n")
        )
        for seed in range(200)
    ]
    texts += [f"{i} all rights are reserved here {i}" for i in range(100)] + [
        generate_text(0, 200_000, vocabulary=30)
    ] * 2
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows), 4, shard_text_bytes=100_000
    ).drop("removed_spans")
    actual = [
        (doc_id, text.encode().split(), *counts)
        for doc_id, text, *counts in to_sorted_rows(deduped_df)
    ]
    assert sorted(actual) == reference_substring_dedup(rows, 4)


def test_preserves_whitespace_and_handles_edge_case_rows(spark):
    unchanged_rows = [
        (None, "p q r", 3),
        (1, " a b c a b c", 6),
        (1, "a b c x", 4),
        (3, None, 0),
        (4, "", 0),
        (5, "a b", 2),
    ]
    unchanged_rows += [(6, "p q r", 3), (6, "p q r", 3), (7, "A b c", 3)]
    rows = [row[:2] for row in unchanged_rows] + [
        (2, "\tone\na  b\nc two  b c x\n"),
        (2, "short"),
    ]
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, rows), "n_words"), 3
    )
    modified_row = (
        2,
        "\tone\ntwo  ",
        8,
        6,
        [{"start": 1, "end": 4}, {"start": 5, "end": 8}],
    )
    assert_rows_equal(
        check_and_drop_conflicting_columns(deduped_df),
        [(*row, 0, []) for row in [*unchanged_rows, (2, "short", 1)]] + [modified_row],
    )


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_rows(remove_repeated_passages(make_documents_df(spark, []))) == []

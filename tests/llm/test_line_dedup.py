"""Test line deduplication against hand-computed cases and a pure-Python reference implementation."""

import random

from lendmill.llm.line_dedup import remove_repeated_lines
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def reference_line_dedup(rows, width):
    seen, deduped_rows = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines) - width + 1):
            window = tuple(lines[start : start + width])
            if window in seen and "".join(window).strip():
                removed_indices.update(range(start, start + width))
            seen.add(window)
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        deduped_rows.append(
            (doc_id, "\n".join(remaining_lines), len(lines), len(removed_indices))
        )
    return deduped_rows


def make_spans(*ranges):
    return [{"start": start, "end": end} for start, end in ranges]


def test_removes_duplicate_windows_and_merges_removed_lines_into_spans(spark):
    texts = {7: "abcd", 8: "xabcdybcd", 9: "abxcd", 10: "pqrpqr", 11: "abcbcd"}
    deduped_df = remove_repeated_lines(
        make_documents_df(
            spark, [(doc_id, "\n".join(text)) for doc_id, text in texts.items()]
        )
    )
    expected = [
        (7, "a\nb\nc\nd", 4, 0, []),
        (8, "x\ny", 9, 7, make_spans((1, 5), (6, 9))),
        (9, "a\nb\nx\nc\nd", 5, 0, []),
        (10, "p\nq\nr", 6, 3, make_spans((3, 6))),
        (11, "", 6, 6, make_spans((0, 6))),
    ]
    assert_rows_equal(deduped_df, expected)


def test_matches_reference_on_random_long_and_skewed_input(spark, cluster_paths):
    rng = random.Random(1)
    lines = ["a", "A", "é", "", " ", "b\r"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(14))))
        for doc_id in range(90)
    ]
    rows += [(100 + i, f"{i}\nall\nrights\nreserved") for i in range(50)]
    rows.append((200, "\n".join(str(rng.randrange(150)) for _ in range(60_000))))
    for width in (2, 3):
        assert_rows_equal(
            remove_repeated_lines(make_documents_df(spark, rows), width).drop(
                "removed_spans"
            ),
            reference_line_dedup(rows, width),
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a\nb\nc"),
        (1, "a\nb\nc\nd"),
        (2, None),
        (3, ""),
        (4, "\n\n\n\n"),
        (5, "x\ny\nz"),
        (5, "x\ny\nz"),
    ]
    rows += [(6, "x\ny\nz\n!"), (6, "other\ntext\nsame\nid")]
    deduped_table = check_and_drop_conflicting_columns(
        remove_repeated_lines(
            with_conflicting_columns(make_documents_df(spark, rows), "n_lines")
        )
    )
    expected = [
        (None, "a\nb\nc", 3, 0),
        (1, "d", 4, 3),
        (2, None, 0, 0),
        (3, "", 1, 0),
        (4, "\n\n\n\n", 5, 0),
    ]
    expected += [(5, "x\ny\nz", 3, 0)] * 2 + [
        (6, "!", 4, 3),
        (6, "other\ntext\nsame\nid", 4, 0),
    ]
    assert_rows_equal(deduped_table.drop_columns("removed_spans"), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []

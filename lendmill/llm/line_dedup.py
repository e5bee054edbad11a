"""Line-level deduplication of passages that occur earlier in the corpus, such as footers and licence notices."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    flatten,
    get,
    greatest,
    lit,
    ltrim,
    posexplode_outer,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    zip_with,
)

from lendmill.llm.documents import (
    bind,
    document_key,
    temp_column_name,
    with_struct_fields,
    join_results,
)
from lendmill.operators.rows import prepend_key_hash
from lendmill.scratch import materialize, settled

_FINGERPRINT_BYTES = 16


def remove_repeated_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove from ``text`` every line covered by a window of consecutive lines that has occurred before.

    Lines are split on line feeds and compared verbatim, using 128 bits of each window's SHA-256. Occurrences are
    ordered by ``doc_id`` (nulls first), then by line, so duplicates within a document are removed too. Windows are
    matched on the original input, not the cleaned text. Adds ``n_lines``, ``n_removed`` and ``removed_spans``, the
    merged ranges of removed lines (zero-based, ``end`` exclusive).

    All-blank windows and texts shorter than a window are kept. A null text stays null and has zero lines;
    an empty text has one. Rows with the same id and text count as one document and get the same result. Different
    texts with the same id are ordered by text hash.

    Texts are never truncated, and empty input gives empty output. Other columns pass through, including nulls,
    unless overwritten by an added column of the same name.
    """
    starts_col = temp_column_name()
    duplicates = _later_windows(documents, window_lines).withColumnRenamed(
        "starts", starts_col
    )
    starts = coalesce(starts_col, array().cast("array<int>"))
    spans = bind(starts, lambda starts: _merge_windows(starts, window_lines))
    cleaned = bind(
        split("text", "\n"),
        lambda lines: bind(spans, lambda spans: _remove_line_spans(lines, spans)),
    )
    return with_struct_fields(
        join_results(documents, duplicates, document_key()), cleaned
    ).drop(starts_col)


@settled
def _later_windows(documents: DataFrame, window_lines: int) -> DataFrame:
    """Return the sorted start lines (``starts``) of each document's duplicate windows, excluding first occurrences."""
    windows = materialize(_fingerprint_windows(documents, window_lines), "windows")
    location = struct("key", "line")
    first_occurrences = (
        windows.groupBy(*prepend_key_hash("fingerprint"))
        .agg(F.min(location).alias("first"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
        .select("fingerprint", "first")
    )
    duplicates = windows.join(first_occurrences, "fingerprint").filter(
        location != col("first")
    )
    return duplicates.groupBy("key").agg(
        sort_array(collect_set("line")).alias("starts")
    )


def _fingerprint_windows(documents: DataFrame, window_lines: int) -> DataFrame:
    def build_windows(lines: Column) -> Column:
        start_lines = F.slice(
            lines, 1, greatest(array_size(lines) - window_lines + 1, lit(0))
        )
        return transform(
            start_lines,
            lambda _, i: concat_ws("\n", F.slice(lines, i + 1, window_lines)),
        )

    fingerprint = unhex(substring(sha2("window", 256), 1, 2 * _FINGERPRINT_BYTES))
    return (
        documents.select(
            document_key(), bind(split("text", "\n"), build_windows).alias("windows")
        )
        .select("key", posexplode_outer("windows").alias("line", "window"))
        .filter(ltrim("window", lit(string.whitespace)) != "")
        .select("key", "line", fingerprint.alias("fingerprint"))
    )


def _merge_windows(starts: Column, width: int) -> Column:
    """Merge overlapping or adjacent windows into spans. ``starts`` must be sorted in ascending order."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(later - earlier > width, lit(True))

    first_starts = F.filter(starts, lambda start, i: has_gap(get(starts, i - 1), start))
    last_starts = F.filter(starts, lambda start, i: has_gap(start, get(starts, i + 1)))
    return zip_with(
        first_starts,
        last_starts,
        lambda first, last: struct(first.alias("start"), (last + width).alias("end")),
    )


def _remove_line_spans(lines: Column, spans: Column) -> Column:
    n_lines = coalesce(array_size(lines), lit(0))
    retained_slices = zip_with(
        concat(array(lit(0)), spans["end"]),
        concat(spans["start"], array(n_lines)),
        lambda start, end: F.slice(lines, start + 1, end - start),
    )
    return struct(
        array_join(flatten(retained_slices), "\n").alias("text"),
        n_lines.cast("long").alias("n_lines"),
        aggregate(
            spans,
            lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        ).alias("n_removed"),
        spans.alias("removed_spans"),
    )

"""Substring deduplication: remove passages that also occur in an earlier document, regardless of line boundaries.

The first pass filters out most unique windows with a count-min sketch, which never underestimates and so has no false
negatives. The second pass groups only the candidate windows by text to find the earliest document containing each.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, octet_length, struct

from lendmill import storage
from lendmill.llm import count_min
from lendmill.llm.documents import temp_column_name, with_struct_fields, join_results
from lendmill.llm.tasks import (
    Batches,
    make_arrow_udf,
    split_binary,
    map_batches,
    run_offsets,
)
from lendmill.llm.words import Words, window_starts
from lendmill.scratch import materialize, settled
from lendmill.session import get_shuffle_partitions

_CLEANED_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start int, end int>>"
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = 13,
    shard_text_bytes: int = 12 * storage.MEBIBYTE,
) -> DataFrame:
    """Remove words from ``text`` covered by a window that also occurs in a document with a lower ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the original input. Each word
    is removed with its trailing whitespace, and all other text is preserved. Adds ``n_words``, ``n_removed`` and
    ``removed_spans`` (0-based word ranges with exclusive ``end``). The sketch uses one shard per ``shard_text_bytes``
    of text, which bounds task memory without affecting the result.

    Null text stays null and has zero words. Documents are not deduplicated against themselves or other rows with the
    same id. Rows with a null id are left unchanged and do not affect other rows.

    Texts are never truncated, and empty input produces empty output. Other columns pass through unchanged, including
    nulls, unless overwritten by an output column of the same name.
    """
    doc_id = col("doc_id").cast("long")
    temp_col = temp_column_name()
    texts = documents.select(doc_id.alias("doc_id"), "text").dropna()
    duplicates = _repeats(texts, window_words, shard_text_bytes).withColumnRenamed(
        "windows", temp_col
    )
    dedup_udf = make_arrow_udf(
        documents.sparkSession,
        partial(_remove_duplicate_spans, width=window_words),
        _CLEANED_SCHEMA,
    )
    cleaned = dedup_udf("text", col(temp_col)["suspects"], col(temp_col)["owned"])
    return with_struct_fields(
        join_results(documents, duplicates, doc_id), cleaned
    ).drop(temp_col)


@settled
def _repeats(texts: DataFrame, width: int, shard_text_bytes: int) -> DataFrame:
    """Return each document's candidate positions (``suspects``) and the hashes of those first seen in it (``owned``).

    Consecutive candidates are shuffled as one passage, and passages are deduplicated to their earliest document before
    being split into windows. Identical passages are thus expanded once, and both aggregations shuffle one row per key
    per task. The returned hashes only need to distinguish windows within a single document.
    """
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    shards = num_partitions * max(
        1, math.ceil(text_bytes / shard_text_bytes / num_partitions)
    )
    candidates = materialize(_find_candidate_windows(texts, width, shards), "suspects")

    passages = map_batches(
        texts.join(candidates, "doc_id"),
        partial(_extract_passages, width=width),
        "doc_id long, text binary",
    )
    distinct_passages = materialize(
        passages.groupBy("text").agg(F.min("doc_id").alias("doc_id")), "passages"
    )
    repartitioned = distinct_passages.repartition(num_partitions, "text")
    first_seen = (
        map_batches(
            repartitioned,
            partial(_extract_windows, width=width),
            "hash long, words binary, doc_id long",
        )
        .groupBy("hash", "words")
        .agg(F.min("doc_id").alias("doc_id"))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("hash").alias("owned"))
    )
    joined = candidates.join(materialize(first_seen, "owned"), "doc_id", "left")
    return joined.select(
        col("doc_id").alias("key"), struct("suspects", "owned").alias("windows")
    )


def _find_candidate_windows(texts: DataFrame, width: int, shards: int) -> DataFrame:
    sketch_parts = map_batches(
        texts,
        partial(count_min.sketch_parts, window_words=width, shards=shards),
        count_min.SHARD_SCHEMA,
    )
    shard_results = _apply_per_shard(
        sketch_parts,
        partial(count_min.estimated_repeats, shards=shards),
        count_min.SHARD_RESULT_SCHEMA,
    )
    return _apply_per_shard(
        shard_results, count_min.gathered_suspects, count_min.CANDIDATES_SCHEMA
    )


def _apply_per_shard(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(batches)

    repartitioned = df.repartitionById(get_shuffle_partitions(df.sparkSession), "shard")
    return repartitioned.groupBy("shard").applyInArrow(apply, schema)


def _extract_passages(batches: Batches, width: int) -> Batches:
    """Extract the words covered by each run of consecutive candidate windows, joined by single spaces."""
    for batch in batches:
        words = Words(batch["text"])
        doc_ids = []
        passages = []
        for doc_id, candidates, (doc_start, doc_end) in zip(
            batch["doc_id"].tolist(), batch["suspects"], pairwise(words.bounds)
        ):
            starts = doc_start + _filter_in_bounds(
                candidates, doc_end - doc_start - width + 1
            )
            runs = run_offsets(starts - np.arange(len(starts)))
            for start, stop in zip(
                words.starts[starts[runs[:-1]]],
                words.ends[starts[runs[1:] - 1] + width - 1],
            ):
                doc_ids.append(doc_id)
                passages.append(b" ".join(words.data[start:stop].tobytes().split()))
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "text": pa.array(passages, pa.binary()),
            }
        )


def _extract_windows(batches: Batches, width: int) -> Batches:
    """Extract all sliding windows from passages, grouped by start modulo ``width`` so they form adjacent slices."""
    for batch in batches:
        words = Words(batch["text"])
        hashes, bounds = words.window_hashes(width)
        starts, _ = window_starts(words.bounds, width)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(bounds))
        offsets = np.append(words.starts, len(words.original))
        slice_indices, phases = np.divmod(starts, width)
        for phase in range(width):
            indices = np.flatnonzero(phases == phase)
            texts = split_binary(words.data, offsets[phase::width]).take(
                slice_indices[indices]
            )
            yield pa.record_batch(
                {
                    "hash": hashes[indices].view(np.int64),
                    "words": texts,
                    "doc_id": doc_ids[indices],
                }
            )


def _remove_duplicate_spans(
    texts: pa.Array, suspects: pa.Array, owned: pa.Array, width: int
) -> pa.Array:
    words = Words(texts)
    hashes, bounds = words.window_hashes(width)
    cleaned = texts.cast(pa.binary()).to_pylist()
    spans = [[] for _ in texts]
    for i, (doc_start, doc_end) in enumerate(pairwise(bounds)):
        to_remove = _filter_in_bounds(suspects[i], doc_end - doc_start)
        if owned[i].is_valid:
            first_seen = np.sort(owned[i].values.to_numpy())
            candidate_hashes = hashes[doc_start + to_remove].view(np.int64)
            to_remove = to_remove[
                first_seen.take(
                    np.searchsorted(first_seen, candidate_hashes), mode="clip"
                )
                != candidate_hashes
            ]
        if len(to_remove):
            gaps = np.flatnonzero(np.diff(to_remove) > width)
            spans[i] = list(
                zip(
                    to_remove[np.append(0, gaps + 1)].tolist(),
                    (to_remove[np.append(gaps, -1)] + width).tolist(),
                )
            )
            starts = (
                words.starts[words.bounds[i] : words.bounds[i + 1]]
                - words.text_offsets[i]
            )
            offsets = [
                0,
                *np.append(starts, len(cleaned[i]))[np.ravel(spans[i])],
                len(cleaned[i]),
            ]
            cleaned[i] = b"".join(
                cleaned[i][start:stop]
                for start, stop in zip(offsets[::2], offsets[1::2])
            )
    fields = {
        "text": pa.array(cleaned, pa.binary()).view(pa.string()),
        "n_words": pa.array(np.diff(words.bounds)),
        "n_removed": pa.array(
            [sum(end - start for start, end in doc_spans) for doc_spans in spans],
            pa.int64(),
        ),
        "removed_spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _filter_in_bounds(suspects: pa.ListScalar, num_windows: int) -> np.ndarray:
    """Return a text's in-bounds candidate positions. Out-of-bounds ones belong to another text with the same id."""
    positions = (
        suspects.values.to_numpy() if suspects.is_valid else np.empty(0, np.int32)
    )
    return positions[: np.searchsorted(positions, num_windows)]

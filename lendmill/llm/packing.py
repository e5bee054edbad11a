"""Sequence packing: concatenate the tokens of all documents and split them into fixed-length training sequences.

The first pass tokenizes each partition and tracks token offsets within it. A prefix sum over the partition totals
gives each partition's global offset, and the second pass splits at sequence boundaries. Only the last sequence can
be short. No text or tokens are shuffled as long as the per-partition offsets are small enough to broadcast.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from lendmill.llm.documents import bind, text_or_empty
from lendmill.llm.tasks import (
    Batches,
    map_batches,
    cumulative_offsets,
    broadcast_vocabulary,
)
from lendmill.llm.token_ids import ID_BYTES, encoder_for, pack_ids
from lendmill.operators.skew import look_up
from lendmill.scratch import materialize

SEQUENCE_TOKENS = 1024


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per segment.

    Each document is encoded with the ``tokenizer`` file and terminated by ``end_id``, for ``doc_tokens`` in total.
    A segment holds ``length`` packed ``ids`` from position ``start`` of its document, and begins at ``offset`` in
    ``sequence_id``. Documents are concatenated in input partition and row order.

    Every row is packed, including duplicates and rows with a null id. A null text is treated as empty and yields
    only ``end_id``; a long text spans as many sequences as it needs. Empty input gives empty output. Columns other
    than ``doc_id`` and ``text`` are ignored, regardless of name.
    """
    if sequence_tokens < 1:
        raise ValueError("A sequence must hold at least one token")
    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    tokenize = partial(
        _tokenize_batches,
        broadcast_vocabulary(documents.sparkSession, tokenizer),
        end_id,
    )
    schema = "part int, before long, doc_id long, doc_tokens long, ids binary"
    # Materialize so that both passes see the same row order even if a task is retried.
    tokens = materialize(map_batches(texts, tokenize, schema), "tokens")

    partition_totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    base_offset = F.sum("total").over(Window.orderBy("part")) - col("total")
    with_offsets = look_up(
        tokens,
        materialize(
            partition_totals.select("part", base_offset.alias("base")), "bases"
        ),
        ["part"],
    )
    segments = bind(
        col("ids"),
        lambda ids: _split_at_sequence_boundaries(
            ids, col("base") + col("before"), sequence_tokens
        ),
    )
    return with_offsets.select("doc_id", "doc_tokens", inline(segments))


def assemble_sequences(
    segments: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, padding_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with packed ``ids``, ``n_tokens`` before padding and segment ``boundaries``.

    A short sequence is padded to ``sequence_tokens``, unless its length is a power of two.
    """
    segment = struct("offset", "length", "doc_id", "start", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(segment)).alias("pieces"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_tokens - col("n_tokens")
    )
    padding = substring(
        lit(pack_ids([padding_id] * sequence_tokens)),
        1,
        (pad_length * ID_BYTES).cast("int"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, segment_ids: concat(acc, segment_ids)
    )
    boundaries = transform("pieces", lambda segment: segment.dropFields("ids"))
    return sequences.withColumns(
        {"ids": concat(ids, padding), "boundaries": boundaries}
    ).drop("pieces")


def _tokenize_batches(definition: Broadcast, end_id: int, batches: Batches) -> Batches:
    partition_id = TaskContext.get().partitionId()
    batch_offset = 0
    for batch in batches:
        ids = pc.binary_join_element_wise(
            encoder_for(definition.value).encode(batch["text"]), pack_ids([end_id]), b""
        )
        offsets = batch_offset + cumulative_offsets(
            pc.binary_length(ids).to_numpy() // ID_BYTES
        )
        batch_offset = offsets[-1]
        locations = {
            "part": np.full(len(batch), partition_id, np.int32),
            "before": offsets[:-1],
        }
        yield pa.record_batch(
            {
                **locations,
                "doc_id": batch["doc_id"],
                "doc_tokens": np.diff(offsets),
                "ids": ids,
            }
        )


def _split_at_sequence_boundaries(ids: Column, doc_start: Column, size: int) -> Column:
    """Split a document's token ids into one segment per sequence, given its global token offset ``doc_start``."""
    doc_end = doc_start + col("doc_tokens")

    def get_sequence_id(global_offset: Column) -> Column:
        return call_function("div", global_offset, lit(size))

    def build_segment(sequence_id: Column) -> Column:
        global_offset = greatest(doc_start, sequence_id * size)
        start = global_offset - doc_start
        length = least(doc_end, (sequence_id + 1) * size) - global_offset
        return struct(
            start.alias("start"),
            length.alias("length"),
            sequence_id.alias("sequence_id"),
            (global_offset % size).alias("offset"),
            substring(
                ids, (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
            ).alias("ids"),
        )

    return transform(
        sequence(get_sequence_id(doc_start), get_sequence_id(doc_end - 1)),
        build_segment,
    )

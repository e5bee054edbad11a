"""Exact text deduplication by block ids (Karp, Miller and Rosenberg, 1972), unaffected by hash collisions.

Texts are split into fixed-size blocks. Sorting groups identical blocks, and each takes the row id of the first in
its group as its id (the ``name`` column). Adjacent ids are then paired and each pair assigned an id, until a text
has only one left. Two texts are equal if and only if they end with the same id at the same level. Only the first
level shuffles text, and no key is ever longer than a block.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from lendmill.llm.documents import (
    ascii_lower,
    bind,
    document_key,
    select_kept_documents,
    text_or_empty,
    join_results,
)
from lendmill.operators.rows import prepend_key_hash, union_all
from lendmill.operators.skew import detect_hot_keys
from lendmill.scratch import materialize, settled
from lendmill.session import get_shuffle_partitions

type Normaliser = Callable[[Column], Column]

BLOCK_BYTES = 2048

# Blocks with fewer occurrences than this are never worth salting.
_LEAST_BUSY_COPIES = 256
# Sentinel for the missing right half of the last pair when a text has an odd number of ids.
_NO_NAME = -1


def mark_exact_duplicates(
    documents: DataFrame,
    normalise: Normaliser = ascii_lower,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents by normalised text and add ``keep_id``, ``group_size`` and ``kept``.

    The highest ``doc_id`` in each group is kept; null ids sort first. A null text is treated as empty.
    Rows with the same id and text all count towards ``group_size`` and get the same result. Ties between
    different raw texts with the same id are broken by text hash.

    Texts are never truncated, and empty input gives empty output. Other columns pass through, including nulls,
    unless overwritten by an added column of the same name.
    """
    return join_results(
        documents, _decisions(documents, normalise, block_bytes), document_key()
    )


def drop_exact_duplicates(
    documents: DataFrame,
    normalise: Normaliser = ascii_lower,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return exactly one unchanged row for each group found by ``mark_exact_duplicates``."""
    return select_kept_documents(
        documents, _decisions(documents, normalise, block_bytes)
    )


@settled
def _decisions(
    documents: DataFrame, normalise: Normaliser, block_bytes: int
) -> DataFrame:
    content_ids = materialize(
        _compute_content_ids(_split_into_blocks(documents, normalise, block_bytes)),
        "identities",
    )
    groups = content_ids.groupBy(*prepend_key_hash("level", "name")).agg(
        F.max("key").alias("keeper"), F.sum("copies").alias("group_size")
    )
    return content_ids.join(groups, ["level", "name"]).select(
        "key",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("key") == col("keeper")).alias("kept"),
    )


def _split_into_blocks(
    documents: DataFrame, normalise: Normaliser, block_bytes: int
) -> DataFrame:
    """Explode texts into ``block``, ``position`` and block count (``parts``). An empty text has one empty block."""

    def split_content(content: Column) -> Column:
        n_blocks = greatest(ceil(octet_length(content) / block_bytes), lit(1)).cast(
            "int"
        )
        return transform(
            sequence(lit(0), n_blocks - 1),
            lambda position: struct(
                n_blocks.alias("parts"),
                position.alias("position"),
                substring(content, position * block_bytes + 1, block_bytes).alias(
                    "block"
                ),
            ),
        )

    normalised = documents.select(
        document_key(), normalise(text_or_empty()).cast("binary").alias("content")
    )
    return normalised.select("key", inline(bind(col("content"), split_content)))


def _compute_content_ids(blocks: DataFrame) -> DataFrame:
    """Return each document's final ``level``, content id (``name``) and input row count (``copies``)."""
    levels = [_assign_block_ids(blocks)]
    while not (unfinished := levels[-1].filter("parts > 1")).isEmpty():
        levels.append(materialize(_assign_pair_ids(unfinished), "names"))
    finished = union_all(
        ids.filter("parts = 1").withColumn("level", lit(level))
        for level, ids in enumerate(levels)
    )
    return finished.groupBy("key", "level", "name").agg(F.sum("copies").alias("copies"))


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Replace each block with an id. Hashes are only used for partitioning; blocks are compared by their bytes.

    Hot blocks are salted across many tasks to avoid skew. Each task assigns its own id and keeps one copy of the
    block, which is then used to map those ids to a canonical id.
    """
    hot_key_filter = detect_hot_keys(blocks, ["block"], _LEAST_BUSY_COPIES)
    salt = pmod(
        xxhash64("key", "position", spark_partition_id()),
        get_shuffle_partitions(blocks.sparkSession),
    )
    is_hot = lit(False) if hot_key_filter is None else hot_key_filter
    blocks_with_ids = (
        blocks.withColumns(
            {"route": xxhash64("block", when(is_hot, salt)), "is_busy": is_hot}
        )
        .repartition("route")
        .sortWithinPartitions("route", "block")
        .withColumn("place", monotonically_increasing_id())
        .withColumn("name", F.min("place").over(Window.partitionBy("route", "block")))
        .withColumn(
            "busy_block",
            when(col("is_busy") & (col("place") == col("name")), col("block")),
        )
    )
    block_ids = materialize(
        blocks_with_ids.select("key", "parts", "position", "name", "busy_block"),
        "names",
    )
    if hot_key_filter is not None:
        canonical_id = F.min("name").over(Window.partitionBy("busy_block"))
        id_mapping = block_ids.filter("busy_block IS NOT NULL").select(
            "name", canonical_id.alias("common")
        )
        remapped = block_ids.join(id_mapping, "name", "left").withColumn(
            "name", coalesce("common", "name")
        )
        block_ids = materialize(remapped.drop("busy_block", "common"), "names")
    return block_ids.select(
        "key", "parts", "position", "name", lit(1).cast("long").alias("copies")
    )


def _assign_pair_ids(names: DataFrame) -> DataFrame:
    """Replace each pair of adjacent ids with one id. Distinct pairs are sorted so ids are stable across retries."""
    is_left = col("position") % 2 == 0
    pairs = names.groupBy(
        "key",
        shiftright(col("parts") + 1, 1).alias("parts"),
        shiftright("position", 1).alias("position"),
    ).agg(
        F.max(when(is_left, col("name")).otherwise(_NO_NAME)).alias("left"),
        F.max(when(~is_left, col("name")).otherwise(_NO_NAME)).alias("right"),
        F.sum(when(is_left, col("copies"))).alias("copies"),
    )
    pair_ids = (
        pairs.select(*prepend_key_hash("left", "right"))
        .distinct()
        .sortWithinPartitions("left", "right")
        .select("left", "right", monotonically_increasing_id().alias("name"))
    )
    return pairs.join(pair_ids, ["left", "right"]).select(*names.columns)

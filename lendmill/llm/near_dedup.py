"""Near-duplicate clustering using MinHash LSH candidates, exact Jaccard verification and connected components.

Buckets are never capped or expanded into all their pairs:

1. Texts with the same shingle set are collapsed into one node.
2. Each bucket member is compared with the bucket's pivot, the member with the most collisions across its buckets.
   This connects a cluster of any size with a few comparisons per member.
3. Buckets whose members now share a component are skipped. The members of the rest go through an exact similarity
   join with prefix filtering, restricted to edges between different components. If many candidates remain, a sample
   is verified first, since each edge found eliminates all other pairs between its two components.
"""

import math
from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lendmill.llm.documents import document_key, select_kept_documents, join_results
from lendmill.llm.minhash import SKETCH_SCHEMA, SimilarityConfig
from lendmill.llm.tasks import make_arrow_udf
from lendmill.operators.components import components
from lendmill.operators.rows import prepend_key_hash
from lendmill.scratch import materialize, settled

# Candidates sampled per prefix shingle in the exact search's first iteration, and the growth factor per iteration.
_FIRST_PARTNERS, _WAVE_GROWTH = 32, 16


def mark_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the lowest ``doc_id`` in the connected component) and a ``kept`` flag.

    Words are split on ASCII whitespace and compared ignoring ASCII case. A text shorter than the shingle size
    forms a single shingle. A null or blank text has no shingles and matches nothing. Null ids sort last.
    Rows with the same id and text get the same result; ties between different texts with the same id are broken
    by text hash.

    Texts are never truncated, and empty input gives empty output. Other columns pass through, including nulls,
    unless overwritten by an added column of the same name.
    """
    return join_results(documents, _decisions(documents, similarity), document_key())


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one unchanged row for each component found by ``mark_near_duplicates``."""
    return select_kept_documents(documents, _decisions(documents, similarity))


@settled
def _decisions(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = documents.select(document_key(), "text")
    sketch_udf = make_arrow_udf(
        documents.sparkSession, similarity.sketches, SKETCH_SCHEMA
    )
    sketches = materialize(
        texts.select("key", sketch_udf("text").alias("sketch")).select(
            "key", "sketch.*"
        ),
        "sketches",
    )
    nodes = _colliding_sets(sketches, texts)

    labelled = nodes.select("node", "buckets", "digest", col("node").alias("label"))
    merges = components(_confirmed(_build_pivot_pairs(nodes), nodes, similarity))
    labelled = materialize(_relabel_components(labelled, merges), "labels")
    for merges in _iter_remaining_merges(
        _prefixes(_find_unresolved_nodes(labelled, nodes), similarity),
        nodes,
        similarity,
    ):
        labelled = materialize(
            _relabel_components(labelled.select("digest", "label"), merges), "labels"
        )

    # A shingle set with no bucket collisions forms its own group, as does each blank document.
    is_isolated = col("label").isNull()
    is_blank = col("n_shingles") == 0
    group_key = struct(
        "label",
        when(is_isolated, col("digest")).alias("set"),
        when(is_blank, col("key")).alias("key"),
    )
    deduplicated = sketches.drop("buckets").distinct()
    members = deduplicated.join(labelled, "digest", "left").select(
        "key", "n_shingles", group_key.alias("group")
    )
    min_key = F.min(struct(col("key.doc_id").isNull().alias("unnamed"), "key"))["key"]
    representatives = members.groupBy(*prepend_key_hash("group")).agg(
        min_key.alias("keeper")
    )
    return members.join(representatives, "group").selectExpr(
        "key", "n_shingles", "keeper.doc_id AS component_id", "key = keeper AS kept"
    )


@settled
def _colliding_sets(sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one ``node`` per shingle set that shares ``buckets`` with another, along with a representative text.

    A node's ``weight`` is the total size of those buckets.
    """
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("key").alias("key"), first("buckets").alias("buckets"))
    )
    shingle_sets = materialize(
        distinct_sets.withColumn("node", monotonically_increasing_id()), "sets"
    )
    members = _explode_buckets(shingle_sets.select("node", "buckets"))
    shared_buckets = (
        members.groupBy(*prepend_key_hash("bucket"))
        .count()
        .filter("count > 1")
        .select("bucket", "count")
    )
    colliding_nodes = (
        members.join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(collect_list("bucket").alias("buckets"), F.sum("count").alias("weight"))
        .join(shingle_sets.drop("buckets"), "node")
    )
    return colliding_nodes.join(texts, "key").drop("key").dropDuplicates(["node"])


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("bucket", explode("buckets")).drop("buckets")


def _build_pivot_pairs(nodes: DataFrame) -> DataFrame:
    members = _explode_buckets(nodes.select("node", "weight", "buckets"))
    pivots = members.groupBy(*prepend_key_hash("bucket")).agg(
        F.max(struct("weight", "node"))["node"].alias("other")
    )
    pairs = (
        members.join(pivots, "bucket")
        .filter("node != other")
        .select("node", "other")
        .distinct()
    )
    return pairs.withColumns({"label": col("node"), "other_label": col("other")})


def _confirmed(
    pairs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return both labels of each candidate pair whose texts meet the similarity threshold."""
    texts = nodes.select("node", "text")
    text_pairs = (
        materialize(pairs, "pairs")
        .join(texts, "node")
        .join(texts.toDF("other", "other_text"), "other")
    )
    is_similar = make_arrow_udf(nodes.sparkSession, similarity.confirm, "boolean")
    return text_pairs.filter(is_similar("text", "other_text")).select(
        "label", "other_label"
    )


def _relabel_components(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each label with its component id from ``merges``, leaving unmatched labels unchanged."""
    joined = rows.join(merges.withColumnRenamed("node", "label"), "label", "left")
    return joined.withColumn("label", coalesce("component", "label")).drop("component")


def _find_unresolved_nodes(labelled: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the labels and texts of nodes in buckets that still span multiple components.

    Two-member buckets are skipped because their only pair has already been checked.
    """
    members = _explode_buckets(labelled.select("node", "label", "buckets"))
    unresolved_buckets = (
        members.groupBy(*prepend_key_hash("bucket"))
        .agg(((F.min("label") != F.max("label")) & (F.count("*") > 2)).alias("is_open"))
        .filter("is_open")
    )
    unresolved_nodes = (
        members.join(unresolved_buckets, "bucket", "left_semi")
        .select("node", "label")
        .distinct()
    )
    return unresolved_nodes.join(nodes.select("node", "n_shingles", "text"), "node")


@settled
def _prefixes(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index each node's rarest shingles, with ``left`` counting the node's shingles from that position onwards.

    If two sets meet the threshold, their rarest shared shingle is in both prefixes and their overlap is at most
    ``left`` (Xiao, Wang, Lin and Yu: Efficient similarity joins for near duplicate detection, 2008). Shingles
    unique to one node sort first and match nothing, so a text that shares only boilerplate produces no rows.
    """
    shingles_udf = make_arrow_udf(
        nodes.sparkSession, similarity.shingles, "array<long>"
    )
    shingle_sets = materialize(
        nodes.withColumn("shingles", shingles_udf("text")).drop("text"), "shingles"
    )
    postings = shingle_sets.select("node", explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy(*prepend_key_hash("shingle"))
        .count()
        .filter("count > 1")
        .select("shingle", "count")
    )
    sorted_sets = (
        postings.join(shared_shingles, "shingle")
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "by_rarity"
            )
        )
        .withColumn("shared", array_size("by_rarity"))
        .join(shingle_sets.drop("shingles"), "node")
    )
    prefix_length = greatest(
        col("shared") - ceil(col("n_shingles") * similarity.percent / 100) + 1, lit(0)
    )
    prefix = posexplode(F.slice("by_rarity", 1, prefix_length.cast("int"))).alias(
        "place", "shingle"
    )
    return sorted_sets.select("node", "label", "n_shingles", "shared", prefix).select(
        "shingle",
        "node",
        "label",
        "n_shingles",
        (col("shared") - col("place")).alias("left"),
    )


def _iter_remaining_merges(
    prefixes: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> Iterator[DataFrame]:
    """Yield component merges from growing samples of candidates. The last iteration checks all remaining pairs."""
    for iteration in count():
        candidates = materialize(
            _filter_candidate_prefixes(prefixes, similarity), "prefixes"
        )
        n_rows, n_pairs = candidates.agg(
            F.count("*"), F.sum(expr("if(label != largest, crowd, 0)"))
        ).first()
        if not n_pairs:
            return
        sample_modulus = math.ceil(
            n_pairs / (n_rows * _FIRST_PARTNERS * _WAVE_GROWTH**iteration)
        )
        sampled = candidates.filter(
            pmod(xxhash64("node", lit(iteration)), sample_modulus) == 0
        )
        merges = components(
            _confirmed(
                _build_prefix_pairs(candidates, sampled, similarity), nodes, similarity
            )
        )
        yield merges
        if sample_modulus == 1:
            return
        prefixes = materialize(
            _relabel_components(candidates.select(*prefixes.columns), merges),
            "prefixes",
        )


def _filter_candidate_prefixes(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the prefix rows that could still connect two components.

    Adds each shingle's row count (``crowd``) and the label of its ``largest`` component.
    """
    # The smaller set of a similar pair has enough remaining shingles to match a set of its own size.
    size_if_smaller = when(
        _meets_similarity_threshold("left", "n_shingles", similarity), col("n_shingles")
    )
    cross_component_shingles = (
        prefixes.groupBy("shingle", "label")
        .agg(F.count("*").alias("members"), F.min(size_if_smaller).alias("least_size"))
        .groupBy(*prepend_key_hash("shingle"))
        .agg(
            F.max(struct("members", "label"))["label"].alias("largest"),
            F.sum("members").alias("crowd"),
            F.min("least_size").alias("least_size"),
            F.count("*").alias("labels"),
        )
        .filter("labels > 1")
    )
    candidates = prefixes.join(cross_component_shingles, "shingle").filter(
        _meets_similarity_threshold("left", "least_size", similarity)
    )
    return candidates.select(*prefixes.columns, "largest", "crowd")


def _build_prefix_pairs(
    candidates: DataFrame, sampled: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cross-component pairs that pass the prefix filter.

    Only nodes outside a shingle's largest component probe for matches, which avoids self-joining a large cluster.
    """
    others = sampled.selectExpr(
        "shingle",
        "node AS other",
        "label AS other_label",
        "n_shingles AS other_size",
        "left AS other_left",
    )
    return (
        candidates.filter("label != largest")
        .join(others, "shingle")
        .filter("other_label = largest OR other_label < label")
        .filter(
            _meets_similarity_threshold("left", "other_size", similarity)
            & _meets_similarity_threshold("other_left", "other_size", similarity)
        )
        .select("node", "other", "label", "other_label")
        .distinct()
    )


def _meets_similarity_threshold(
    overlap_col: str, other_size_col: str, similarity: SimilarityConfig
) -> Column:
    total_size = col("n_shingles") + col(other_size_col)
    return (
        col(overlap_col).cast("long") * (100 + similarity.percent)
        >= similarity.percent * total_size
    )

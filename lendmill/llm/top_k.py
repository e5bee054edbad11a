"""Exact top-k maximum inner product search (Li, Chan, Yiu and Mamoulis: FEXIPRO, 2017).

Candidates are partitioned into blocks by norm. The largest-norm candidates give each query a threshold (``floor``),
a lower bound on its k-th best score. A query is sent only to blocks whose norms are large enough to reach that
threshold. Each task scans a candidate block in descending norm order for one block of queries. It multiplies only the
leading coordinates in the candidates' SVD basis, bounds the rest by Cauchy-Schwarz, and computes the exact integer
score only where that upper bound reaches the threshold.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from lendmill.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    positions_within_segments,
    run_offsets,
)
from lendmill.scratch import materialize, settled
from lendmill.session import get_shuffle_partitions

# Bounds are widened by this fraction of the product of both norms, well above any rounding error.
_SLACK = 1e-9
# Inner products fit in 64 bits when both norms are below this limit.
_MAX_LENGTH = 3e9

# Fraction of the candidates' total squared norm captured by the leading coordinates.
_LEADING_ENERGY = 0.9
_SEED_ROWS = 1024
_LEAST_BLOCK_ROWS = 256
# Batch sizes within a task: rows per side when computing bounds, and elements multiplied when computing exact scores.
_STEP_ROWS, _STEP_CELLS = 512, 1 << 20


def quantise(embedding: Column, scale: int = 64) -> Column:
    """Quantise each component to ``floor(scale * x)``. Null and non-finite components become null."""

    def quantise_component(component: Column) -> Column:
        return when(
            F.abs(component) < math.inf, floor(component.cast("double") * scale)
        )

    return transform(embedding, quantise_component)


@settled
def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 20, block_cells: int = 1 << 21
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, excluding candidates with the query's id.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. The output has ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id. A task holds at most ``block_cells``
    vector components from each side.

    Rows are dropped if the id, the vector or any component is null, or if the norm is so large that a score could
    overflow 64 bits. Vectors with fewer dimensions are zero-padded. Duplicate ids keep the maximum vector.
    A query with fewer than ``k`` candidates returns them all, and an empty input gives an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    (n_queries, query_size), (n_candidates, candidate_size) = map(
        _shape, (queries, candidates)
    )
    size = max(query_size, candidate_size)
    search = _Search.fit(candidates, size, k)

    rows_for_parallelism = math.isqrt(
        n_queries * n_candidates // (2 * get_shuffle_partitions(spark))
    )
    block_rows = max(
        1, min(block_cells // size, max(rows_for_parallelism, _LEAST_BLOCK_ROWS))
    )
    n_query_blocks = max(1, math.ceil(n_queries / block_rows))
    bucketizer = _build_length_bucketizer(
        candidates, math.ceil(n_candidates / block_rows)
    )
    last_block = len(bucketizer.getSplits()) - 2

    seed_candidates = (
        candidates.orderBy(desc("length"))
        .limit(max(_SEED_ROWS, k + 1))
        .toArrow()
        .combine_chunks()
    )
    threshold_udf = make_arrow_udf(
        spark, partial(search.floors, seed_candidates), "double"
    )
    min_norm = when(
        col("floor") > 0, col("floor") / col("length") * (1 - _SLACK)
    ).otherwise(0.0)
    with_thresholds = queries.withColumn(
        "floor", threshold_udf("vec_id", "vector")
    ).withColumn("length", min_norm)
    replicated_queries = bucketizer.transform(with_thresholds).select(
        pmod(F.hash("vec_id"), n_query_blocks).alias("query_block"),
        explode(sequence(col("band").cast("int"), lit(last_block))).alias("block"),
        "vec_id",
        "vector",
        "floor",
    )
    replicated_candidates = bucketizer.transform(candidates).select(
        explode(sequence(lit(0), lit(n_query_blocks - 1))).alias("query_block"),
        col("band").cast("int").alias("block"),
        "vec_id",
        "vector",
    )
    tiles = replicated_queries.groupBy("query_block", "block").cogroup(
        replicated_candidates.groupBy("query_block", "block")
    )
    matches = tiles.applyInArrow(
        lambda left, right: search.best(left, right),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid vectors, deduplicate by id and add the norm as ``length``.

    The norm is inflated by a tiny per-id jitter so that identical vectors can be split across blocks.
    """
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    jitter = pmod(xxhash64("vec_id"), 1 << 20) / (1 << 20) * _SLACK
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid = typed.filter(col("vec_id").isNotNull() & (squared_norm < _MAX_LENGTH**2))
    deduplicated = valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return materialize(
        deduplicated.withColumn("length", sqrt(squared_norm) * (1 + jitter) + jitter),
        "vectors",
    )


def _shape(vectors: DataFrame) -> tuple[int, int]:
    return vectors.agg(
        count("*"), greatest(F.max(array_size("vector")), lit(1))
    ).first()


def _build_length_bucketizer(candidates: DataFrame, n_blocks: int) -> Bucketizer:
    """Build a bucketizer that splits candidates into roughly equal-sized buckets by ascending ``length``."""
    probabilities = [i / n_blocks for i in range(1, n_blocks)]
    splits = (
        candidates.approxQuantile("length", probabilities, 0.05 / n_blocks)
        if probabilities
        else []
    )
    return Bucketizer(
        splits=[-math.inf, *sorted(set(splits) or {0.0}), math.inf],
        inputCol="length",
        outputCol="band",
    )


def _to_matrix(vectors: pa.Array, size: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), size), np.int64)
    matrix[np.arange(size) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _compute_gram_cells(batches: Batches, size: int) -> Batches:
    gram = np.zeros((size, size))
    for batch in batches:
        matrix = _to_matrix(batch["vector"], size).astype(float)
        gram += matrix.T @ matrix
    yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})


@dataclass(frozen=True)
class _Block:
    """Vectors and their reduced forms (``outlines``), whose inner products are upper bounds on the exact scores."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    outlines: np.ndarray

    def __getitem__(self, rows: slice | np.ndarray) -> "_Block":
        return _Block(
            self.ids[rows], self.vectors[rows], self.lengths[rows], self.outlines[rows]
        )


@dataclass(frozen=True)
class _Search:
    basis: np.ndarray
    leading: int
    k: int

    @classmethod
    def fit(cls, candidates: DataFrame, size: int, k: int) -> "_Search":
        """Compute the candidates' right singular vectors from their Gram matrix, summed across partitions."""
        partials = map_batches(
            candidates.select("vector"),
            partial(_compute_gram_cells, size=size),
            "cell long, value double",
        )
        cells = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        gram = np.zeros(size * size)
        gram[cells["cell"].to_numpy()] = cells["value"].to_numpy()
        basis, energy, _ = np.linalg.svd(gram.reshape(size, size))
        return cls(
            basis,
            int(np.searchsorted(energy.cumsum(), _LEADING_ENERGY * energy.sum())) + 1,
            k,
        )

    def floors(
        self, candidates: pa.Table, ids: pa.Array, vectors: pa.Array
    ) -> pa.Array:
        """Return each query's k-th best score among ``candidates``, or ``-inf`` if it has fewer than k matches."""
        thresholds = np.full(len(ids), -np.inf)
        self._search(
            pa.table({"vec_id": ids, "vector": vectors}), thresholds, candidates
        )
        return pa.array(thresholds)

    def best(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return each query's top k candidates that score at or above its ``floor`` threshold."""
        matches = self._search(queries, queries["floor"].to_numpy().copy(), candidates)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), matches)))

    def _search(
        self, queries: pa.Table, thresholds: np.ndarray, candidates: pa.Table
    ) -> np.ndarray:
        query_block, candidate_block = self._block(queries), self._block(candidates)
        candidate_block = candidate_block[np.argsort(-candidate_block.lengths)]
        slices = (
            slice(start, start + _STEP_ROWS)
            for start in range(0, len(queries), _STEP_ROWS)
        )
        return np.hstack(
            [
                np.empty((3, 0), np.int64),
                *(
                    self._walk(query_block[s], thresholds[s], candidate_block)
                    for s in slices
                ),
            ]
        )

    def _block(self, rows: pa.Table) -> _Block:
        vectors = _to_matrix(rows["vector"].combine_chunks(), len(self.basis))
        rotated = vectors @ self.basis
        norms = np.linalg.norm(rotated, axis=1)
        residuals = np.linalg.norm(rotated[:, self.leading :], axis=1)
        reduced_vectors = np.column_stack(
            (rotated[:, : self.leading], residuals, math.sqrt(_SLACK) * norms)
        )
        return _Block(rows["vec_id"].to_numpy(), vectors, norms, reduced_vectors)

    def _walk(
        self, queries: _Block, thresholds: np.ndarray, candidates: _Block
    ) -> np.ndarray:
        """Return query ids, candidate ids and scores of the top-k pairs, tightening ``thresholds`` in place."""
        top_k = np.empty((3, 0), np.int64)
        for start in range(0, len(candidates.ids), _STEP_ROWS):
            batch = candidates[start : start + _STEP_ROWS]
            active = np.flatnonzero(
                queries.lengths * batch.lengths[0] * (1 + _SLACK) >= thresholds
            )
            if not len(active):
                break
            rows, columns = np.nonzero(
                queries.outlines[active] @ batch.outlines.T >= thresholds[active, None]
            )
            rows = active[rows]
            scores = _scores(queries.vectors, rows, batch.vectors, columns)
            is_eligible = (scores >= thresholds[rows]) & (
                queries.ids[rows] != batch.ids[columns]
            )
            top_k = np.hstack(
                (top_k, np.stack((rows, batch.ids[columns], scores))[:, is_eligible])
            )
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            ranks = positions_within_segments(run_offsets(top_k[0])) + 1
            thresholds[top_k[0, ranks == self.k]] = top_k[2, ranks == self.k]
            top_k = top_k[:, ranks <= self.k]
        return np.stack((queries.ids[top_k[0]], top_k[1], top_k[2]))


def _scores(
    queries: np.ndarray, rows: np.ndarray, candidates: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    n_chunks = 1 + len(rows) * queries.shape[1] // _STEP_CELLS
    pairs = zip(np.array_split(rows, n_chunks), np.array_split(columns, n_chunks))
    return np.concatenate(
        [
            np.einsum("ij,ij->i", queries[left], candidates[right])
            for left, right in pairs
        ]
    )

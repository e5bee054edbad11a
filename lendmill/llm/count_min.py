"""A count-min sketch of word windows (Cormode and Muthukrishnan, 2005), sharded by hash.

The sketch must grow with the corpus to stay accurate, so no single machine holds all of it. Each batch of texts
sends every shard a sparse partial sketch: one 32-bit key per occurrence, from which the cell indices are derived,
plus the location of the window. Each shard merges its partial sketches and emits the locations of candidate
duplicates, which are then grouped by document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendmill.llm.tasks import (
    Batches,
    split_binary,
    join_binary,
    positions_within_segments,
    run_offsets,
)
from lendmill.llm.words import Words, mix_hashes

SHARD_SCHEMA = "shard int, keys binary, doc_ids binary, positions binary"
SHARD_RESULT_SCHEMA = "shard int, doc_ids binary, positions binary"
CANDIDATES_SCHEMA = "doc_id long, suspects array<int>"

_COLUMN_TYPES = {"keys": np.uint32, "doc_ids": np.int64, "positions": np.int32}

# Three rows with at least four cells per key give a false positive rate of about 1%.
_ROW_MULTIPLIERS = mix_hashes(np.arange(1, 4, dtype=np.uint64)) | 1
_CELLS_PER_KEY = 4

# Counters saturate at this value, since we only need to know whether a window is repeated.
_REPEATED = 2
# Sentinel key for an occurrence whose count already saturated within its batch. It can go to any shard.
_SATURATED = 0


def sketch_parts(batches: Batches, window_words: int, shards: int) -> Batches:
    """Build partial sketches from ``doc_id`` and ``text``, emitting each window's key at most twice per batch."""
    for batch in batches:
        hashes, offsets = Words(batch["text"]).window_hashes(window_words)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
        keys = hashes.astype(np.uint32) | 1
        saturated = _find_excess_occurrences(hashes)
        keys[saturated], hashes[saturated] = _SATURATED, mix_hashes(
            doc_ids[saturated].view(np.uint64)
        )
        yield _partition_by_shard(
            hashes,
            shards,
            keys=keys,
            doc_ids=doc_ids,
            positions=positions_within_segments(offsets).astype(np.int32),
        )


def estimated_repeats(parts: Batches, shards: int) -> Batches:
    """Merge one shard's partial sketches and emit locations with an estimated count >= 2, resharded by document."""
    chunks = [
        [join_binary(part[name], dtype)[0] for name, dtype in _COLUMN_TYPES.items()]
        for part in parts
    ]
    bits = (_CELLS_PER_KEY * sum(len(keys) for keys, _, _ in chunks)).bit_length()
    counters = np.zeros((len(_ROW_MULTIPLIERS), 1 << bits), np.uint8)
    for keys, _, _ in chunks:
        for row, cells in zip(counters, _cell_indices(keys, bits)):
            cells.sort()
            row[cells] = np.minimum(row[cells] + 1, _REPEATED)
            row[cells[1:][cells[1:] == cells[:-1]]] = _REPEATED
    locations = []
    for keys, doc_ids, positions in chunks:
        estimates = np.min(
            [row[cells] for row, cells in zip(counters, _cell_indices(keys, bits))],
            axis=0,
        )
        is_candidate = (estimates >= _REPEATED) | (keys == _SATURATED)
        locations.append((doc_ids[is_candidate], positions[is_candidate]))
    doc_ids, positions = map(np.concatenate, zip(*locations))
    yield _partition_by_shard(
        mix_hashes(doc_ids.view(np.uint64)),
        shards,
        doc_ids=doc_ids,
        positions=positions,
    )


def gathered_suspects(answers: Batches) -> Batches:
    """Group the results sent to one shard into sorted, distinct candidate positions per document."""
    table = pa.Table.from_batches(answers)
    doc_ids, positions = (
        join_binary(table[name].combine_chunks(), _COLUMN_TYPES[name])[0]
        for name in ("doc_ids", "positions")
    )
    encoded_ids = pa.array(doc_ids).dictionary_encode()
    locations = np.sort(
        encoded_ids.indices.to_numpy().astype(np.int64) << 32 | positions
    )
    locations = locations[run_offsets(locations)[:-1]]
    candidates = pa.ListArray.from_arrays(
        run_offsets(locations >> 32), locations.astype(np.int32)
    )
    yield pa.record_batch({"doc_id": encoded_ids.dictionary, "suspects": candidates})


def _partition_by_shard(
    hashes: np.ndarray, shards: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition the columns into one row per non-empty shard, with each column slice serialised as bytes."""
    shard_ids = ((hashes >> 32) * shards >> 32).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    offsets = run_offsets(shard_ids[order])
    slices = {
        name: split_binary(column[order], offsets) for name, column in columns.items()
    }
    return pa.record_batch(
        {"shard": shard_ids[order[offsets[:-1]]].astype(np.int32), **slices}
    )


def _cell_indices(keys: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    return (
        (keys * multiplier >> 64 - bits).view(np.int64)
        for multiplier in _ROW_MULTIPLIERS
    )


def _find_excess_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of all but the first two occurrences of each hash."""
    sorted_hashes = np.sort(hashes)
    frequent = sorted_hashes[_REPEATED:][
        sorted_hashes[_REPEATED:] == sorted_hashes[:-_REPEATED]
    ]
    indices = np.flatnonzero(
        pc.is_in(hashes, pa.array(frequent)).to_numpy(zero_copy_only=False)
    )
    indices = indices[np.argsort(hashes[indices], kind="stable")]
    return indices[positions_within_segments(run_offsets(hashes[indices])) >= _REPEATED]

"""Shingle sets and their circulant MinHash signatures (Li and Li: C-MinHash, 2021)."""

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from lendmill.llm.words import WHITE_SPACE_AND_CASE, Words, combine_hashes, mix_hashes

SKETCH_SCHEMA = "n_shingles long, digest binary, buckets array<long>"

# Size of the index space that shingles are hashed into and that both permutations operate on.
_PERMUTATION_SIZE = 1 << 22
# Process shingles in chunks small enough for their shifted values to fit in the CPU cache.
_SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability about ``(1 - s ** band_rows) ** bands``. With the
    defaults, this false negative rate is 2e-6 at the threshold and 5e-9 at 80% similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.percent, self.bands, self.band_rows) < 1
            or self.percent > 100
        ):
            raise ValueError(
                f"{self} needs positive sizes and a percentage from 1 to 100"
            )

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, a 128-bit digest of its shingle set, and its LSH bucket for each band."""
        shingle_sets = self._hashed_sets(texts)
        banded = mix_hashes(self.signatures(shingle_sets).astype(np.uint64)).reshape(
            -1, self.band_rows
        )
        band_indices = np.tile(
            np.arange(self.bands, dtype=np.uint64), len(shingle_sets)
        )
        buckets = combine_hashes([mix_hashes(band_indices), *banded.T]).view(np.int64)
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "buckets": pa.ListArray.from_arrays(
                np.arange(len(shingle_sets) + 1) * self.bands, buckets
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the C-MinHash signature of each shingle set.

        Coordinate ``k`` is the minimum of the second permutation, shifted by ``k``, over the permuted set.
        """
        permutation, shifts = _build_permutations(
            self.seed, self.bands * self.band_rows
        )
        signatures = np.full(
            (len(shingle_sets), shifts.shape[1]), _PERMUTATION_SIZE, np.uint32
        )
        for signature, shingles in zip(signatures, shingle_sets):
            indices = permutation[shingles % _PERMUTATION_SIZE]
            for start in range(0, len(indices), _SHINGLES_PER_STEP):
                np.minimum(
                    signature,
                    shifts[indices[start : start + _SHINGLES_PER_STEP]].min(axis=0),
                    out=signature,
                )
        return signatures

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return the distinct shingle hashes of each text."""
        return pa.array(self._hashed_sets(texts), pa.list_(pa.int64()))

    def confirm(self, texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        """Check each pair's exact Jaccard similarity against the threshold, comparing words rather than hashes."""
        get_shingles = lru_cache(maxsize=4)(self._word_set)
        is_similar = []
        for text, other_text in zip(
            texts.cast(pa.binary()).to_pylist(),
            other_texts.cast(pa.binary()).to_pylist(),
        ):
            left = get_shingles(text)
            right = get_shingles(other_text)
            overlap = len(left & right)
            is_similar.append(
                100 * overlap >= self.percent * (len(left) + len(right) - overlap)
            )
        return pa.array(is_similar, pa.bool_())

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        hashes, offsets = Words(texts, WHITE_SPACE_AND_CASE).window_hashes(
            self.shingle_words, pad_short=True
        )
        sorted_hashes = (
            np.sort(hashes[start:end].view(np.int64))
            for start, end in pairwise(offsets)
        )
        return [
            np.concatenate((row[:1], row[1:][row[1:] != row[:-1]]))
            for row in sorted_hashes
        ]

    def _word_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )


@lru_cache(maxsize=1)
def _build_permutations(seed: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation, and a view whose row ``i`` maps index ``i`` under each shift of the second."""
    rng = np.random.default_rng(seed)
    first, second = (
        rng.permutation(np.arange(_PERMUTATION_SIZE, dtype=np.uint32)) for _ in range(2)
    )
    return first, sliding_window_view(
        np.concatenate((second, second[: coordinates - 1])), coordinates
    )

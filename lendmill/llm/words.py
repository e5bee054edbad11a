"""Word splitting for batches of texts, with 64-bit hashing of words and sliding word windows (n-grams)."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lendmill.llm.tasks import (
    join_binary,
    positions_within_segments,
    cumulative_offsets,
)

_SPACE = ord(" ")

# Byte translation tables that map word delimiters to spaces.
WHITE_SPACE = bytes.maketrans(string.whitespace.encode(), b" " * len(string.whitespace))
WHITE_SPACE_AND_CASE = WHITE_SPACE.lower()
PUNCTUATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
)

# Words up to this length use vectorized hashing, eight bytes at a time.
_SHORT_WORD_BYTES = 32
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIXER, _SECOND_MIXER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MIXER
    values = (values ^ (values >> 27)) * _SECOND_MIXER
    return values ^ (values >> 31)


def combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash columns into one hash per row. The result depends on column order."""
    combined = np.zeros_like(columns[0])
    for column in columns:
        combined *= _GOLDEN
        combined += column
    return mix_hashes(combined)


class Words:
    """A batch of texts split into words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans the words from ``bounds[t]`` to ``bounds[t + 1]``.
    ``original`` holds the UTF-8 texts, each starting at ``text_offsets[t]`` and followed by one space. ``data`` holds
    the same bytes after translation. A null text has no words.
    """

    def __init__(self, texts: pa.Array, translation: bytes = WHITE_SPACE) -> None:
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.original, self.text_offsets = join_binary(padded_texts)
        self.data = np.frombuffer(
            self.original.tobytes().translate(translation) + b" " * 8, np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self.data != _SPACE, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_offsets)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches and processes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.view(np.uint64) * _GOLDEN
        pending = slice(None)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            chunk = uint64_view[self.starts[pending] + offset] & _LOW_BYTES.take(
                lengths[pending] - offset, mode="clip"
            )
            hashes[pending] = mix_hashes(hashes[pending] ^ chunk)
            pending = np.flatnonzero(lengths > offset + 8)
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def window_hashes(
        self, width: int, pad_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash of each sliding window of ``width`` words within a text, and per-text offsets into the hashes.

        With ``pad_short``, a text with at least one but fewer than ``width`` words is padded to a single window.
        """
        hashes, counts = self.hashes(), np.diff(self.bounds)
        if pad_short:
            padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
            hashes, counts = (
                np.insert(hashes, np.repeat(self.bounds[1:], padding), 0),
                counts + padding,
            )
        starts, window_offsets = window_starts(cumulative_offsets(counts), width)
        n_windows = max(len(hashes) - width + 1, 0)
        return (
            combine_hashes(
                [hashes[shift : shift + n_windows] for shift in range(width)]
            )[starts],
            window_offsets,
        )


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index of each window that fits within one text, and per-text offsets into the windows."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    window_offsets = cumulative_offsets(counts)
    return (
        np.repeat(bounds[:-1], counts) + positions_within_segments(window_offsets),
        window_offsets,
    )

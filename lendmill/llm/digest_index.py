"""A read-only string-to-string lookup table, shared by all tasks on an executor through the page cache.

It is stored as three flat files: the sorted 64-bit xxhash digests of the keys, the string offsets, and the strings.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright, xxhash64

from lendmill import storage
from lendmill.llm.tasks import Batches, join_binary, map_batches
from lendmill.scratch import create_long_lived_folder

# Per-entry overhead, excluding the strings: one digest and two offsets.
ENTRY_BYTES = 24

# Must match the seed of Spark's xxhash64 function.
_SEED = 42
_FILE_DTYPES = {"digests": np.int64, "offsets": np.int64, "strings": np.uint8}


@dataclass(frozen=True)
class DigestIndex:
    """A handle to the index files, which Spark distributes to every executor, including replacements for lost ones."""

    name: str
    digest_bits: int

    @classmethod
    def publish(cls, entries: DataFrame, digest_bits: int = 64) -> "DigestIndex":
        """Build and distribute an index from a non-empty DataFrame with a unique ``key`` and its ``value``.

        Spark sorts the entries and the driver writes them sequentially. Lowering ``digest_bits`` causes more
        collisions, which slow down lookups but never change their results.
        """
        spark = entries.sparkSession
        index = cls(f"index-{uuid4().hex}", digest_bits)
        digest = shiftright(xxhash64("key"), 64 - digest_bits)
        ordered = entries.select(
            digest.alias("digest"), F.array("key", "value").alias("strings")
        ).orderBy("digest")
        segments = map_batches(
            ordered, _build_segments, "digests binary, ends binary, strings binary"
        )
        folder = storage.qualify_path(spark, create_long_lived_folder(spark, "index"))
        paths = [
            storage.join_path(folder, f"{index.name}.{suffix}")
            for suffix in _FILE_DTYPES
        ]
        with ExitStack() as stack:
            write_digests, write_offsets, write_strings = (
                stack.enter_context(storage.new_file(spark, path)) for path in paths
            )
            bytes_written = np.int64(0)
            write_offsets(bytes_written.tobytes())
            for segment in segments.toLocalIterator():
                write_digests(segment.digests)
                write_offsets(
                    (bytes_written + np.frombuffer(segment.ends, np.int64)).tobytes()
                )
                write_strings(segment.strings)
                bytes_written += len(segment.strings)
        for path in paths:
            spark.sparkContext.addFile(path)
        return index

    def look_up(self, keys: Sequence[str]) -> dict[str, str]:
        """Return the entries found for ``keys``. Digest matches are verified against the stored key."""
        digests, offsets, strings = (
            np.asarray(np.memmap(SparkFiles.get(f"{self.name}.{suffix}"), dtype, "r"))
            for suffix, dtype in _FILE_DTYPES.items()
        )
        encoded_keys = [key.encode() for key in keys]
        probes = np.array(
            [xxhash.xxh64_intdigest(key, _SEED) for key in encoded_keys], np.uint64
        )
        probes = probes.view(np.int64) >> 64 - self.digest_bits
        starts = np.searchsorted(digests, probes, "left")
        ends = np.searchsorted(digests, probes, "right")
        matches = {}
        for i in np.flatnonzero(starts < ends):
            for entry in range(starts[i], ends[i]):
                key_start, value_start, value_end = offsets[2 * entry : 2 * entry + 3]
                if strings[key_start:value_start].tobytes() == encoded_keys[i]:
                    matches[keys[i]] = strings[value_start:value_end].tobytes().decode()
        return matches


def _build_segments(batches: Batches) -> Batches:
    for batch in batches:
        strings, offsets = join_binary(batch["strings"].flatten())
        arrays = {
            "digests": batch["digest"].to_numpy(),
            "ends": offsets[1:],
            "strings": strings,
        }
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )

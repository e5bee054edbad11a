"""N-best encoding of text and decoding of token ids with a SentencePiece model.

A segmentation's score is the sum of its piece scores. For unigram models, this matches SentencePiece's n-best order.
BPE models have no native n-best order: their scores are merge ranks, so the highest-scoring path is a valid encoding
but often differs from the result of applying BPE merges.
"""

from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode_outer,
    make_valid_utf8,
    octet_length,
    when,
)
from sentencepiece import SentencePieceProcessor

from lendmill.llm.documents import temp_column_name, text_or_empty
from lendmill.llm.piece_lattice import UNKNOWN, Lattice, PieceTrie
from lendmill.llm.tasks import (
    make_arrow_udf,
    split_binary,
    join_binary,
    merge_binary,
    broadcast_vocabulary,
)
from lendmill.llm.token_ids import ID_BYTES, pack_ids

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_WORDS_PER_LATTICE = 8192

_SEGMENTATION_TYPE = pa.struct(
    {"rank": pa.int32(), "score": pa.float64(), "ids": pa.binary()}
)


def encode_n_best(documents: DataFrame, model: str, n_best: int = 3) -> DataFrame:
    """Return a row for each of the ``n_best`` segmentations of ``text``: 1-based ``rank``, ``score``, packed ``ids``.

    ``model`` is the model file path. Texts with fewer segmentations produce fewer rows, and null or empty text produces
    one row with empty ids. Out-of-vocabulary characters fall back to byte pieces, or to the unknown piece if the model
    has no byte pieces. Rows are encoded independently, and tie-breaking depends only on the row's text.

    Texts are never truncated, and empty input produces empty output. Other columns pass through unchanged, including
    nulls, unless overwritten by an output column of the same name.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    spark = documents.sparkSession
    temp_col = temp_column_name()
    broadcast_model = broadcast_vocabulary(spark, model)
    return_type = "array<struct<rank int, score double, ids binary>>"
    encode_udf = make_arrow_udf(
        spark,
        lambda texts: _get_segmenter(broadcast_model.value).n_best(texts, n_best),
        return_type,
    )
    encoded = documents.withColumn(
        temp_col, explode_outer(encode_udf(make_valid_utf8(text_or_empty())))
    )
    return encoded.withColumns(
        {field.name: col(temp_col)[field.name] for field in _SEGMENTATION_TYPE}
    ).drop(temp_col)


def decode_ids(df: DataFrame, model: str) -> DataFrame:
    """Decode packed ``ids`` into a ``decoded`` column, which is null if the ids are null or invalid for the model.

    The result is the text as normalized by the model, with the whitespace marker U+2581 replaced by a space.
    """
    broadcast_model = broadcast_vocabulary(df.sparkSession, model)
    decode_udf = make_arrow_udf(
        df.sparkSession,
        lambda ids: _get_decoder(broadcast_model.value).decode(ids),
        "string",
    )
    return df.withColumn(
        "decoded", decode_udf(when(octet_length("ids") % ID_BYTES == 0, col("ids")))
    )


@dataclass(frozen=True)
class _BestSegmentation:
    """The highest-scoring segmentation of a text. Word ``i`` starts at byte ``offsets[i]`` of ``ids``."""

    score: float
    ids: bytes
    offsets: np.ndarray


class Segmenter:
    """Finds the n-best segmentations for a batch of texts.

    If no piece spans a word and the following space, a text's lattice is the concatenation of its word lattices.
    The forward pass then runs once per distinct word. The backward search only needs the ``n - 1`` words with the
    smallest margin between their two best paths: resegmenting any other word cannot beat any of those alternatives.
    """

    def __init__(self, model: bytes) -> None:
        self._model = processor = SentencePieceProcessor(model_proto=model)
        ids = range(len(processor))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        pieces = {
            _piece_text(processor, i): i
            for i in ids
            if not any(is_special(i) for is_special in special_checks)
        }
        self._trie = PieceTrie(pieces, [processor.get_score(i) for i in ids])
        self._by_word = not any(" " in piece.lstrip(" ") for piece in pieces)
        self._byte_ids = {
            _byte_value(processor, i): i for i in ids if processor.is_byte(i)
        }
        self._packed = pa.array([pack_ids([i]) for i in ids])

    def n_best(self, texts: pa.Array, n: int) -> pa.Array:
        """Return the ``n`` best segmentations of each text. Texts must not be null."""
        words, word_indices, bounds = self._words(texts)
        packed_ids, word_scores, word_margins = self._best_of(words)
        ids, offsets = join_binary(packed_ids.take(word_indices))
        scores = word_scores[word_indices]
        margins = word_margins[word_indices]

        low_margin_positions = [
            np.sort(np.argsort(margins[start:end], kind="stable")[: n - 1])
            for start, end in pairwise(bounds)
        ]
        sequences = [
            tuple(word_indices[start + positions].tolist())
            for start, positions in zip(bounds, low_margin_positions)
        ]
        variants = self._variants(words, set(sequences), n)
        results = []
        for (start, end), positions, sequence in zip(
            pairwise(bounds), low_margin_positions, sequences
        ):
            word_offsets = offsets[start : end + 1]
            best = _BestSegmentation(
                scores[start:end].sum(),
                ids[word_offsets[0] : word_offsets[-1]].tobytes(),
                word_offsets - word_offsets[0],
            )
            ranked = enumerate(variants[sequence], 1)
            results.append(
                [
                    (
                        rank,
                        best.score - loss,
                        _splice_ids(best, positions, replacements),
                    )
                    for rank, (loss, replacements) in ranked
                ]
            )
        return pa.array(results, pa.list_(_SEGMENTATION_TYPE))

    def _words(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return the distinct words with leading spaces, each occurrence's dictionary index, and per-text bounds."""
        normalized = [
            self._model.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = join_binary(pa.array(normalized, pa.string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = split_binary(data, word_offsets).view(pa.string()).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        return (
            distinct_words,
            words.indices.to_numpy(),
            np.searchsorted(word_offsets, offsets),
        )

    def _best_of(self, words: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the packed ids and score of each word's best segmentation, and its margin over the second best."""
        ids = [pa.array([], pa.binary())]
        scores = [np.empty(0)]
        margins = [np.empty(0)]
        for batch in batched(words, _WORDS_PER_LATTICE):
            lattice = Lattice(self._trie, batch)
            nodes, piece_ids, batch_margins = lattice.best_paths()
            is_unknown = piece_ids == UNKNOWN
            code_points, inverse_indices = np.unique(
                lattice.codes[nodes[is_unknown]], return_inverse=True
            )
            piece_ids[is_unknown] = len(self._packed) + inverse_indices
            packed_ids = pa.concat_arrays(
                [self._packed, pa.array(map(self._fallback, code_points), pa.binary())]
            )
            bounds = np.append(np.searchsorted(nodes, lattice.origins), len(nodes))
            ids.append(merge_binary(packed_ids.take(piece_ids), bounds))
            scores.append(lattice.forward[lattice.finals])
            margins.append(batch_margins)
        return pa.concat_arrays(ids), np.concatenate(scores), np.concatenate(margins)

    def _variants(
        self, words: list[str], sequences: set[tuple], n: int
    ) -> dict[tuple, list[tuple[float, list[bytes]]]]:
        """Map each word sequence to its ``n`` best segmentations, as (loss, packed ids per word) pairs."""
        lattice_indices = {
            word_idx: i
            for i, word_idx in enumerate(
                {word_idx for sequence in sequences for word_idx in sequence}
            )
        }
        lattice = Lattice(self._trie, [words[word_idx] for word_idx in lattice_indices])

        def encode_edges(edges: list[tuple[int, int]]) -> bytes:
            return b"".join(
                (
                    self._fallback(lattice.codes[node])
                    if piece_id == UNKNOWN
                    else pack_ids([piece_id])
                )
                for node, piece_id in edges
            )

        def find_best_paths(sequence: tuple) -> list[tuple[float, list[bytes]]]:
            paths = islice(
                lattice.paths([lattice_indices[word_idx] for word_idx in sequence]), n
            )
            return [(loss, list(map(encode_edges, edges))) for loss, edges in paths]

        return {sequence: find_best_paths(sequence) for sequence in sequences}

    def _fallback(self, code_point: int) -> bytes:
        if not self._byte_ids:
            return pack_ids([self._model.unk_id()])
        return pack_ids([self._byte_ids[byte] for byte in chr(code_point).encode()])


class Decoder:
    """Decodes batches of packed ids. Control pieces are dropped, and invalid UTF-8 is replaced with U+FFFD."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        self._surfaces = pa.array(
            [_piece_bytes(processor, i) for i in range(len(processor))]
        )
        self._added_prefix = (
            b" " if processor.normalize("a").startswith(_SPACE_MARK) else b""
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each id sequence to text, returning null for null input or out-of-range ids."""
        ids, bounds = join_binary(packed_ids.fill_null(b""), np.uint32)
        is_valid = packed_ids.is_valid().to_numpy(zero_copy_only=False)
        is_valid[
            np.searchsorted(bounds, np.flatnonzero(ids >= len(self._surfaces)), "right")
            - 1
        ] = False
        decoded_bytes = merge_binary(
            self._surfaces.take(np.minimum(ids, len(self._surfaces) - 1)), bounds
        )
        texts = [
            text.removeprefix(self._added_prefix).decode(errors="replace")
            for text in decoded_bytes.to_pylist()
        ]
        return pa.array(texts, pa.string(), mask=~is_valid)


@lru_cache(maxsize=1)
def _get_segmenter(model: bytes) -> Segmenter:
    return Segmenter(model)


@lru_cache(maxsize=1)
def _get_decoder(model: bytes) -> Decoder:
    return Decoder(model)


def _splice_ids(
    best: _BestSegmentation, positions: np.ndarray, replacements: list[bytes]
) -> bytes:
    parts, cursor = [], 0
    for position, replacement in zip(positions, replacements):
        parts += [best.ids[cursor : best.offsets[position]], replacement]
        cursor = best.offsets[position + 1]
    return b"".join((*parts, best.ids[cursor:]))


def _piece_text(processor: SentencePieceProcessor, piece_id: int) -> str:
    return processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")


def _byte_value(processor: SentencePieceProcessor, piece_id: int) -> int:
    return int(processor.id_to_piece(piece_id).strip("<>"), 16)


def _piece_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    if processor.is_byte(piece_id):
        return bytes([_byte_value(processor, piece_id)])
    if processor.is_control(piece_id) or processor.is_unknown(piece_id):
        return processor.decode([piece_id]).encode()
    return _piece_text(processor, piece_id).encode()

"""Batch text tokenization. Token ids are packed into bytes as little-endian unsigned 32-bit integers."""

import json
import re
import string
import struct
from functools import lru_cache
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from lendmill.llm.tasks import split_binary, join_binary, merge_binary

ID_BYTES = 4

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

# The byte-level pre-tokenizer regex, and the bytes that map to themselves in byte-level vocabularies.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BPE_VARIANTS = (
    "dropout",
    "ignore_merges",
    "continuing_subword_prefix",
    "end_of_word_suffix",
)

# Short words of Latin, Greek, Cyrillic and punctuation, whose character classes match in all current Unicode versions.
_PLAIN_WORD_PATTERN = "^[\\x00-\u04ff\u2010-\u2027]{1,64}$"
# Delimits plain words in a batched encode call. It never occurs in a plain word, and its id is outside the vocabulary.
_SEPARATOR = "\uffff"
_SEPARATOR_ID = (1 << 31) - 1


def pack_ids(ids: list[int]) -> bytes:
    """Serialize token ids to the binary format used by the operators."""
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack_ids(packed: bytes) -> list[int]:
    """Deserialize token ids packed by ``pack_ids``."""
    return np.frombuffer(packed, "<u4").tolist()


class Encoder:
    """Encodes text using a ``tokenizers`` definition, without adding special tokens, truncating or padding.

    A plain byte-level tokenizer never merges a word with trailing whitespace, so texts are split at word ends and
    each distinct word is encoded only once. The much faster ``tiktoken`` is used where it is guaranteed to produce
    the same ids. All other tokenizers encode whole texts.
    """

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._by_word = _is_plain_byte_level(config)
        self._by_rank = (
            _build_tiktoken_encoder(self._tokenizer, config["model"])
            if self._by_word
            else None
        )
        self._added_tokens = (
            "|".join(re.escape(token["content"]) for token in config["added_tokens"])
            or _SEPARATOR
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. ``texts`` must not contain nulls."""
        data, offsets = join_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._by_word:
            is_boundary[_find_word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = split_binary(data, boundaries).dictionary_encode()
        distinct = words.dictionary.view(pa.string())
        is_plain = pc.and_not(
            *(
                pc.match_substring_regex(distinct, regex)
                for regex in (_PLAIN_WORD_PATTERN, self._added_tokens)
            )
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & (self._by_rank is not None)
        ids = pa.concat_arrays(
            [
                self._one_by_one(distinct.filter(~is_plain)),
                self._at_once(distinct.filter(is_plain)),
            ]
        )
        positions = (
            np.where(
                is_plain,
                np.count_nonzero(~is_plain) + is_plain.cumsum(),
                (~is_plain).cumsum(),
            )
            - 1
        )
        return merge_binary(
            ids.take(positions).take(words.indices),
            np.searchsorted(boundaries, offsets),
        )

    def _one_by_one(self, words: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(word, add_special_tokens=False)
            for word in words.to_pylist()
        )
        return pa.array([pack_ids(encoding.ids) for encoding in encodings], pa.binary())

    def _at_once(self, words: pa.Array) -> pa.Array:
        if not len(words):
            return pa.array([], pa.binary())
        joined = (
            join_binary(pc.binary_join_element_wise(words, "", _SEPARATOR))[0]
            .tobytes()
            .decode()
        )
        ids = self._by_rank.encode_to_numpy(joined, allowed_special="all")
        ends = np.flatnonzero(ids == _SEPARATOR_ID)
        return split_binary(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )


@lru_cache(maxsize=1)
def encoder_for(definition: bytes) -> Encoder:
    """Return a cached encoder, loaded once per worker and reused across tasks."""
    return Encoder(definition)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", ())
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            token["rstrip"] or set(token["content"]) & set(string.whitespace)
            for token in added_tokens
        )
    )


def _build_tiktoken_encoder(
    tokenizer: Tokenizer, model: dict
) -> tiktoken.Encoding | None:
    """Build an equivalent ``tiktoken`` encoder, or return None if equivalence is not guaranteed.

    ``tiktoken`` always applies the merge that yields the lowest token id. This matches the BPE merge list if ids
    increase in merge order and every token's bytes encode to exactly that token.
    """
    if model["type"] != "BPE" or any(map(model.get, _BPE_VARIANTS)):
        return None
    code_points = count(0x100)
    char_to_byte = {
        chr(byte if byte in _PRINTABLE_BYTES else next(code_points)): byte
        for byte in range(256)
    }
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    ids = {
        token: model["vocab"].get(token) for token in (*char_to_byte, *merged_tokens)
    }
    tokenize = tokenizer.model.tokenize
    if any(
        [piece.id for piece in tokenize(token)] != [token_id]
        for token, token_id in ids.items()
    ):
        return None
    if any(
        ids[prev_token] >= ids[next_token]
        for prev_token, next_token in pairwise(merged_tokens)
    ):
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): token_id for token, token_id in ids.items()
    }
    separator = {_SEPARATOR: _SEPARATOR_ID}
    return tiktoken.Encoding(
        "by rank",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=separator,
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces and line feeds that follow a character known to be non-whitespace."""
    offsets = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_bytes = data[offsets - 1]
    return offsets[
        (prev_bytes > ord(" "))
        & ((prev_bytes < 128) | ~np.isin(data[offsets - 2], _WIDE_SPACE_BYTES))
    ]

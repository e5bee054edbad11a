"""Test that sequence packing round-trips and that the cached encoder matches the reference tokenizer."""

import os
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendmill.llm.packing import assemble_sequences, pack_documents
from lendmill.llm.queries import PACKING_TOKENIZER
from lendmill.llm.token_ids import Encoder, unpack_ids
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns

FRAGMENTS = [
    *"ab7.'é字💶\0",
    *" \n\t\r\x0b\x1f\x85\xa0\u1680\u2003\u2028\u205f\u3000",
    " ",
    "  ",
    "'s",
    "<|endoftext|>",
]


@cache
def both(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_bytes()
    return Encoder(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)


def ids_of(text, name=PACKING_TOKENIZER):
    return both(name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    packed_ids = both(name)[0].encode(pa.array(texts, pa.string())).to_pylist()
    assert list(map(unpack_ids, packed_ids)) == [ids_of(text, name) for text in texts]


def test_encoder_fast_path_is_used_and_matches_tokenizer_on_supported_characters():
    encoder = both(PACKING_TOKENIZER)[0]
    texts = [
        f"a{char}1{char}.{char} {char}{char}'ll {char * 9}"
        for char in map(chr, range(0x2030))
    ]
    assert encoder._by_rank and not both("word_bpe_49k.json")[0]._by_rank
    assert list(map(unpack_ids, encoder.encode(pa.array(texts)).to_pylist())) == list(
        map(ids_of, texts)
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_packs_every_document_exactly_once_including_edge_cases(
    spark, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    rows = [(doc_id, generate_text(doc_id, doc_id * 3)) for doc_id in range(30)] + [
        (30, generate_text(30, 50_000))
    ]
    rows += [
        (31, None),
        (32, ""),
        (None, "no id"),
        (33, "twice"),
        (33, "twice"),
        (33, "same id"),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows, partitions=5), "ids", "start", "offset"
    )
    chunks = sorted(
        pack_documents(documents_df, PACKING_TOKENIZER, 64, end_id=50256).collect(),
        key=lambda row: row[4:6],
    )

    reconstructed, position = [], 0
    for chunk in chunks:
        assert (
            divmod(position, 64) == (chunk.sequence_id, chunk.offset)
            and 0 < chunk.length <= 64 - chunk.offset
        )
        if chunk.start == 0:
            reconstructed.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (
            reconstructed[-1][0] == chunk.doc_id
            and len(reconstructed[-1][2]) == chunk.start
        )
        reconstructed[-1][2].extend(unpack_ids(chunk.ids))
        position += chunk.length
    expected = Counter(
        (doc_id, len(ids_of(text)) + 1, *ids_of(text), 50256) for doc_id, text in rows
    )
    assert (
        Counter(
            (doc_id, token_count, *ids) for doc_id, token_count, ids in reconstructed
        )
        == expected
    )


@pytest.mark.parametrize(("words", "padding"), [(10, 5), (11, 0), (15, 0)])
def test_pads_last_sequence_only_when_length_is_not_power_of_two(spark, words, padding):
    text = " a" * words
    sequences_df = assemble_sequences(
        pack_documents(make_documents_df(spark, [(1, text)]), PACKING_TOKENIZER, 8),
        8,
        padding_id=9,
    )
    first, last = sequences_df.orderBy("sequence_id").collect()
    assert unpack_ids(first.ids + last.ids) == [*ids_of(text), 0, *[9] * padding]
    assert [tuple(boundary) for boundary in last.boundaries] == [
        (0, last.n_tokens, 1, 8)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(make_documents_df(spark, []), PACKING_TOKENIZER).collect() == []
    )

"""Test n-best segmentation against exhaustive enumeration and with encode/decode round trips."""

import os
from functools import cache
from pathlib import Path

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lendmill.llm import queries
from lendmill.llm.piece_lattice import Lattice, PieceTrie
from lendmill.llm.queries import PIECE_MODEL
from lendmill.llm.sentence_pieces import Decoder, Segmenter, decode_ids, encode_n_best
from lendmill.llm.token_ids import pack_ids, unpack_ids
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)


@cache
def loaded():
    model_bytes = Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL).read_bytes()
    return (
        Segmenter(model_bytes),
        Decoder(model_bytes),
        SentencePieceProcessor(model_proto=model_bytes),
    )


def enumerate_segmentations(processor, text):
    if not text:
        return [[]]
    splits = (
        (processor.piece_to_id(text[:end]), text[end:])
        for end in range(1, len(text) + 1)
    )
    valid_splits = [
        (piece_id, suffix)
        for piece_id, suffix in splits
        if piece_id != processor.unk_id()
    ]
    return [
        [piece_id, *suffix_ids]
        for piece_id, suffix in valid_splits
        for suffix_ids in enumerate_segmentations(processor, suffix)
    ]


def test_lattice_yields_all_paths_in_best_first_order():
    lattice = Lattice(
        PieceTrie({"a": 0, "b": 1, "ab": 2, "ba": 3}, [-1.0, -2.0, -2.5, -4.0]),
        ["aba", "ab"],
    )
    paths = [
        (loss, [piece_id for word_edges in edges for _, piece_id in word_edges])
        for loss, edges in lattice.paths([0, 1])
    ]
    assert [loss for loss, _ in paths] == [0, 0.5, 0.5, 1, 1.5, 2]
    assert (paths[0][1], paths[-1][1]) == ([2, 0, 2], [0, 3, 0, 1])


@given(st.lists(st.text("theringé .", max_size=11), max_size=4), st.integers(1, 8))
def test_n_best_matches_exhaustive_enumeration(texts, n):
    segmenter, _, processor = loaded()
    for text, results in zip(
        texts,
        segmenter.n_best(pa.array(texts, pa.string()), n).to_pylist(),
        strict=True,
    ):
        all_segmentations = enumerate_segmentations(
            processor, processor.normalize(text)
        )
        scores = {
            pack_ids(ids): sum(map(processor.get_score, ids))
            for ids in all_segmentations
        }
        assert [result["score"] for result in results] == sorted(
            scores.values(), reverse=True
        )[:n]
        assert [scores.pop(result["ids"]) for result in results] == [
            result["score"] for result in results
        ]


@given(st.text(st.characters(codec="utf-8", exclude_characters="\u2581"), max_size=40))
def test_text_round_trips_through_both_decoders(text):
    segmenter, decoder, processor = loaded()
    packed_ids = segmenter.n_best(pa.array([text]), 3).flatten().field("ids")
    assert set(decoder.decode(packed_ids).to_pylist()) == {text}
    assert {processor.decode(unpack_ids(ids)) for ids in packed_ids.to_pylist()} == {
        text
    }


def test_handles_edge_case_rows(spark):
    rows = [(None, "no id"), (3, "twice"), (3, "twice"), (4, generate_text(4, 60_000))]
    rows += [(5, "a" * 3000 + " " * 3000), (6, "to\0🫠")]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [(1, None), (2, ""), *rows]), "rank", "ids", "decoded"
    )
    decoded_table = check_and_drop_conflicting_columns(
        decode_ids(encode_n_best(documents_df, PIECE_MODEL, 2), PIECE_MODEL)
    )
    expected = [(1, 1, ""), (2, 1, "")] + [
        (doc_id, rank, text) for doc_id, text in rows for rank in (1, 2)
    ]
    assert_rows_equal(decoded_table.select(["doc_id", "rank", "decoded"]), expected)
    assert_rows_equal(encode_n_best(make_documents_df(spark, []), PIECE_MODEL), [])


def test_invalid_token_ids_decode_to_null(spark):
    processor = loaded()[2]
    ids_with_bos_eos = pack_ids(
        [processor.bos_id(), *processor.encode("hi"), processor.eos_id()]
    )
    expected = [
        (ids_with_bos_eos, "hi"),
        (b"", ""),
        (None, None),
        (b"abc", None),
        (pack_ids([len(processor)]), None),
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids, _ in expected], "ids binary"
    ).coalesce(1)
    assert_rows_equal(decode_ids(ids_df, PIECE_MODEL), expected)


def test_all_segmentations_round_trip_on_sample_data(spark, small_dir):
    counts_df = (
        queries.sentence_pieces(spark, small_dir).groupBy("rank", "round_trip").count()
    )
    assert_rows_equal(counts_df, [(rank, True, 200) for rank in (1, 2, 3)])

"""End-to-end pipeline tests on a corpus with one injected case per stage. The insults and the address are synthetic."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from lendmill.llm.token_ids import unpack_ids
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    make_documents_df,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.llm.test_packing import ids_of
from tests.llm.test_toxicity import make_text


def write_corpus(corpus_dir, rows, labels):
    column_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_chars": pa.int64(),
    } | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
    documents_table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        pa.schema(column_types),
    )
    pq.write_table(documents_table, corpus_dir / "documents.parquet")
    label_columns = {
        "doc_id": pa.array(labels.keys(), pa.int64()),
        "toxic": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(label_columns), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    labels = {doc_id: int(doc_id % 4 == 0) for doc_id in range(200)}
    texts = {doc_id: make_text(doc_id, toxic) for doc_id, toxic in labels.items()}
    injected_texts = {
        300: make_text(300, toxic=True),
        301: texts[1].upper(),
        302: replace_random_words(texts[2].split(), 1, changes=2),
        303: "write to jo@mail.test today",
        304: None,
        305: "",
        306: make_text(306, toxic=False, length=3000),
        None: "a text without an id",
    }
    rows = [*texts.items(), *injected_texts.items(), (3, texts[3])]

    token_ids_by_doc = {}
    chunks_df = corpus_pipeline.run(spark, write_corpus(tmp_path, rows, labels))
    for chunk in chunks_df.orderBy("start").collect():
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(unpack_ids(chunk.ids))

    expected_texts = {
        doc_id: text
        for doc_id, text in (texts | injected_texts).items()
        if not labels.get(doc_id) and doc_id not in (300, 1, 302, 304)
    }
    expected_texts[303] = "write to <EMAIL> today"
    assert token_ids_by_doc == {
        doc_id: [*ids_of(text), 0] for doc_id, text in expected_texts.items()
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        to_sorted_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}))) == []
    )


def test_masking_recomputes_character_count(spark):
    masked_df = corpus_pipeline.mask(
        spark, make_documents_df(spark, [(1, "é 10.0.0.1"), (2, None)]), "unused"
    )
    assert_rows_equal(masked_df, [(1, "é <IP>", 6), (2, None, None)])


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("toxicity", [None, 1, 2, 3, 3, 4, 5]),
        ("exact_dedup", [None, 2, 4, 5]),
        ("near_dedup", [None, 1, 2, 3, 5]),
        ("personal_data", [None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_cleaning_stage_handles_edge_case_rows(spark, tmp_path, name, kept):
    texts = {
        None: "no id",
        1: None,
        2: "",
        3: "a tie",
        4: "a tie",
        5: make_text(5, toxic=False, length=100_000),
    }
    documents_df = make_documents_df(spark, [*texts.items(), (3, texts[3])]).withColumn(
        "n_chars", lit(None).cast("long")
    )
    stage = dict(corpus_pipeline.STAGES)[name]

    result = check_and_drop_conflicting_columns(
        stage(
            spark,
            with_conflicting_columns(documents_df),
            write_corpus(tmp_path, [], {}),
        )
    )

    assert result.column_names == documents_df.columns
    assert_rows_equal(
        result.drop_columns("n_chars"), [(doc_id, texts[doc_id]) for doc_id in kept]
    )


def test_interrupted_run_resumes_from_last_checkpoint(
    spark, tmp_path_factory, monkeypatch
):
    corpus_dir, other_corpus_dir = (
        write_corpus(tmp_path_factory.mktemp("corpus"), [(1, "a"), (2, "b")], {})
        for _ in range(2)
    )
    checkpoint_dir = tmp_path_factory.mktemp("stages")
    stage_calls = []

    def first_stage(_spark, documents_df, _data_dir):
        stage_calls.append("first")
        return documents_df.filter("doc_id > 1")

    def second_stage(_spark, documents_df, _data_dir):
        stage_calls.append("second")
        if stage_calls.count("second") == 1:
            raise InterruptedError
        return documents_df.select("doc_id", "text")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_with_checkpoints(spark, corpus_dir, str(checkpoint_dir))

    assert_rows_equal(
        corpus_pipeline.run_with_checkpoints(spark, corpus_dir, str(checkpoint_dir)),
        [(2, "b")],
    )
    assert stage_calls == ["first", "second", "second"]
    assert json.loads((checkpoint_dir / "first.json").read_text())["rows"] == 1
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run_with_checkpoints(
            spark, other_corpus_dir, str(checkpoint_dir)
        )

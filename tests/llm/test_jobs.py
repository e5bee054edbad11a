"""End-to-end tests of the table-to-table jobs via the CLI. All texts, addresses and hosts are synthetic."""

from itertools import count

import pytest

from lendmill.llm.__main__ import main
from lendmill.llm.queries import PACKING_TOKENIZER, PIECE_MODEL
from lendmill.llm.token_ids import unpack_ids
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents_df
from tests.llm.test_packing import ids_of
from tests.llm.test_toxicity import make_labels_df, make_text


@pytest.fixture
def new_path(tmp_path):
    return (str(tmp_path / f"table-{i}") for i in count()).__next__


@pytest.fixture
def stored(new_path):
    def write_table(df):
        df.coalesce(1).write.parquet(path := new_path())
        return path

    return write_table


@pytest.fixture
def job(new_path):
    def run_job(name, input_path, *options):
        main(
            [
                name,
                "--input",
                input_path,
                "--output",
                (output_path := new_path()),
                *options,
            ]
        )
        return output_path

    return run_job


def test_chained_jobs_read_previous_job_output(spark, stored, job):
    rows = [
        (1, "HEAD\nfoot"),
        (2, "head\nfoot"),
        (3, "x y z jo@mail.test\nfoot"),
        (4, "x y z end"),
    ]
    table_path = job("drop-exact", stored(make_documents_df(spark, rows)))
    table_path = job("cut-lines", table_path, "--window-lines", "1")
    table_path = job("mask", job("cut-passages", table_path, "--window-words", "3"))
    expected = [(2, "head\nfoot"), (3, "x y z <EMAIL>"), (4, "end")]
    assert_rows_equal(spark.read.parquet(table_path).select("doc_id", "text"), expected)

    encoded_path = job("encode", table_path, "--model", PIECE_MODEL, "--n-best", "1")
    assert "text" not in spark.read.parquet(encoded_path).columns
    assert_rows_equal(
        spark.read.parquet(job("decode", encoded_path, "--model", PIECE_MODEL)).select(
            "doc_id", "text"
        ),
        expected,
    )


def test_drop_near_uses_configured_shingle_size(spark, stored, job):
    documents_path = stored(
        make_documents_df(spark, [(1, "a b c d e f"), (2, "f e d c b a"), (3, "g")])
    )
    assert_rows_equal(
        spark.read.parquet(
            job("drop-near", documents_path, "--shingle-words", "1")
        ).select("doc_id"),
        [(1,), (3,)],
    )


def test_drop_toxic_removes_labeled_and_unlabeled_toxic_documents(spark, stored, job):
    documents_path = stored(
        make_documents_df(
            spark,
            [(doc_id, make_text(doc_id, doc_id % 4 == 0)) for doc_id in range(208)],
        )
    )
    labels_path = stored(
        make_labels_df(spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)])
    )
    filtered_df = spark.read.parquet(
        job("drop-toxic", documents_path, "--labels", labels_path)
    )
    assert_rows_equal(
        filtered_df.select("doc_id"), [(doc_id,) for doc_id in range(208) if doc_id % 4]
    )


def test_pack_writes_assembled_sequences(spark, stored, job):
    options = [
        "--tokenizer",
        PACKING_TOKENIZER,
        "--sequence-tokens",
        "4",
        "--end-id",
        "7",
    ]
    sequences_df = spark.read.parquet(
        job("pack", stored(make_documents_df(spark, [(1, " a" * 6)])), *options)
    )
    token_ids = ids_of(" a")
    assert [
        unpack_ids(row.ids) for row in sequences_df.orderBy("sequence_id").collect()
    ] == [token_ids * 4, token_ids * 2 + [7, 7]]


def test_drop_blocked_applies_rules_table(spark, stored, job):
    pages_path = stored(
        spark.sql(
            "VALUES (1, 'http://a.good.test/'), (2, 'http://other.test/') AS pages (page_id, url)"
        )
    )
    rules_path = stored(
        spark.sql("VALUES ('good.test', '/', 'allow') AS rules (host, path, verdict)")
    )
    allowed_df = spark.read.parquet(
        job("drop-blocked", pages_path, "--rules", rules_path, "--default", "block")
    )
    assert_rows_equal(allowed_df.select("page_id", "rule"), [(1, "good.test/")])
    with pytest.raises(ValueError, match="default verdict"):
        job("drop-blocked", pages_path, "--rules", rules_path, "--default", "keep")


def test_search_accepts_separate_query_table(spark, stored, job):
    embeddings_path = stored(
        spark.sql(
            "VALUES (1, array(1F, 0F)), (2, array(0F, 1F)) AS vectors (vec_id, embedding)"
        )
    )
    queries_path = stored(
        spark.sql("VALUES (9, array(0.5F, 1F)) AS vectors (vec_id, embedding)")
    )
    output_path = job(
        "search", embeddings_path, "--queries", queries_path, "--k", "1", "--scale", "2"
    )
    assert_rows_equal(spark.read.parquet(output_path), [(9, 1, 2, 4)])


def test_existing_table_is_not_overwritten(spark, stored):
    input_path = stored(make_documents_df(spark, [(1, "new")]))
    output_path = stored(make_documents_df(spark, [(2, "old")]))
    with pytest.raises(FileExistsError):
        main(["mask", "--input", input_path, "--output", output_path])
    assert_rows_equal(spark.read.parquet(output_path), [(2, "old")])

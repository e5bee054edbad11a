"""Test the compression-based toxicity classifier on held-out texts. The insults are invented words."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from lendmill.llm import queries
from lendmill.llm.tables import read_table
from lendmill.llm.toxicity import train_toxicity
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
    generate_words,
)

INSULTS = ["grob", "snivelwort", "Dräck", "mudlump"]


def make_text(seed, toxic, length=150):
    rng = random.Random(seed)
    words = generate_words(seed, length, vocabulary=400)
    for position in rng.sample(range(length), length // 40 * toxic):
        words[position] = rng.choice(INSULTS) + rng.choice(["", ",", "!"])
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, make_text(doc_id, doc_id % 4 == 0)) for doc_id in range(300)] + [
        (300, None),
        (301, ""),
        (None, "grob"),
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(302)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 1),
        (999, 1),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows + rows[:9]), "toxic", "fold"
    )
    return train_toxicity(
        documents_df, make_labels_df(spark, labels), max_per_class=150
    )


def test_classifies_unseen_texts_regardless_of_length_and_case(spark, model):
    rows = [
        (doc_id, make_text(doc_id, doc_id % 2, length))
        for doc_id, length in zip(range(1000, 1060), [120, 121, 900, 901] * 15)
    ]
    rows += [
        (2001, make_text(1, True).upper()),
        (2002, make_text(2, False, 200_000)),
        (2003, make_text(3, True, 200_000)),
    ]
    rows.append((2004, make_text(4, False) + " grobbing ungrob snivelworts " * 3))
    assert_rows_equal(
        model.score(make_documents_df(spark, rows)).select("doc_id", "predicted"),
        [(doc_id, doc_id % 2) for doc_id, _ in rows],
    )


def test_handles_edge_case_rows(spark, model):
    clean_rows = [(1, None), (2, ""), (None, "?!"), (3, "w1"), (3, "w1")]
    toxic_rows = [(3, make_text(9, True))]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, clean_rows + toxic_rows)
    )
    scored_rows = to_sorted_rows(
        check_and_drop_conflicting_columns(
            model.score(documents_df.withColumn("score", lit("mine")))
        )
    )
    (clean_prediction,) = {row[2:] for row in scored_rows if row[:2] in clean_rows}
    assert (
        len(scored_rows) == 6
        and 0 <= clean_prediction[0] < 0.5
        and clean_prediction[1:] == (0, 0)
    )
    assert_rows_equal(
        check_and_drop_conflicting_columns(model.drop_toxic(documents_df)), clean_rows
    )
    assert to_sorted_rows(model.score(make_documents_df(spark, []))) == []


def test_predicts_non_toxic_when_training_set_is_empty(spark):
    untrained_model = train_toxicity(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert_rows_equal(
        untrained_model.score(
            make_documents_df(spark, [(1, make_text(1, True))])
        ).select("predicted"),
        [(0,)],
    )


def test_meets_precision_and_recall_thresholds_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = (
        queries.toxicity(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    true_positives, predicted_positives, actual_positives = predictions_df.agg(
        F.sum(expr("toxic * predicted")), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert (
        true_positives >= 0.9 * predicted_positives
        and true_positives >= 0.85 * actual_positives
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, monkeypatch):
    monkeypatch.setattr(queries, "train_toxicity", lambda documents, labels: labels)
    training_buckets_df = (
        queries.train_toxicity_model(spark, small_dir)
        .selectExpr("crc32(string(doc_id)) % 5")
        .distinct()
    )
    assert_rows_equal(training_buckets_df, [(1,), (2,), (3,), (4,)])

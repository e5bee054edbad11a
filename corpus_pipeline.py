"""Build packed training sequences from raw documents: filter toxic text, deduplicate, mask PII, then pack.

Each stage takes the Spark session, the previous stage's output, and the directory containing the corpus tables.
All stages but the last preserve their input columns, regardless of name. Every stage processes text of any length
without truncation, passes through nulls in other columns, and returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Callable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lendmill import storage
from lendmill.llm import queries
from lendmill.llm.exact_dedup import drop_exact_duplicates
from lendmill.llm.near_dedup import drop_near_duplicates
from lendmill.llm.personal_data import mask_personal_data
from lendmill.llm.tables import read_table
from lendmill.scratch import materialize, settled, short_lived
from lendmill.session import build_session
from lendmill.sources.datasets import write_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels. Null text is treated as empty."""
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the highest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every row and recompute ``n_chars``. Null text stays null and has a null length."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids as chunks positioned in 1,024-token sequences. Null text is treated as empty."""
    return queries.piece_records(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact),
    ("near_dedup", drop_near),
    ("personal_data", mask),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    return _through_stages(read_table(spark, sf_dir, "documents"), sf_dir)


@settled
def _through_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir), name)
    return final_stage(docs.sparkSession, docs, sf_dir)


def run_with_checkpoints(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage in ``folder`` so a rerun resumes after the last completed stage.

    Each completed stage writes a ``<stage>.json`` manifest with its ``dataset`` name and ``rows`` count.
    A checkpoint directory created for another corpus is rejected. The corpus must not change between attempts.
    """
    storage.require_disjoint_paths(spark, data_dir, folder)
    corpus_path = storage.qualify_path(spark, data_dir)
    docs = read_table(spark, data_dir, "documents")
    if (
        recorded_path := storage.get_or_create_json(
            spark, storage.join_path(folder, "corpus.json"), lambda: corpus_path
        )
    ) != corpus_path:
        raise ValueError(
            f"{folder} holds the stages of {recorded_path}, not those of {corpus_path}"
        )

    def run_stage(
        name: str, stage: Callable[..., DataFrame], input_df: DataFrame
    ) -> dict:
        dataset = f"{name}-{uuid4().hex}"
        with short_lived(spark):
            return {
                "dataset": dataset,
                "rows": write_parquet(
                    stage(spark, input_df, data_dir), folder, dataset
                ).count(),
            }

    for name, stage in STAGES:
        manifest = storage.get_or_create_json(
            spark,
            storage.join_path(folder, f"{name}.json"),
            partial(run_stage, name, stage, docs),
        )
        docs = spark.read.parquet(storage.join_path(folder, manifest["dataset"]))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder below which the dataset 'pieces' is replaced"
    )
    parser.add_argument(
        "--stages",
        metavar="PATH",
        help="keep every stage's result here, and resume from what is here",
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    for source in filter(None, (args.data, args.stages)):
        storage.require_disjoint_paths(
            spark, source, storage.join_path(args.output, "pieces")
        )
    packed_df = (
        run_with_checkpoints(spark, args.data, args.stages)
        if args.stages
        else run(spark, args.data)
    )
    write_parquet(packed_df, args.output, "pieces")


if __name__ == "__main__":
    main()

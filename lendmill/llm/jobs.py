"""Corpus operators wrapped as Parquet-to-Parquet jobs that can be chained in any order.

A job's first parameter is its input DataFrame. The remaining parameters become command-line options, where tables
are passed by path.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendmill.llm.exact_dedup import drop_exact_duplicates
from lendmill.llm.line_dedup import remove_repeated_lines
from lendmill.llm.minhash import SimilarityConfig
from lendmill.llm.near_dedup import drop_near_duplicates
from lendmill.llm.packing import SEQUENCE_TOKENS, assemble_sequences, pack_documents
from lendmill.llm.personal_data import mask_personal_data
from lendmill.llm.sentence_pieces import decode_ids, encode_n_best
from lendmill.llm.substring_dedup import remove_repeated_passages
from lendmill.llm.top_k import quantise, top_inner_products
from lendmill.llm.toxicity import train_toxicity
from lendmill.llm.url_filter import ALLOW, BLOCK, classify_urls


def drop_toxic(
    documents: DataFrame, labels: DataFrame, max_per_class: int = 4000
) -> DataFrame:
    """Train a classifier on the labelled documents and drop every document it classifies as toxic."""
    return train_toxicity(documents, labels, max_per_class).drop_toxic(documents)


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Keep the pages allowed by a table of URL rules (host, path, verdict)."""
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"The default verdict must be {ALLOW} or {BLOCK}, not {default}"
        )
    return (
        classify_urls(pages, rules, default)
        .filter(col("verdict") == ALLOW)
        .drop("verdict")
    )


def drop_exact(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring ASCII case."""
    return drop_exact_duplicates(documents)


def drop_near(
    documents: DataFrame,
    percent: int = SimilarityConfig.percent,
    shingle_words: int = SimilarityConfig.shingle_words,
    bands: int = SimilarityConfig.bands,
    band_rows: int = SimilarityConfig.band_rows,
) -> DataFrame:
    """Keep one document per near-duplicate cluster. A lower threshold needs more bands or fewer rows per band."""
    return drop_near_duplicates(
        documents, SimilarityConfig(shingle_words, percent, bands, band_rows)
    )


def cut_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus."""
    return remove_repeated_lines(documents, window_lines)


def cut_passages(documents: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove word sequences that also occur in an earlier document."""
    return remove_repeated_passages(documents, window_words)


def mask(documents: DataFrame) -> DataFrame:
    """Mask personal data (PII) by replacing each match with its type name."""
    return mask_personal_data(documents)


def encode(documents: DataFrame, model: str, n_best: int = 3) -> DataFrame:
    """Replace each text with the token ids of its n-best SentencePiece segmentations."""
    return encode_n_best(documents, model, n_best).drop("text")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Replace SentencePiece token ids with the decoded text."""
    return (
        decode_ids(encoded, model)
        .withColumn("text", col("decoded"))
        .drop("ids", "decoded")
    )


def pack(
    documents: DataFrame,
    tokenizer: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize and pack texts into training sequences, recording the document boundaries in each."""
    return assemble_sequences(
        pack_documents(documents, tokenizer, sequence_tokens, end_id),
        sequence_tokens,
        end_id,
    )


def search(
    embeddings: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64
) -> DataFrame:
    """Find the top-k embeddings for each query, ranked by inner product after quantisation."""
    vector = quantise(col("embedding"), scale).alias("vector")
    return top_inner_products(
        queries.select("vec_id", vector), embeddings.select("vec_id", vector), k
    )


JOBS = (
    drop_toxic,
    drop_blocked,
    drop_exact,
    drop_near,
    cut_lines,
    cut_passages,
    mask,
    encode,
    decode,
    pack,
    search,
)

"""Full-table queries that run each corpus operator with production settings, and their DuckDB reference SQL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    octet_length,
    regexp_replace,
    sha2,
    transform,
    trim,
)

from lendmill.llm.documents import ascii_lower, text_or_empty
from lendmill.llm.exact_dedup import mark_exact_duplicates
from lendmill.llm.line_dedup import remove_repeated_lines
from lendmill.llm.near_dedup import mark_near_duplicates
from lendmill.llm.packing import pack_documents
from lendmill.llm.personal_data import find_personal_data
from lendmill.llm.sentence_pieces import decode_ids, encode_n_best
from lendmill.llm.substring_dedup import remove_repeated_passages
from lendmill.llm.tables import read_table
from lendmill.llm.token_ids import ID_BYTES
from lendmill.llm.top_k import quantise, top_inner_products
from lendmill.llm.toxicity import ToxicityModel, train_toxicity
from lendmill.llm.url_filter import classify_urls

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# PII kinds detected by pattern alone, without a context keyword.
PATTERN_KINDS = ("email", "ip", "card", "phone")

URL_RULES_SQL = """
    SELECT * FROM (VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    ) AS rules (host, path, verdict)"""

_ALPHABETS_SQL = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_LOWERED_TEXT_SQL = f"translate(coalesce(text, ''), {_ALPHABETS_SQL})"
_WORD_SQL = r"'[^\x20\x09-\x0D]+'"


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines covered by a previously seen three-line window from each document."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


LINE_DEDUP_SQL = f"""
    WITH split AS (SELECT doc_id, text, string_split(text, chr(10)) AS lines FROM documents),
    lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS no FROM split),
    windows AS (
        SELECT doc_id, no, line || chr(10) || lead(line) OVER own || chr(10) || lead(line, 2) OVER own AS passage
        FROM lines WINDOW own AS (PARTITION BY doc_id ORDER BY no)),
    later AS (
        SELECT doc_id, no FROM windows WHERE regexp_matches(passage, {_WORD_SQL})
        QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, no) > 1),
    kept AS (
        SELECT doc_id, string_agg(line, chr(10) ORDER BY no) AS kept_text, count(*) AS n_kept
        FROM lines ANTI JOIN (SELECT doc_id, unnest(range(no, no + 3)) AS no FROM later) USING (doc_id, no)
        GROUP BY doc_id)
    SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(kept_text, '') END AS text,
        coalesce(len(lines), 0) AS n_lines, n_lines - coalesce(n_kept, 0) AS n_removed
    FROM split LEFT JOIN kept USING (doc_id)"""


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for every 20th vector, after quantizing in steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise(col("embedding")).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


TOP_K_SEARCH_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (
        SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
        FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id WHERE query.vec_id % 20 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 20"""


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    marked = mark_near_duplicates(read_table(spark, data_dir, "documents"))
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DEDUP_SQL = f"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all({_LOWERED_TEXT_SQL}, {_WORD_SQL}) AS words FROM documents),
    sets AS (
        SELECT doc_id, list_distinct(
            [array_to_string(words[no : no + 4], ' ') FOR no IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0]
        ) AS shingles FROM split),
    held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT one.doc_id, other.doc_id AS other_id FROM held AS one JOIN held AS other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS target FROM documents
        UNION SELECT reached.doc_id, other_id FROM reached JOIN links ON target = links.doc_id)
    SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM sets JOIN (SELECT doc_id, min(target) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the highest id in each group as kept."""
    digest = sha2(ascii_lower(text_or_empty()), 256)
    marked = mark_exact_duplicates(
        read_table(spark, data_dir, "documents").withColumn("text_sha256", digest)
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DEDUP_SQL = f"""
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
        sha256(lowered) AS text_sha256
    FROM (SELECT doc_id, {_LOWERED_TEXT_SQL} AS lowered FROM documents) WINDOW copies AS (PARTITION BY lowered)"""


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels in the 20% ``held_out`` split are reserved for evaluation."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        "predicted",
        "toxic_windows",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on labeled documents, excluding the held-out split."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each document chunk."""
    return piece_records(read_table(spark, data_dir, "documents")).drop("ids")


def piece_records(documents: DataFrame) -> DataFrame:
    """Return the ``packing`` chunks for the given documents, including their token ids and checksums."""
    chunks = pack_documents(documents, PACKING_TOKENIZER).withColumn(
        "ids_crc32", crc32("ids")
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in an earlier document and return word counts and a hash of the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = f"""
    WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_SQL}) AS words FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS no FROM split),
    windows AS (
        SELECT doc_id, no, string_agg(word, ' ') OVER ahead AS passage FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY no ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
        QUALIFY count(*) OVER ahead = 13),
    later AS (SELECT doc_id, no FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
    kept AS (
        SELECT doc_id, string_agg(word, ' ' ORDER BY no) AS kept_text, count(*) AS n_kept
        FROM words ANTI JOIN (SELECT doc_id, unnest(range(no, no + 13)) AS no FROM later) USING (doc_id, no)
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(kept_text, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (doc_id)"""


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked and return the matching rule. Unmatched pages are allowed."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), spark.sql(URL_RULES_SQL)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


URL_FILTER_SQL = f"""
    WITH located AS (
        SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ALPHABETS_SQL}) AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, located.host, located.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM located LEFT JOIN ({URL_RULES_SQL}) AS rules
        ON ends_with('.' || located.host, '.' || rules.host) AND starts_with(located.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest for ``PATTERN_KINDS``, plus the spans of all kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            array_size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three segmentations per document and whether each round-trips to the original text."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "digest", sha2(text_or_empty(), 256)
    )
    return decode_ids(encode_n_best(documents, PIECE_MODEL), PIECE_MODEL).select(
        "doc_id",
        "rank",
        "score",
        (octet_length("ids") / ID_BYTES).cast("long").alias("n_pieces"),
        "ids",
        (sha2("decoded", 256) == col("digest")).alias("round_trip"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0

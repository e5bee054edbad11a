"""Helpers for building small test corpora. All texts, addresses, numbers and secrets are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

type Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "name",
    "line",
    "lines",
    "starts",
    "windows",
    "block",
    "hash",
    "node",
    "label",
    "part",
    "a.b",
)


def make_documents_df(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with the given number of partitions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add string columns whose names collide with the operator's internal columns and ``output_columns``."""
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def check_and_drop_conflicting_columns(df: DataFrame) -> pa.Table:
    """Collect ``df``, assert that the ``CONFLICTING_COLUMNS`` are unchanged, and return the remaining columns."""
    table = df.toArrow()
    assert len(set(table.column_names)) == len(table.column_names)
    assert all(set(table[name].to_pylist()) <= {"mine"} for name in CONFLICTING_COLUMNS)
    return table.drop_columns(list(CONFLICTING_COLUMNS))


def generate_words(seed: object, count: int, vocabulary: int = 10**9) -> list[str]:
    """Generate random words. With the default vocabulary size, different seeds are very unlikely to share any."""
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary):x}" for _ in range(count)]


def generate_text(seed: object, count: int, vocabulary: int = 10**9) -> str:
    """Return the output of ``generate_words`` as a space-separated string."""
    return " ".join(generate_words(seed, count, vocabulary))


def replace_random_words(words: list[str], seed: object, changes: int) -> str:
    """Replace ``changes`` randomly chosen words with new ones and return the joined text."""
    indices = random.Random(str(seed)).sample(range(len(words)), changes)
    replacements = dict(zip(indices, generate_words((seed, "new"), changes)))
    return " ".join(replacements.get(i, word) for i, word in enumerate(words))

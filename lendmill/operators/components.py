"""Connected components by contraction (Bögeholz, Brand and Todor: In-database connected component analysis, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from lendmill.scratch import materialize, settled

_EDGE_COLUMNS = ("low", "high")

# A star graph contracts in two iterations under a fixed node ordering; only long chains need a new hash seed.
_STEPS_PER_ORDER = 3


@settled
def components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative of its connected ``component``. ``links`` is a two-column edge list.

    Each iteration merges every node into its lowest-hash neighbour, repeating on the contracted graph until
    no edges remain. An iteration removes a constant fraction of the nodes in expectation, so even long chains
    converge in O(log n) iterations. Self-loops and edges with a null endpoint are ignored.
    """
    links = _materialize_edges(links)
    mappings = []
    while not links.isEmpty():
        mappings.append(
            materialize(
                _find_min_neighbours(links, len(mappings) // _STEPS_PER_ORDER), "merges"
            )
        )
        for endpoint in _EDGE_COLUMNS:
            links = _relabel_nodes(links, endpoint, mappings[-1])
        links = _materialize_edges(links)

    labels = mappings.pop() if mappings else links.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels)
    return labels


def _materialize_edges(links: DataFrame) -> DataFrame:
    edges = links.toDF(*_EDGE_COLUMNS).select(
        least(*_EDGE_COLUMNS).alias("low"), greatest(*_EDGE_COLUMNS).alias("high")
    )
    return materialize(edges.filter("low != high").distinct(), "links")


def _find_min_neighbours(links: DataFrame, seed: int) -> DataFrame:
    ranked = (
        struct(xxhash64(lit(seed), column).alias("rank"), col(column).alias("end"))
        for column in _EDGE_COLUMNS
    )
    candidates = links.select(
        explode(array(*_EDGE_COLUMNS)).alias("node"), least(*ranked).alias("choice")
    )
    return candidates.groupBy("node").agg(
        min_by("choice.end", "choice.rank").alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels. Both sides are plain shuffles, so Spark can split skewed partitions."""
    joined = df.join(labels.toDF("old", "new"), col(column) == col("old"), "left")
    return joined.withColumn(column, coalesce("new", column)).select(*df.columns)

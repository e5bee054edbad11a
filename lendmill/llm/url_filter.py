"""URL filtering with allow and block rules on host and path."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    octet_length,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from lendmill import storage
from lendmill.llm.digest_index import ENTRY_BYTES, DigestIndex
from lendmill.llm.documents import ascii_lower, bind, with_struct_fields, join_results
from lendmill.llm.tasks import make_arrow_udf
from lendmill.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Sentinel suffix for index keys that mark a host as having rules. It cannot occur in a host or path.
_HAS_RULES = "?"
_DECISION_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_index_bytes: int = 2048 * storage.MEBIBYTE,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best-matching ``rule`` and the ``verdict``.

    A rule has a ``host``, a ``path`` and a ``verdict``. It matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest rule wins, with ties going to the longer host; unmatched URLs get ``default``.
    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path continues to ``?``
    or ``#``. Both are empty if the URL is null or lacks ``://``. Rows, including duplicates, are classified
    independently, and URLs are never truncated. An empty input gives an empty result. Other columns pass through
    unchanged, including nulls, unless overwritten by an output column of the same name.

    Rules without a host or a valid verdict are ignored, a null path matches every path, and conflicting verdicts
    resolve to block. Each executor memory-maps an index of the rules to avoid shuffling pages. If the index would
    need more than ``max_index_bytes`` of executor disk, matching falls back to a join with the same result.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_pages = pages.withColumns({"host": ascii_lower(host), "path": path})
    rules = materialize(_prepare_rules(rules), "rules")
    rule_stats = rules.agg(
        F.sum(2 * (octet_length(concat("rule", "verdict")) + ENTRY_BYTES)).alias(
            "index_bytes"
        ),
        F.max(F.length("host")).alias("longest_host"),
        sort_array(collect_set(F.length("path"))).alias("path_lengths"),
    ).first()
    if rule_stats.index_bytes is None or rule_stats.index_bytes > max_index_bytes:
        classified = join_results(
            parsed_pages,
            _match_rules_by_join(parsed_pages, rules),
            struct("host", "path"),
        )
    else:
        hosts = rules.select(concat("host", lit(_HAS_RULES)), lit("")).distinct()
        index = DigestIndex.publish(
            rules.select("rule", "verdict").union(hosts).toDF("key", "value")
        )
        matcher = _RuleMatcher(
            index, rule_stats.longest_host, tuple(rule_stats.path_lengths)
        )
        match_udf = make_arrow_udf(
            pages.sparkSession, matcher.decide, "rule string, verdict string"
        )
        classified = with_struct_fields(parsed_pages, match_udf("host", "path"))
    return classified.withColumn("verdict", coalesce("verdict", lit(default)))


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Normalize and deduplicate rules, dropping those that are invalid or can never match a URL."""
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    return (
        rules.filter(
            col("verdict").isin(ALLOW, BLOCK)
            & host.rlike(r"^[^/?#]+\z")
            & path.rlike(r"^(/[^?#]*)?\z")
        )
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(
            when(bool_or(col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict")
        )
        .withColumn("rule", concat("host", "path"))
    )


@dataclass(frozen=True)
class _RuleMatcher:
    index: DigestIndex
    longest_host: int
    path_lengths: tuple[int, ...]

    def decide(self, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        """Match URLs in two index lookups: first the domains that have rules, then path prefixes for those domains."""
        domains = {
            host: list(self._domains(host)) for host in hosts.unique().to_pylist()
        }
        domain_hits = self.index.look_up(
            list(
                {
                    domain + _HAS_RULES
                    for suffixes in domains.values()
                    for domain in suffixes
                }
            )
        )
        candidates = [
            [
                domain + path[:length]
                for domain in domains[host]
                if domain + _HAS_RULES in domain_hits
                for length in self.path_lengths
                if length <= len(path)
            ]
            for host, path in zip(hosts.to_pylist(), paths.to_pylist())
        ]
        verdicts = self.index.look_up(
            list({rule for rule_keys in candidates for rule in rule_keys})
        )
        best_matches = (
            max(filter(verdicts.get, rule_keys), key=len, default=None)
            for rule_keys in candidates
        )
        return pa.array(
            [(rule, verdicts.get(rule)) for rule in best_matches], _DECISION_TYPE
        )

    def _domains(self, host: str) -> Iterator[str]:
        """Yield the host and its parent domains, longest first, skipping any longer than the longest rule host."""
        suffix = f".{host}"[-self.longest_host - 1 :]
        while suffix := suffix.partition(".")[2]:
            yield suffix


def _match_rules_by_join(parsed_pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best rule for each matched host and path, running the domain and prefix lookups as equi-joins."""
    domains = bind(
        split("host", r"\."),
        lambda labels: transform(
            labels, lambda _, i: array_join(F.slice(labels, i + 1, size(labels)), ".")
        ),
    )
    path_lengths = rules.groupBy(col("host").alias("domain")).agg(
        collect_set(F.length("path")).alias("lengths")
    )
    prefixes = transform(
        "lengths", lambda length: concat("domain", substring("path", 1, length))
    )
    sort_key = struct(
        F.length("rule").alias("length"),
        F.length("domain").alias("host_length"),
        "rule",
        "verdict",
    )
    return (
        parsed_pages.select("host", "path", explode(domains).alias("domain"))
        .join(materialize(path_lengths, "hosts"), "domain")
        .withColumn("rule", explode(prefixes))
        .join(rules.select("rule", "verdict"), "rule")
        .groupBy(struct("host", "path").alias("key"))
        .agg(F.max(sort_key).alias("winner"))
        .select("key", "winner.rule", "winner.verdict")
    )

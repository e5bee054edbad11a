"""Tests for URL classification using the digest index and the join fallback. All hosts are fictional."""

import pyarrow as pa
import pytest

from lendmill.llm.digest_index import DigestIndex
from lendmill.llm.tasks import make_arrow_udf
from lendmill.llm.url_filter import classify_urls
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)

RULES = [
    ("test", "/", "allow"),
    ("Shop.test", "/en/", "block"),
    ("www.shop.test", "/en/", "allow"),
    ("shop.test", "/en/long/enough", "block"),
    ("a.test", "/", "block"),
    ("test", "/ab", "allow"),
    ("bücher.invalid", None, "allow"),
    ("bücher.invalid", "", "block"),
    (None, "/", "block"),
    ("invalid", "/", "maybe"),
]
MANY_LABEL_HOST = "a." * 3000 + "test"
VERDICT_CASES = [
    (
        "https://SHOP.test/en/1?x=/de#top",
        "shop.test",
        "/en/1",
        "shop.test/en/",
        "block",
    ),
    (
        "https://m.www.shop.test/en/",
        "m.www.shop.test",
        "/en/",
        "www.shop.test/en/",
        "allow",
    ),
    (
        "https://www.shop.test/en/long/enough!",
        "www.shop.test",
        "/en/long/enough!",
        "shop.test/en/long/enough",
        "block",
    ),
    ("https://myshop.test/en/", "myshop.test", "/en/", "test/", "allow"),
    ("https://shop.test/EN/", "shop.test", "/EN/", "test/", "allow"),
    ("https://a.test/ab", "a.test", "/ab", "a.test/", "block"),
    ("https://shop.test?to=x://a.test/", "shop.test", "", None, "unknown"),
    ("https://shop.test:80/en/\n", "shop.test:80", "/en/\n", None, "unknown"),
    ("ftp://bücher.invalid", "bücher.invalid", "", "bücher.invalid", "block"),
    ("ftp://BÜCHER.invalid/", "bÜcher.invalid", "/", None, "unknown"),
    ("x://..test/", "..test", "/", "test/", "allow"),
    (f"x://{MANY_LABEL_HOST}/", MANY_LABEL_HOST, "/", "a.test/", "block"),
    *((url, "", "", None, "unknown") for url in ("shop.test/en/", "", None, None)),
]


def make_rules_df(spark, rows):
    return spark.createDataFrame(
        rows, "host string, path string, verdict string"
    ).coalesce(1)


def make_pages_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string").coalesce(2)


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 0], ids=["mapped", "joined"])
def test_longest_matching_rule_takes_precedence(spark, max_index_bytes):
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [row[0] for row in VERDICT_CASES]),
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert_rows_equal(
        check_and_drop_conflicting_columns(
            classify_urls(
                pages_df, make_rules_df(spark, RULES), "unknown", max_index_bytes
            )
        ),
        VERDICT_CASES,
    )


@pytest.mark.parametrize("digest_bits", [3, 64])
def test_digest_collisions_are_resolved_by_comparing_keys(
    spark, configure, digest_bits
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    entries_df = spark.range(0, 400, 1, 2).selectExpr(
        "concat('é', id) AS key", "if(id % 2 = 0, string(id), NULL) AS value"
    )
    index = DigestIndex.publish(entries_df.dropna(), digest_bits)

    def look_up(keys):
        return pa.array(
            map(index.look_up(keys.to_pylist()).get, keys.to_pylist()), pa.string()
        )

    result_df = entries_df.select(
        "value", make_arrow_udf(spark, look_up, "string")("key")
    )
    assert_rows_equal(
        result_df, [(None, None) if i % 2 else (str(i), str(i)) for i in range(400)]
    )


def test_handles_empty_rules_and_empty_pages(spark):
    classified_df = classify_urls(
        make_pages_df(spark, ["x://a.test/"]), make_rules_df(spark, [])
    )
    assert_rows_equal(classified_df, [("x://a.test/", "a.test", "/", None, "allow")])
    assert_rows_equal(
        classify_urls(make_pages_df(spark, []), make_rules_df(spark, RULES)), []
    )
